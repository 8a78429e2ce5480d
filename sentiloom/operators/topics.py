"""Topics of short texts: clusters of their TF-IDF vectors, described by their typical words."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 200_000  # cached vectors that one task reads in every step of the clustering


def cached_vectors(rows: DataFrame, n: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` kept for repeated reading; about ``n`` of them, dealt anew if the present partitions are too large."""
    partitions = -(-n // rows_per_partition)
    return (rows.repartition(partitions) if partitions > rows.rdd.getNumPartitions() else rows).persist()


def group_by_topic(rows: DataFrame, topics: int = 20, vocabulary: int = 1 << 14, min_rows: int = 5,
                   tries: int = 4) -> tuple[DataFrame, DataFrame]:
    """``rows`` (with ``terms``) with their ``topic``, and each topic's ``words``, the ten most typical first.

    Texts are compared by the angle between their vectors, so their length plays no part.  Only the
    ``vocabulary`` most frequent words found in ``min_rows`` rows or more describe a text; a text with none of
    them, an empty one for instance, has a null topic.  Of ``tries`` starting points the one with the
    closest clusters counts.
    """
    counter = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=vocabulary, minDF=min_rows)
    if rows.where(F.size("terms") > 0).isEmpty():
        return (rows.withColumn("topic", F.lit(None).cast("int")),
                rows.sparkSession.createDataFrame([], "topic int, words array<string>"))
    counted_words = counter.fit(rows)
    counted = counted_words.transform(rows)
    idf = IDF(inputCol="counts", outputCol="features").fit(counted)
    described = F.size(F.unwrap_udt("features")["indices"]) > 0
    vectors = cached_vectors(idf.transform(counted).where(described).select("features"), idf.numDocs)
    try:
        models = [KMeans(k=topics, seed=seed, distanceMeasure="cosine", predictionCol="topic").fit(vectors)
                  for seed in range(tries)]
        model = min(models, key=lambda m: m.summary.trainingCost)
    finally:
        vectors.unpersist()
    typical = [(i, [counted_words.vocabulary[w] for w in center.argsort()[::-1][:10] if center[w] > 0])
               for i, center in enumerate(model.clusterCenters())]
    found = idf.transform(counted)
    placed = model.transform(found.where(described)).unionByName(found.where(~described).withColumn("topic", F.lit(None).cast("int")))
    return placed.drop("counts", "features"), rows.sparkSession.createDataFrame(typical, "topic int, words array<string>")
