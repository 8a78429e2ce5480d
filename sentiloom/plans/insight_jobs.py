"""Jobs that show how far the model can be trusted and what it says about topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.bands import sentiment_band
from sentiloom.functions.time import epoch_hour
from sentiloom.operators import counts, features, topics, tuning, validation
from sentiloom.operators import model as model_ops
from sentiloom.plans.common import eligible_distinct, eligible_rows, trained_model, training_rows, written
from sentiloom.plans.model_jobs import one_step_model, sgd_weights
from sentiloom.session import fresh_dir
from sentiloom.sources.tables import read_table, table_version


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral posts per hashtag; only posts with a hashtag are scored."""
    _, model = trained_model(spark, data_dir)
    tagged = eligible_rows(spark, data_dir).select("content", text.hashtags("content").alias("hashtags"))
    scored = model_ops.classify(model, tagged.where(F.size("hashtags") > 0))
    return counts.hourly_sentiment_counts(
        scored.select(F.explode("hashtags").alias("hashtag"), "sentiment"), "hashtag")


def explain_model_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the training corpus with its bucket and what one use of it adds to a score."""
    _, model = trained_model(spark, data_dir)
    uses = features.with_terms(training_rows(spark, data_dir)).select(
        "label", F.explode(F.array_distinct("terms")).alias("word"))
    words = uses.groupBy("word").agg(F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("n_positive"))
    words = written(features.hashed_tf(words.withColumn("terms", F.array("word")), ["word", "n_rows", "n_positive"])
                    .drop("tf"), "words")
    buckets = (words.groupBy("bucket").agg(F.count("*").alias("n_sharing"))
               .join(model_ops.export_long(spark, model), "bucket", "left")
               .select("bucket", "n_sharing", F.coalesce(F.col("idf") * F.col("weight"), F.lit(0.0)).alias("contribution")))
    return words.join(features.bounded_broadcast(buckets, features.NUM_FEATURES), "bucket").select(
        "word", "bucket", "n_rows", "n_positive", "n_sharing", "contribution")


def compare_models(posts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``post_id``, both scores and both sentiments of every row of ``posts``.

    A model is a table ``bucket, idf, weight``.  The two become one table of at most 2^18 rows,
    so the texts are cleaned and hashed once.
    """
    def score_of(model: DataFrame, name: str) -> DataFrame:
        return model.select("bucket", (F.col("idf") * F.col("weight")).alias(name))

    both = score_of(old, "old").join(score_of(new, "new"), "bucket", "full")
    rows = features.with_terms(posts.select("post_id", "content").withColumn("rid", F.monotonically_increasing_id()))
    scored = (features.hashed_tf(rows, ["rid", "post_id"], keep_empty=True)
              .join(features.bounded_broadcast(both, features.NUM_FEATURES), "bucket", "left").groupBy("rid", "post_id")
              .agg(*[F.coalesce(F.sum(F.col("tf") * F.col(m)), F.lit(0.0)).alias(f"{m}_score") for m in ("old", "new")]))
    return scored.select("post_id", "old_score", "new_score", sentiment_band("old_score").alias("old_sentiment"),
                         sentiment_band("new_score").alias("new_sentiment"))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per pair of sentiments under the one-step model and its fully trained successor.

    Both models are saved and read back.  The posts whose sentiment changes are written, with
    both scores, to a table of their own.
    """
    idf = features.fit_idf(features.with_terms(training_rows(spark, data_dir))).table.select("bucket", "idf")
    old = written(one_step_model(spark, data_dir).select("bucket", "idf", "weight"), "model-old")
    new = written(idf.join(sgd_weights(spark, data_dir), "bucket"), "model-new")
    compared = written(compare_models(eligible_rows(spark, data_dir), old, new), "compared-posts")
    written(compared.where("old_sentiment != new_sentiment"), "changed-posts")
    return compared.groupBy("old_sentiment", "new_sentiment").agg(F.count("*").alias("n_posts"))


def folded_rows(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """The training rows with ``fold``: rows that share an id share a fold, those without one are in fold 0."""
    fold = F.coalesce(F.pmod("corpus_id", F.lit(folds)), F.lit(0)).cast("int")
    return training_rows(spark, data_dir).withColumn("fold", fold)


_HELD_OUT: dict[tuple, DataFrame] = {}


def held_out_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """``corpus_id, label, fold, score`` of the training corpus, each row scored by a model that never saw it.

    The table is written once per application and state of the corpus.
    """
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "corpus_train"), folds)
    if key not in _HELD_OUT:
        _HELD_OUT[key] = validation.held_out_scores(folded_rows(spark, data_dir, folds), fresh_dir(spark, "held-out-scores"), folds)
    return _HELD_OUT[key]


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy on texts the model has not seen, for each of five folds."""
    return validation.fold_metrics(held_out_scores(spark, data_dir))


def neutral_band_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many texts each candidate threshold would label, and how often rightly."""
    return validation.threshold_tradeoff(held_out_scores(spark, data_dir))


def choose_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy on unseen texts after each of 100 subgradient steps."""
    return tuning.held_out_by_step(folded_rows(spark, data_dir))


def compare_feature_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on unseen texts with the present terms, with stop words kept, and with word pairs added."""
    rows = folded_rows(spark, data_dir).withColumn("tokens", text.tokenize("content"))
    size = F.size("tokens")
    pairs = F.zip_with(F.slice("tokens", F.lit(1), F.greatest(size - 1, F.lit(0))), F.slice("tokens", F.lit(2), size),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    recipes = {"current": text.remove_stop_words("tokens"), "stop_words_kept": F.col("tokens"), "word_pairs": F.concat("tokens", pairs)}
    results = []
    for name, terms in recipes.items():
        termed = rows.select("corpus_id", "label", "fold", terms.alias("terms"))
        scored = held_out_scores(spark, data_dir) if name == "current" else validation.held_out_scores(
            termed, fresh_dir(spark, "held-out-scores"))
        buckets = features.hashed_tf(termed, []).agg(F.count_distinct("bucket").alias("n_buckets"))
        results.append(scored.agg(F.count("*").alias("n_rows"), F.count_if((F.col("score") > 0) == (F.col("label") == 1.0)).alias("n_right"))
                       .join(buckets).select(F.lit(name).alias("recipe"), "n_rows", "n_buckets", "n_right",
                                             F.try_divide(100.0 * F.col("n_right"), "n_rows").alias("accuracy_pct")))
    return reduce(DataFrame.unionByName, results)


def evaluate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against labelled sentiments of the held-out corpus, neutral texts included, per search topic."""
    path, _ = trained_model(spark, data_dir)
    labelled = F.when(F.col("sentiment") == 0, "Negative").when(F.col("sentiment") == 2, "Neutral").when(F.col("sentiment") == 4, "Positive")
    rows = (read_table(spark, data_dir, "corpus_test").select(F.col("query").alias("topic"), labelled.alias("labelled"), "content")
            .where("labelled is not null"))
    predicted = [F.count_if(F.col("sentiment") == s).alias(f"n_{s.lower()}") for s in ("Positive", "Negative", "Neutral")]
    return model_ops.classify(model_ops.load(path), rows).groupBy("topic", "labelled").agg(F.count("*").alias("n_rows"), *predicted)


def explain_hourly_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every word of an hour's posts added to their scores."""
    _, model = trained_model(spark, data_dir)
    rows = features.with_terms(eligible_rows(spark, data_dir).select(epoch_hour("created_at").alias("hour"), "content"))
    words = features.word_uses(rows, ["hour"]).groupBy("hour", "word").agg(
        F.count_if("first").alias("n_posts"), F.count("*").alias("n_uses"))
    per_use = model_ops.export_long(spark, model).select("bucket", (F.col("idf") * F.col("weight")).alias("per_use"))
    return (features.hashed_tf(words.withColumn("terms", F.array("word")), words.columns)
            .join(features.bounded_broadcast(per_use, features.NUM_FEATURES), "bucket", "left")
            .select(*words.columns, F.coalesce(F.col("n_uses") * F.col("per_use"), F.lit(0.0)).alias("contribution")))


def watch_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's language the training texts lack.

    Every unknown word is written, with the number of posts holding it, to a table of its own.  The
    known words are a written table: Spark sends it to all tasks if small, else it splits hot words.
    """
    known = written(features.with_terms(training_rows(spark, data_dir)).select(F.explode("terms").alias("word")).distinct(), "known-words")
    day = F.date_from_unix_date(F.floor(epoch_hour("created_at") / 24).cast("int")).alias("day")
    posts = written(features.with_terms(eligible_rows(spark, data_dir).select("content", day))
                    .select(F.monotonically_increasing_id().alias("rid"), "day", "terms"), "daily-terms")
    unknown = written(features.word_uses(posts, ["day"]).groupBy("day", "word").agg(
        F.count_if("first").alias("n_posts"), F.count("*").alias("n_uses")).join(known, "word", "left_anti"), "unknown-by-day")
    written(unknown.groupBy("word").agg(F.sum("n_posts").alias("n_posts")), "unknown-words")
    understood = (posts.select("rid", "day", F.explode(F.array_distinct("terms")).alias("word")).join(known, "word", "left_semi")
                  .select("rid", "day").distinct().groupBy("day").agg(F.count("*").alias("n_understood")))
    new = unknown.groupBy("day").agg(F.sum("n_uses").alias("n_unknown"), F.count("*").alias("n_new_words"))
    size = F.size("terms")
    days = posts.groupBy("day").agg(F.count("*").alias("n_posts"), F.sum(size).alias("n_words"), F.count_if(size > 0).alias("n_worded"))
    return (days.join(new, "day", "left").join(understood, "day", "left").na.fill(0)
            .select("day", "n_posts", "n_words", "n_unknown", "n_new_words", (F.col("n_worded") - F.col("n_understood")).alias("n_blind_posts"),
                    F.try_divide(100.0 * F.col("n_unknown"), "n_words").alias("unknown_pct")))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feed's posts are about, by cluster: typical words, posts and their sentiment.

    Posts without a known word have a null topic and no words.  Delivered copies of a post count once.
    """
    _, model = trained_model(spark, data_dir)
    posts = written(model_ops.score(model, eligible_distinct(spark, data_dir, ("post_id", "content")), keep=["terms"])
                    .select("terms", sentiment_band("score").alias("sentiment")), "scored-terms")
    placed, words = topics.group_by_topic(posts)
    return counts.hourly_sentiment_counts(placed, "topic").join(F.broadcast(words), "topic", "left").select(
        "topic", "words", "n_total", "n_positive", "n_negative", "n_neutral")
