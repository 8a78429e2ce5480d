"""Hashed TF-IDF in long and vector form on a three-row made-up corpus."""

import math

import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from sentiloom.operators import features
from sentiloom.operators.tokenizer import PostTokenizer

LOVE, HATE, JOB = 186480, 72709, 99197


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(1, 1.0, "love love job"), (2, 0.0, "hate job"), (3, 0.0, "the")]
    return features.with_terms(spark.createDataFrame(rows, "rid long, label double, content string"))


def test_buckets_and_counts(corpus):
    tf = {(r.rid, r.bucket): r.tf for r in features.hashed_tf(corpus, ["rid"]).collect()}
    assert tf == {(1, LOVE): 2.0, (1, JOB): 1.0, (2, HATE): 1.0, (2, JOB): 1.0}


def test_idf_table(corpus):
    idf = features.fit_idf(corpus)
    assert idf.m == 3
    table = {r.bucket: (r.df, r.idf) for r in idf.table.collect()}
    assert table[LOVE] == (1, pytest.approx(math.log(4 / 2)))
    assert table[JOB] == (2, pytest.approx(math.log(4 / 3)))
    assert features.unseen_idf(3) == pytest.approx(math.log(4))


def test_long_form_matches_vector_form(corpus):
    idf = features.fit_idf(corpus)
    long_values = {(r.rid, r.bucket): r.value for r in
                   features.apply_tfidf(features.hashed_tf(corpus, ["rid"]), idf).collect()}
    tf = features.hashing_stage().transform(corpus)
    vec = IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)
    vector_values = {}
    for r in vec.select("rid", "features").collect():
        for i, v in zip(r.features.indices, r.features.values):
            vector_values[(r.rid, int(i))] = v
    assert long_values.keys() == vector_values.keys()
    for k, v in long_values.items():
        assert v == pytest.approx(vector_values[k], rel=1e-12)


def test_term_counts_add_up(spark):
    df = features.with_terms(spark.createDataFrame([(1, "cat cat dog bird"), (2, "")], "rid long, content string"))
    tf = features.hashed_tf(df, ["rid"], keep_empty=True)
    sums = {r.rid: r.n for r in tf.groupBy("rid").agg(F.sum("tf").alias("n")).collect()}
    assert sums == {1: 4.0, 2: None}


def test_tokenizer_stage_round_trip(spark, tmp_dir):
    stage = PostTokenizer(stopWords=["cat"])
    stage.write().overwrite().save(f"{tmp_dir}/tok")
    loaded = PostTokenizer.load(f"{tmp_dir}/tok")
    df = spark.createDataFrame([("Cat and dog",)], "content string")
    assert loaded.transform(df).first().terms == ["and", "dog"]
