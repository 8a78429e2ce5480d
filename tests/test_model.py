"""Training, scoring, persistence and idf scope on a small made-up corpus."""

import pytest
from pyspark.sql import functions as F

from sentiloom.operators import metrics
from sentiloom.operators import model as model_ops

POSITIVE_WORDS = ["sunny", "great", "lovely", "happy", "fun"]
NEGATIVE_WORDS = ["rainy", "awful", "broken", "sad", "late"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for i in range(60):
        pos = i % 2 == 0
        words = POSITIVE_WORDS if pos else NEGATIVE_WORDS
        text = f"{words[i % 5]} {words[(i + 2) % 5]} day number{i % 7}"
        rows.append((i, 1.0 if pos else 0.0, text))
    rows.append((60, 0.0, None))  # a row without text still counts
    return spark.createDataFrame(rows, "corpus_id long, label double, content string")


@pytest.fixture(scope="module")
def trained(corpus):
    return model_ops.train(corpus, max_iter=50)


def test_learns_separable_corpus(trained, corpus):
    r = metrics.evaluate(model_ops.score(trained, corpus)).first()
    assert r.accuracy_pct > 90.0


def test_save_and_load_score_alike(spark, trained, corpus, tmp_dir):
    model_ops.save(trained, f"{tmp_dir}/model")
    loaded = model_ops.load(f"{tmp_dir}/model")
    before = {r.corpus_id: r.score for r in model_ops.score(trained, corpus).collect()}
    after = {r.corpus_id: r.score for r in model_ops.score(loaded, corpus).collect()}
    assert before.keys() == after.keys()
    for k in before:
        assert after[k] == pytest.approx(before[k], rel=1e-12, abs=1e-15)


def test_frozen_idf_score_does_not_depend_on_batch(spark, trained):
    posts = spark.createDataFrame([(1, "great sunny day"), (2, "awful rainy day"), (3, "sunny")],
                                  "post_id long, content string")
    alone = model_ops.score(trained, posts.where("post_id = 1")).first().score
    together = {r.post_id: r.score for r in model_ops.score(trained, posts).collect()}
    assert together[1] == alone


def test_input_idf_laws(spark, trained):
    one = spark.createDataFrame([(1, "great sunny day")], "post_id long, content string")
    assert model_ops.score(trained, one, idf_scope="input").first().score == 0.0
    two = spark.createDataFrame([(1, "great day"), (2, "awful day")], "post_id long, content string")
    scored = {r.post_id: r.score for r in model_ops.score(trained, two, idf_scope="input").collect()}
    shared_free = spark.createDataFrame([(1, "great"), (2, "awful")], "post_id long, content string")
    without = {r.post_id: r.score for r in model_ops.score(trained, shared_free, idf_scope="input").collect()}
    assert scored == pytest.approx(without)


def test_term_less_post_is_neutral(spark, trained):
    df = spark.createDataFrame([(1, "@someone https://x.example"), (2, None)], "post_id long, content string")
    rows = model_ops.classify(trained, df).collect()
    assert all(r.score == 0.0 and r.sentiment == "Neutral" for r in rows)


def test_export_long_table(spark, trained, corpus):
    table = model_ops.export_long(spark, trained)
    r = table.agg(F.min("m_rows"), F.max("m_rows"), F.count("*"), F.min("df")).first()
    assert r[0] == r[1] == corpus.count()
    assert r[3] >= 1
    weights = model_ops.weights(spark, trained)
    assert weights.where("weight = 0").count() == 0


def test_scores_survive_repartitioning(trained, corpus):
    base = {r.corpus_id: r.score for r in model_ops.score(trained, corpus).collect()}
    spread = {r.corpus_id: r.score for r in model_ops.score(trained, corpus.repartition(7)).collect()}
    assert base == spread
