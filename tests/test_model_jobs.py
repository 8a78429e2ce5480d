"""Laws of the model-based jobs on the smallest data set."""

import pytest
from pyspark.sql import functions as F

from sentiloom.functions.bands import sentiment_band
from sentiloom.operators import features
from sentiloom.operators import model as model_ops
from sentiloom.plans import feed_jobs, model_jobs
from sentiloom.plans.common import trained_model, training_rows


def test_attach_scores_keeps_every_row_once(spark, sf0001):
    attached = model_jobs.attach_scores(spark, sf0001)
    eligible = feed_jobs.select_eligible_posts(spark, sf0001)
    assert attached.count() == eligible.count()
    margins = {r.post_id: r.score for r in model_jobs.score_margin(spark, sf0001).collect()}
    for r in attached.collect():
        assert r.score == pytest.approx(margins[r.post_id], rel=1e-9, abs=1e-12)


def test_classified_sentiment_agrees_with_score(spark, sf0001):
    rows = model_jobs.classify_texts(spark, sf0001)
    bad = rows.where(F.col("sentiment") != sentiment_band("score")).count()
    assert bad == 0
    assert rows.count() == rows.select("post_id").distinct().count()


def test_saved_model_scores_like_the_model_in_memory(spark, sf0001):
    path, model = trained_model(spark, sf0001)
    loaded = model_jobs.load_model(spark, sf0001)
    before = model_ops.score(model, training_rows(spark, sf0001, "corpus_test"))
    want = sorted((r.corpus_id, r.score) for r in before.collect())
    got = sorted((r.corpus_id, r.score) for r in loaded.collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_train_and_evaluate_laws(spark, sf0001):
    rows = {r.split: r for r in model_jobs.train_and_evaluate(spark, sf0001).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.tp + r.fn == r.n_label_positive
        assert r.fp + r.tn == r.n_label_negative
        assert r.tp + r.fp + r.tn + r.fn == r.n_rows
    train = rows["train"]
    assert train.accuracy_pct > 100.0 * max(train.n_label_positive, train.n_label_negative) / train.n_rows


def test_backfill_counts_every_eligible_row(spark, sf0001):
    hourly = model_jobs.hourly_sentiment_backfill(spark, sf0001)
    total = hourly.agg(F.sum("n_total")).first()[0]
    assert total == feed_jobs.select_eligible_posts(spark, sf0001).count()
    assert hourly.where("n_total != n_positive + n_negative + n_neutral").count() == 0
