"""Evaluation counts on a hand-made scored set."""

import pytest

from sentiloom.operators import metrics


def test_evaluation_case(spark):
    rows = [(1.5, 1.0), (0.1, 1.0), (0.0, 1.0), (-0.1, 1.0), (0.4, 0.0), (0.0, 0.0), (-0.7, 0.0)]
    scored = spark.createDataFrame(rows, "score double, label double")
    r = metrics.evaluate(scored).first()
    assert (r.min_score, r.max_score) == (-0.7, 1.5)
    assert (r.n_score_positive, r.n_score_negative) == (3, 2)
    assert (r.n_label_positive, r.n_label_negative) == (4, 3)
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 2, 2)
    assert r.accuracy_pct == pytest.approx(57.142857, abs=1e-6)
    assert metrics.accuracy(scored).first().n_correct == 4


def test_empty_set_gives_null_accuracy(spark):
    empty = spark.createDataFrame([], "score double, label double")
    r = metrics.evaluate(empty).first()
    assert r.n_rows == 0 and r.accuracy_pct is None and r.min_score is None
    splits = metrics.evaluate_splits({"train": empty, "test": empty}).collect()
    assert sorted(s.split for s in splits) == ["test", "train"]
