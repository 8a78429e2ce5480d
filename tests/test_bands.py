"""Sentiment bands at and around the thresholds."""

import pytest

from sentiloom.functions.bands import sentiment_band


def test_band_edges(spark):
    scores = [(0.31,), (0.3,), (0.0,), (-0.2,), (-0.21,), (None,), (float("nan"),), (0.301,), (-0.201,)]
    df = spark.createDataFrame(scores, "score double")
    got = [r.s for r in df.select(sentiment_band("score").alias("s")).collect()]
    assert got == ["Positive", "Neutral", "Neutral", "Neutral", "Negative", None, None, "Positive", "Negative"]


def test_thresholds_must_be_ordered():
    with pytest.raises(ValueError):
        sentiment_band("score", positive=-0.5, negative=0.5)
