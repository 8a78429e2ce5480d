"""Sentiment bands over a raw margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"

# Neutral band of the classifier: scores in [NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD] are Neutral.
POSITIVE_THRESHOLD = 0.3
NEGATIVE_THRESHOLD = -0.2


def sentiment_band(score, positive: float = POSITIVE_THRESHOLD,
                   negative: float = NEGATIVE_THRESHOLD) -> Column:
    """Positive above ``positive``, Negative below ``negative``, Neutral in between.

    Both ends of the band are Neutral.  A null or NaN score gets a null
    sentiment (Spark orders NaN above every number, so it is tested first).
    """
    if negative > positive:
        raise ValueError("the negative threshold must not exceed the positive one")
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s > F.lit(positive), F.lit(POSITIVE))
            .when(s < F.lit(negative), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))

