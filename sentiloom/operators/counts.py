"""Sentiment counters: per batch, per hour and in total.

The counter store holds one row per micro-batch and hour the batch touched
(``batch_id, hour, n_total, n_positive, n_negative, n_neutral, written_at``).
A replayed batch may write its rows again; for each ``(batch_id, hour)`` only
the row with the latest ``written_at`` counts, and a missing counter reads as
zero.  Every counter is summed on its own, never derived from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.bands import NEGATIVE, POSITIVE
from sentiloom.schemas import COUNTER_COLUMNS


def _count_if(cond: Column, weight: Column | None) -> Column:
    c = F.coalesce(cond, F.lit(False))
    if weight is None:
        return F.count_if(c)
    return F.coalesce(F.sum(F.when(c, weight)), F.lit(0)).cast("long")


def sentiment_count_columns(sentiment: str = "sentiment", weight: str | None = None) -> list[Column]:
    """n_total (Neutral included), n_positive, n_negative, and Neutral as the remainder.

    ``weight`` names a column holding how many delivered rows a row stands for.
    """
    s = F.col(sentiment)
    w = F.col(weight) if weight else None
    total = (F.coalesce(F.sum(w), F.lit(0)).cast("long") if w is not None else F.count(F.lit(1)))
    pos = _count_if(s == POSITIVE, w)
    neg = _count_if(s == NEGATIVE, w)
    return [total.alias("n_total"), pos.alias("n_positive"), neg.alias("n_negative"),
            (total - pos - neg).alias("n_neutral")]


def sentiment_counts(classified: DataFrame, sentiment: str = "sentiment",
                     weight: str | None = None) -> DataFrame:
    """One row of counters over all classified rows."""
    return classified.agg(*sentiment_count_columns(sentiment, weight))


def hourly_sentiment_counts(classified: DataFrame, hour: str = "hour", sentiment: str = "sentiment",
                            weight: str | None = None) -> DataFrame:
    """Counters per hour; hours without rows are absent."""
    return classified.groupBy(hour).agg(*sentiment_count_columns(sentiment, weight))


def counted_rows(store: DataFrame) -> DataFrame:
    """Per ``(batch_id, hour)`` the row of the latest write, null counters as zero.

    One ``max_by`` per counter keeps the aggregate's buffer of fixed width, which
    Spark plans as a hash aggregate without a sort.  Rows tied on ``written_at``
    are equal, so the counters always come from equal rows.
    """
    return store.groupBy("batch_id", "hour").agg(
        *[F.coalesce(F.max_by(c, "written_at"), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS])


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS]


def merge_counts(store: DataFrame) -> DataFrame:
    """All-time totals: each counter summed over the counted rows; zeros when empty."""
    return counted_rows(store).agg(*_sums())


def merge_hourly_counts(store: DataFrame) -> DataFrame:
    """Hourly timeline: each counter summed within its hour; late rows join their own hour."""
    return counted_rows(store).groupBy("hour").agg(*_sums())


def compact_counts(store: DataFrame) -> DataFrame:
    """One row per hour with the summed counters and the number of batches counted.

    The output is itself a valid input: a row that already carries
    ``n_batches`` counts as that many batches, so compacting twice changes nothing.
    """
    if "n_batches" in store.columns:
        rows = store.select("hour", *COUNTER_COLUMNS, "n_batches")
    else:
        rows = counted_rows(store).select("hour", *COUNTER_COLUMNS, F.lit(1).cast("long").alias("n_batches"))
    return rows.groupBy("hour").agg(*_sums(), F.sum("n_batches").cast("long").alias("n_batches"))


def validation_reason() -> Column:
    """The first failed check of a counter row, or null when it passes."""
    cols = [F.col(c) for c in COUNTER_COLUMNS]
    any_null = cols[0].isNull()
    any_negative = cols[0] < 0
    for c in cols[1:]:
        any_null = any_null | c.isNull()
        any_negative = any_negative | (c < 0)
    total, pos, neg, neu = cols
    return (F.when(any_null, F.lit("missing_counter"))
            .when(any_negative, F.lit("negative_counter"))
            .when(total != pos + neg + neu, F.lit("sum_mismatch")))


def invalid_rows(store: DataFrame) -> DataFrame:
    """``batch_id, hour, written_at, reason`` of every failing row, replays included."""
    return (store.select("batch_id", "hour", "written_at", validation_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))

