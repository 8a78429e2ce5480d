"""Jobs over the counter store (``batch_counts``): totals, timeline, reports, upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.time import hour_label as hour_label_col
from sentiloom.operators import counts, reports
from sentiloom.schemas import COUNTER_COLUMNS
from sentiloom.session import fresh_dir, table_dir
from sentiloom.sources.tables import publish_table, read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_counts")


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.merge_counts(_store(spark, data_dir))


def merge_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.merge_hourly_counts(_store(spark, data_dir))


def read_results(spark: SparkSession, data_dir: str, hour: int | None = None) -> DataFrame:
    """Two rows: the stored totals (``scope='total'``) and one hour's counters.

    The hour defaults to the newest stored hour (one scalar aggregate); an hour
    without rows reads as zeros.
    """
    counted = counts.counted_rows(_store(spark, data_dir))
    if hour is None:
        hour = _store(spark, data_dir).agg(F.max("hour")).first()[0]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS]
    total = counted.agg(*sums).select(F.lit("total").alias("scope"), F.lit(None).cast("long").alias("hour"),
                                      *COUNTER_COLUMNS)
    one = (counted.where(F.col("hour") == F.lit(hour)).agg(*sums)
           .select(F.lit("hour").alias("scope"), F.lit(hour).cast("long").alias("hour"), *COUNTER_COLUMNS))
    return total.unionByName(one)


def compact_batch_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the store into one row per hour and replace the compacted table.

    A second compaction replaces the first; the compacted rows are themselves valid input, so
    compacting them again gives the same table.
    """
    return publish_table(counts.compact_counts(_store(spark, data_dir)), out_dir or table_dir(spark, "compacted-counts"))


def validate_batch_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every failing counter row with its first failed check to a quarantine table."""
    path = out_dir or fresh_dir(spark, "counts-quarantine")
    counts.invalid_rows(_store(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema("batch_id bigint, hour bigint, written_at timestamp, reason string").parquet(path)


def hour_label(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    hours = _store(spark, data_dir).select("hour").distinct()
    return hours.select("hour", hour_label_col("hour", time_zone).alias("label"))


def polarity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.polarity_share(merge_counts(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_share(merge_counts(spark, data_dir))


def recent_timeline(spark: SparkSession, data_dir: str, hours: int = 12) -> DataFrame:
    return reports.recent_timeline(merge_hourly_counts(spark, data_dir), hours)
