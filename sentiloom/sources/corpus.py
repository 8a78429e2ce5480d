"""The labelled corpus: polarity filter, training labels, CSV export and quarantine.

Polarity codes are 0 (negative), 2 (neutral) and 4 (positive).  The trainer
keeps 0 and 4 only; 4 becomes label 1.0 and 0 becomes 0.0.  Null text is read
as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.schemas import CORPUS_SCHEMA

NEGATIVE_CODE = 0
POSITIVE_CODE = 4


def is_binary_polarity() -> Column:
    return F.coalesce(F.col("sentiment").isin(NEGATIVE_CODE, POSITIVE_CODE), F.lit(False))


def filter_binary_polarity(corpus: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 4; neutral, invalid and missing labels go."""
    return corpus.where(is_binary_polarity())


def label_of() -> Column:
    return F.when(F.col("sentiment") == POSITIVE_CODE, F.lit(1.0)).otherwise(F.lit(0.0))


def polarity_to_label(corpus: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``corpus_id, label, content`` for every usable row; null content becomes ''."""
    return filter_binary_polarity(corpus).select(
        *(keep if keep is not None else ["corpus_id"]),
        label_of().alias("label"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"))


def quarantine_reason() -> Column:
    """Why the trainer cannot use a row, or null when it can."""
    return (F.when(F.col("sentiment").isNull(), F.lit("null_sentiment"))
            .when(~F.col("sentiment").isin(NEGATIVE_CODE, POSITIVE_CODE), F.lit("not_binary")))


def rejected_rows(corpus: DataFrame, split: str) -> DataFrame:
    """``split, corpus_id, sentiment, reason`` of every row the trainer sets aside."""
    return (corpus.select(F.lit(split).alias("split"), "corpus_id", "sentiment",
                          quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


# CSV dialect of an exported corpus: a header row, RFC 4180 quoting (a quote
# inside a field is doubled), blanks kept, null as an empty unquoted field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_labeled_csv(corpus: DataFrame, path: str, compression: str | None = None) -> None:
    """Export a corpus as CSV with a header into a new folder."""
    writer = corpus.write.mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        if key not in ("multiLine", "mode"):
            writer = writer.option(key, value)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_labeled_csv(spark: SparkSession, path: str, schema=CORPUS_SCHEMA) -> DataFrame:
    """Read a plain or gzipped corpus CSV with a header under a declared schema.

    Quoted fields may hold commas, doubled quotes and LF or CR-LF line breaks.
    One task reads each file, because neither gzip nor quoted line breaks allow
    cutting it; the rows are then spread evenly for the expensive text work that follows.
    """
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path).hint("rebalance")
