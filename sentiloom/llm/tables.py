"""Reading inputs and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentiloom.session import fresh_dir

ROW_ID = "_row_id"
PARTITION_BITS = 33  # monotonically_increasing_id: partition number above, row number below
# ASCII letters in lower case, digits and all bytes of other characters stay; the rest becomes a blank.
LETTERS_AND_DIGITS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost executor
    never repeats the work before this point.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a written ``ROW_ID`` of each row's own, in order of doc_id, nulls last.

    A doc_id may be null or shared; the number tells such rows apart.  Rows that have one keep it.
    """
    if ROW_ID in docs.columns:
        return docs
    # The place in the input parts rows of a doc_id that is too common for one task.
    placed = docs.withColumn(ROW_ID, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), ROW_ID)
    return stored(placed.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered")


def by_row(docs: DataFrame) -> DataFrame:
    """Numbered ``docs`` with the row's number in place of doc_id, for operators that tell documents apart by it."""
    return docs.withColumn("doc_id", F.col(ROW_ID))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` whose number is not among the doc_ids of ``rejected``, all columns kept.

    The rejected numbers are written first, so Spark knows their size: few are sent to every task
    and the texts stay where they are.
    """
    return docs.join(stored(rejected.select(F.col("doc_id").alias(ROW_ID)).distinct(), "rejected"), ROW_ID, "left_anti").select(docs.columns)


def interval_of(ends: Column, value: Column, most: int) -> Column:
    """Index of the first of the ascending ``ends`` (at most ``most`` of them) above ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(ends, at + step - 1) <= value, at + step).otherwise(at))


def map_frames(rows: DataFrame, batches: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` in which whole numbers stay exact beside nulls; pandas alone makes them floating point."""
    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def frame(batch: pa.RecordBatch) -> pd.DataFrame:
        missing = any(c.null_count and pa.types.is_int64(c.type) for c in batch.columns)
        return batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get if missing else None)

    def arrow(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in batches(map(frame, found)):
            yield pa.RecordBatch.from_pandas(out, schema=wanted, preserve_index=False)

    return rows.mapInArrow(arrow, schema)


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` as a written table with ``place``, each row's number from 0 on in the given order.

    Rows are dealt out by ranges and sorted there, so no task holds them all.
    """
    ordered = stored(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "ordered").withColumn(
        "part", F.shiftright("at", PARTITION_BITS))
    starts, before = [], 0
    for part, n in sorted(ordered.groupBy("part").count().collect()):  # one row per partition
        starts.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    within = F.col("at").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    return ordered.join(F.broadcast(starts), "part").withColumn("place", F.col("before") + within).select(*rows.columns, "place")
