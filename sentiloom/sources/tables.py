"""Read the engine's input tables from a folder of Parquet files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Identifies the table's present files by path, length and modification time, without reading them.

    Results kept for later jobs go by this, so they are not used once the table has changed.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``: write a complete new version beside the old ones and read it.

    Readers of ``published_table`` switch once the version is complete; a DataFrame of an
    older version stays readable.  Old versions are left for the owner of the folder to remove.
    """
    version = f"{path}/version={time.time_ns()}"
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def published_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    complete = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))


def with_stored_position(df: DataFrame, position_col: str = "n") -> DataFrame:
    """Add each row's 0-based position in the table's stored order.

    Stored order is file path order, then row order inside a file.  The
    position comes from the Parquet row index of the hidden ``_metadata``
    column plus the row counts of the files before it, so it does not depend on
    how Spark splits the files into tasks.  The per-file offset table has one
    row per file; it is joined without a hint, so adaptive execution broadcasts
    it only when its measured size is under the broadcast threshold.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row_index"))
    offsets = (meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
               .selectExpr("_file", "sum(_rows) OVER (ORDER BY _file ROWS BETWEEN UNBOUNDED PRECEDING"
                           " AND 1 PRECEDING) AS _offset"))
    return (meta.join(offsets, "_file")
            .withColumn(position_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row_index")).cast("long"))
            .drop("_file", "_row_index", "_offset"))
