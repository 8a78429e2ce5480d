"""Land a file stream as a table keyed by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentiloom.schemas import FEED_SCHEMA
from sentiloom.streaming.classify import read_feed_stream


class BatchLandingSink:
    """``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Each batch overwrites only its own folder, so a re-run batch replaces its
    own rows and every source row lands exactly once even when a batch is retried.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")


def land_feed_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Read the feed folder as a stream until caught up and return the landed rows."""
    query = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(BatchLandingSink(table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    landed = spark.read.schema(schema).parquet(table_path)
    return landed.select("batch_id", *FEED_SCHEMA.fieldNames())
