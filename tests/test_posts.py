"""Stored posts follow the batches in order, on made-up posts."""

import datetime as dt

from sentiloom.operators import posts

SCHEMA = "batch_id long, post_id long, ts timestamp, content string, sentiment string, score double"


def test_each_batch_replaces_the_one_before(spark, tmp_dir):
    at = dt.datetime(2026, 3, 2)
    rows = [(2, 5, at, "b", "Negative", -1.0), (2, 5, at, "b", "Negative", -1.0), (2, 6, at, "c", "Neutral", 0.0),
            (1, 4, at, "a", "Positive", 1.0)]
    for name, extra, left in (("last", [], [5, 5]), ("neutral", [(10, 7, at, "d", "Neutral", 0.0)], [])):
        posts.write_batches_in_order(spark.createDataFrame(rows + extra, SCHEMA), f"{tmp_dir}/{name}-batches", f"{tmp_dir}/{name}")
        stored = spark.read.schema(SCHEMA).parquet(f"{tmp_dir}/{name}")
        assert [(r.batch_id, r.post_id) for r in stored.collect()] == [(2, i) for i in left]
