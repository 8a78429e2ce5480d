"""How a model does on unseen texts after every training step, for all folds at once.

Every fold has weights of its own, trained by the subgradient steps of ``sgd`` on the other
folds' rows.  One pass over the cached rows finds each row's margin under all weights: that of
its own fold is a held-out score, the others give the next step's gradients.  What travels per
step is a table of the buckets, at most ``num_features`` rows, whatever the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.operators import features
from sentiloom.operators.sgd import (ENTRIES_PER_PARTITION, ITERATIONS, REG_PARAM, STEP_SIZE, Task, as_blocks, entries_of,
                                     over_blocks, signed_label)
from sentiloom.session import checkpoint_root

ALL_ROWS = -1  # in place of a bucket: the loss and the right answers of a task's rows
RESULT = "step int, loss double, n_right long, accuracy_pct double"


def step_task(coefficients, folds: int) -> Task:
    """For ``mapInArrow``: per bucket each fold's sum of y * tf over rows within the margin, and the held-out scores' sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coefficients.value
        totals, loss, n_right = np.zeros(c.shape), 0.0, 0
        for batch in batches:
            row, bucket, tf = entries_of(batch, "tf")
            y, fold = batch.column("y").to_numpy(), batch.column("fold").to_numpy()
            own, signed = np.zeros(batch.num_rows), y[row] * tf
            for f in range(folds):
                margin = np.bincount(row, tf * c[f][bucket], batch.num_rows)
                own[fold == f] = margin[fold == f]
                counted = ((fold != f) & (y * margin < 1.0))[row]
                totals[f] += np.bincount(bucket[counted], signed[counted], c.shape[1])
            loss += float(np.maximum(0.0, 1.0 - y * own).sum())
            n_right += int(((own > 0) == (y > 0)).sum())
        found = np.flatnonzero(totals.any(axis=0))
        none = np.zeros(len(found))
        columns = [np.append(found, ALL_ROWS).astype(np.int32), *(np.append(t[found], 0).astype(np.int64) for t in totals),
                   np.append(none, loss), np.append(none, n_right)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["bucket", *(f"g{f}" for f in range(folds)), "loss", "n_right"])

    return run


def held_out_by_step(rows: DataFrame, folds: int = 5, iterations: int = ITERATIONS, step: float = STEP_SIZE,
                     reg_param: float = REG_PARAM) -> DataFrame:
    """``step, loss, n_right, accuracy_pct`` over the held-out rows of all folds, after each of ``iterations`` steps.

    ``rows`` holds ``fold`` (0 to ``folds - 1``), ``label`` and ``content``; repeated rows count each
    time.  ``loss`` is the mean hinge loss.  Without rows the result is empty; a fold without
    training rows scores 0.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    counts = F.unwrap_udt("_tf")
    counted = features.hashing_stage(tf_col="_tf").transform(features.with_terms(rows)).select(
        "fold", signed_label("label").alias("y"), counts["indices"].alias("buckets"), counts["values"].alias("tf")).checkpoint()

    in_fold = {r["fold"]: r["count"] for r in counted.groupBy("fold").count().collect()}
    n_rows = sum(in_fold.values())
    if not n_rows:
        return spark.createDataFrame([], RESULT)
    n_train = np.array([[n_rows - in_fold.get(f, 0)] for f in range(folds)])
    seen = counted.select("fold", F.inline(F.arrays_zip("buckets", "tf"))).groupBy("buckets").agg(
        *[F.count_if(F.col("fold") == f).alias(f"n{f}") for f in range(folds)], F.sum("tf").alias("uses")).toArrow()
    held = np.zeros((folds, features.NUM_FEATURES))
    held[:, seen["buckets"].to_numpy()] = [seen[f"n{f}"].to_numpy() for f in range(folds)]
    idf = np.log((n_train + 1.0) / (held.sum(axis=0) - held + 1.0))
    whole = "int" if seen["uses"].to_numpy().max(initial=0) < 2**31 else "long"  # holds any sum of a bucket's uses

    partitions = max(spark.sparkContext.defaultParallelism, -(-int(held.sum()) // ENTRIES_PER_PARTITION))
    layout = as_blocks(counted.repartition(partitions)).persist()
    weights, results = np.zeros(idf.shape), []
    gradients = [f"g{f}" for f in range(folds)]
    schema = ", ".join(["bucket int", *(f"{g} long" for g in gradients), "loss double", "n_right double"])
    try:
        for t in range(1, iterations + 2):  # the last pass only scores
            sent = spark.sparkContext.broadcast(idf * weights)
            found = (layout.mapInArrow(over_blocks(step_task(sent, folds)), schema).groupBy("bucket")
                     .agg(*[F.sum(g).cast(whole).alias(g) for g in gradients], F.array(F.sum("loss"), F.sum("n_right")).alias("scores"))
                     .withColumn("scores", F.when(F.col("bucket") == ALL_ROWS, F.col("scores"))).toArrow())
            sent.destroy()
            bucket = found["bucket"].to_numpy()
            loss, n_right = found["scores"].drop_null()[0].as_py()
            results.append((t - 1, loss / n_rows, int(n_right), 100.0 * n_right / n_rows))
            gradient, real = np.zeros(idf.shape), bucket != ALL_ROWS
            gradient[:, bucket[real]] = [found[g].to_numpy()[real] for g in gradients]
            eta = step / math.sqrt(t)
            weights = (1.0 - reg_param * eta) * weights + eta * gradient * idf / np.maximum(n_train, 1)
    finally:
        layout.unpersist()
    return spark.createDataFrame(results[1:], RESULT)
