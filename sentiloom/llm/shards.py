"""Uniform shuffle of a table into shards of exact size.

How many rows travel from each partition to each shard is drawn first, from the
multivariate hypergeometric law: the counts a uniform permutation of the whole table
would give.  Every partition then permutes its own rows and deals them out by those
counts, the rows are exchanged once, and each shard is permuted again, in pieces.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.tables import interval_of, stored

PARTITION_BITS = 33  # monotonically_increasing_id: partition number above, row number below


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement from ``good + bad`` are good.

    Inverts the distribution over twelve standard deviations around its mean; what lies
    outside is below double precision.  Unlike NumPy's sampler it has no limit of 10^9 rows.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * (good / total)
    width = 12 * math.sqrt(mean * (bad / total) * ((total - draws) / max(1, total - 1))) + 20
    first, last = max(low, int(mean - width)), min(high, int(mean + width))
    k = np.arange(first, last, dtype=float)
    log_weight = np.concatenate([[0.0], np.cumsum(np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))))])
    reach = np.cumsum(np.exp(log_weight - log_weight.max()))
    return first + int(np.searchsorted(reach, rng.random() * reach[-1], side="right"))


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """Rows going from each sender to each receiver, with exactly these row and column sums."""
    rng = np.random.default_rng(seed)
    left = list(received)
    matrix = np.zeros((len(sent), len(received)), dtype=np.int64)
    for i, draws in enumerate(sent):
        rest = sum(left)
        for j, room in enumerate(left):
            rest -= room
            taken = hypergeometric(rng, room, rest, draws)
            matrix[i, j], left[j], draws = taken, room - taken, draws - taken
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 17, piece_rows: int = 100_000,
                        max_partitions: int = 65_536) -> DataFrame:
    """Every row of ``rows`` with ``shard`` (0 to shards - 1) and its place ``slot`` there (gapless from 0).

    Shard sizes differ by one at most.  A shard is received in random pieces of about ``piece_rows``
    rows, so no task holds a whole shard, however large it is; a piece should fit into a task's
    memory.  The matrix has ``shards`` columns and a row per partition, ``max_partitions`` at most.
    Nulls, equal rows and long texts travel as they are; an empty table gives an empty result.
    Input columns called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    local = (rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")).coalesce(max_partitions)
             .sortWithinPartitions(F.rand(seed)).withColumn("at", F.monotonically_increasing_id()))
    local = stored(local, "shuffle").select(
        "row", "at", F.shiftright("at", PARTITION_BITS).alias("sender"),
        F.col("at").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1)).alias("rank"))
    sent = sorted((r["sender"], r["count"]) for r in local.groupBy("sender").count().collect())

    total = sum(n for _, n in sent)
    matrix = communication_matrix([n for _, n in sent], [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = local.sparkSession.createDataFrame(
        [(sender, line.tolist()) for (sender, _), line in zip(sent, matrix.cumsum(axis=1))],
        "sender long, ends array<long>")

    chance = F.xxhash64(F.lit(seed), F.col("at"))
    dealt = local.join(F.broadcast(ends), "sender").select(
        "row", "at", interval_of(F.col("ends"), F.col("rank"), shards).alias("shard"),
        F.pmod(chance, F.lit(total // (shards * piece_rows) + 1)).alias("piece"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(dealt.groupBy("shard", "piece").count(), "pieces").select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # Joined by the same columns as the window, so the rows are exchanged once either way.
    again = Window.partitionBy("shard", "piece").orderBy(chance, "at")
    return dealt.join(pieces, ["shard", "piece"]).withColumn("slot", F.col("start") + F.row_number().over(again) - 1).select(
        *[F.col("row").getField(c).alias(c) for c in kept], F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
