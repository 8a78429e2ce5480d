"""Drawing documents that resemble a target set, by importance resampling.

Runs of words are counted in hashed buckets, over all documents and over the target texts.  How
much more often the targets use a bucket is its gain; a document's weight is the mean gain of its
runs.  Adding Gumbel noise to the weights and taking the highest scores draws without
replacement.  The lowest score drawn is found by counting, not by sorting all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import LETTERS_AND_DIGITS, in_order, map_frames, stored

LAST_ID = (1 << 63) - 1


def word_runs(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to ``longest`` words."""
    words = text.translate(LETTERS_AND_DIGITS).split()
    codes = list(map(crc32, words))
    found, spaced = codes[:], [b" " + w for w in words]
    for n in range(1, longest):
        codes = list(map(crc32, spaced[n:], codes))  # a checksum goes on where the shorter run's ended
        found += codes
    return len(words), (np.array(found, np.uint32) % buckets).astype("<u2")


def hashed_runs(texts: DataFrame, keys: list[str], longest: int, buckets: int) -> DataFrame:
    """``keys``, ``n_words`` and ``runs``, the buckets as little-endian 16-bit numbers, written as a table."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [word_runs(t, longest, buckets) for t in frame["text"]]
            yield frame[keys].assign(n_words=[n for n, _ in found], runs=[r.tobytes() for _, r in found])

    schema = ", ".join([*(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys), "n_words long, runs binary"])
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return stored(map_frames(texts.select(*keys, text), batches, schema), "word-runs")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket.  Every task adds up its own, so the driver sees sums of ``buckets`` numbers only."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["runs"]), "<u2"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInPandas(batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def lowest_reaching(rows: DataFrame, value: Column, wanted: int, ways: int = 16) -> int:
    """The lowest number that ``wanted`` values don't exceed, by bisection.

    Each job counts the rows up to ``ways - 1`` numbers in between and leaves one stretch of ``ways``.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // ways for i in range(ways)})
        counts = rows.agg(*[F.count_if(value <= F.lit(c)) for c in cuts]).first()
        ends = [low - 1, *cuts, high]
        low, high = next((a + 1, b) for (a, b), n in zip(pairwise(ends), [*counts, wanted]) if n >= wanted)
    return low


def resample(docs: DataFrame, targets: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id, text``).

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn, those with
    the highest scores, and ranked from 1 on; equal scores go by doc_id, a null one last.  ``rank`` is null
    for all others.  ``targets`` has a ``text``.  Null texts have no words and weigh 0.  Rows equal
    in score and doc_id are interchangeable: as many are drawn as there is room for.  At most 65,536
    ``buckets``.  Other columns are ignored.
    """
    hashed = hashed_runs(docs, ["doc_id"], longest, buckets)
    own, wanted = bucket_counts(hashed, buckets), bucket_counts(hashed_runs(targets, [], longest, buckets), buckets)
    here, there = int(own.sum()) + buckets, int(wanted.sum()) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there)))
                      for s, t in zip(own.tolist(), wanted.tolist())])

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [gains[np.frombuffer(runs, "<u2")] for runs in frame["runs"]]
            yield frame[["doc_id", "n_words"]].assign(
                n_features=[len(g) for g in found], weight=[int(g.sum()) // max(1, len(g)) for g in found])

    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(map_frames(hashed, batches, "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "scores")
    long_enough = F.col("n_words") >= min_words
    eligible = scored.where(long_enough)
    number = percent * eligible.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not number:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    below, doc_id = -F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID))
    cutoff = lowest_reaching(eligible, below, number)
    room = number - eligible.where(below < cutoff).count()
    last = lowest_reaching(eligible.where(below == cutoff), doc_id, room)
    drawn = long_enough & ((below < cutoff) | ((below == cutoff) & (doc_id <= F.lit(last))))
    ranked = in_order(scored.where(drawn).select(columns), F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.select(*columns, F.when(F.col("place") < number, F.col("place") + 1).alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
