"""Near-duplicate documents by SimHash, linked at a small bit distance.

Two fingerprints at distance three meet in the middle: one turns one bit, the other two.  So
every fingerprint emits its variants, the variants are shuffled, and equal ones bring together
whatever lies within reach.  Three observations keep the variants few without losing a link:

* fingerprints an odd distance apart differ in the parity of their bits, so only those of odd
  parity need to turn two bits;
* of three differing bits two lie in the same half of the fingerprint, so only pairs of bits
  within a half are turned;
* fingerprints that meet where one of them turned at most one bit are close enough, so one such
  fingerprint is linked to all others there and no pairs within the group are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.components import connected_components
from sentiloom.llm.tables import map_frames, stored

SINGLE = 64
# What a variant turns: nothing, one bit, or two bits of the same half.
TURNED = np.array([0, *(1 << i for i in range(64)),
                   *(1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2))],
                  dtype=np.uint64).view(np.int64)


def fingerprint(text: str, shingle: int = 3, seed: int = 42, block: int = 1 << 18) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles count each time.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
    if not words:
        return 0
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(last), block):
        digests = b"".join([digest(joined[a:b], seed) for a, b in
                            zip(first[at:at + block].tolist(), last[at:at + block].tolist())])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "print": [fingerprint(t, shingle) for t in frame["text"]]})

    return map_frames(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), batches, "doc_id long, print long")


def _meetings(max_bits: int):
    """From variants in order: edges between fingerprints that share one and are close enough."""
    def edges(variant: np.ndarray, turned: np.ndarray) -> pd.DataFrame:
        new = np.concatenate([[True], variant[1:] != variant[:-1]])
        shared = ~(new & np.concatenate([new[1:], [True]]))
        variant, turned, new = variant[shared], turned[shared], new[shared]
        prints, at = variant ^ TURNED[turned], np.arange(len(variant))
        if not len(at):
            return pd.DataFrame({"u": prints, "v": prints})
        near = np.minimum.reduceat(np.where(turned <= SINGLE, at, len(at)), np.flatnonzero(new))[np.cumsum(new) - 1]
        met = (near < len(at)) & (near != at)
        u, v = prints[near[met]], prints[met]
        close = np.bitwise_count((u ^ v).view(np.uint64)) <= max_bits
        return pd.DataFrame({"u": u[close], "v": v[close]}).drop_duplicates()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        variant, turned = np.empty(0, np.int64), np.empty(0, np.int32)
        for frame in chain(frames, [None]):
            if frame is None:
                yield edges(variant, turned)
            elif len(frame):
                variant = np.concatenate([variant, frame["variant"].to_numpy()])
                turned = np.concatenate([turned, frame["turned"].to_numpy()])
                whole = np.searchsorted(variant, variant[-1])  # the last variant may go on in the next batch
                yield edges(variant[:whole], turned[:whole])
                variant, turned = variant[whole:], turned[whole:]

    return batches


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``u, v``: links that connect all of the distinct ``prints`` (``print``) within ``max_bits`` (2 or 3)."""
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")
    every = len(TURNED) - 1 if max_bits == 3 else SINGLE
    turned = F.when(F.bit_count("print") % 2 == 1, F.sequence(F.lit(1), F.lit(every))).otherwise(
        F.sequence(F.lit(0), F.lit(SINGLE)))
    # A print becomes hundreds of rows, so even a small table is spread over all tasks first.
    spread = prints.select("print").repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = spread.select("print", F.explode(turned).alias("turned")).select(
        F.col("print").bitwiseXOR(F.get(F.lit(TURNED), F.col("turned"))).alias("variant"), "turned")
    return variants.repartition("variant").sortWithinPartitions("variant").mapInPandas(
        _meetings(max_bits), "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``max_bits``
    apart.  Only distinct fingerprints are compared, so exact copies cost nothing.  Texts
    without words, null ones among them, share the fingerprint zero.  A row without doc_id is
    linked like any other but never names a component.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(close_fingerprints(first, max_bits)).withColumnRenamed("node", "print")
    linked = stored(linked.join(first, "print"), "linked")
    lowest = stored(linked.groupBy("root").agg(F.min("first_id").alias("lowest_id")), "linked")
    groups = first.join(linked.join(lowest, "root").select("print", "lowest_id"), "print", "left").select(
        "print", F.coalesce("lowest_id", "first_id").alias("component_id"))
    return prints.join(stored(groups, "groups"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
