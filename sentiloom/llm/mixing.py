"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target over its
size.  Laid end to end these expectations form a line; it is shifted by one random offset, and
a document is taken once for each whole number that its stretch crosses.  Documents lie in order
of size, so the words taken from a source miss its target by less than its longest document.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import ROW_ID, by_row, in_order, stored

BLANKS = " \t\n\x0b\f\r"


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sources`` (``source, source_size``) with ``target``: all sizes together, shared by weight.

    The sources take the weights in turn, in order of code points, a null one last.  No target
    exceeds ``most`` times its source's size; what is too much is shared among the others, and so on.
    """
    weighted = stored(in_order(sources, F.asc_nulls_last("source")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))), "sources")
    level = 0.0  # target per weight of the sources that are not full
    while True:
        full = most * F.col("source_size") < F.lit(level) * F.col("weight")
        size, held, open_weight = weighted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
            F.col("source_size"), F.when(full, F.col("source_size")), F.when(~full, F.col("weight")))]).first()
        higher = (size - most * held) / open_weight if open_weight else level
        if higher <= level:
            return weighted.withColumn("target", F.least(most * F.col("source_size").cast("double"), F.lit(level) * F.col("weight")))
        level = higher


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, source, size, source_size, target, copies, taken``: words of the text, of its
    source, and wanted from the source; the row's copies (``most`` at most) and their words.  A
    null text has no words.  Equal rows are sampled one by one, and a rerun takes the same.  A source
    without words is taken zero times.  Other columns are ignored.
    """
    bare = F.btrim("text", F.lit(BLANKS))
    size = F.when(bare != "", F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0)
    sized = stored(docs.select("doc_id", "source", size.cast("long").alias("size")), "sizes")
    placed = in_order(sized, F.asc_nulls_last("source"), F.col("size"), F.asc_nulls_last("doc_id"))
    sources = stored(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first")), "sources")
    # The written table's size is known: Spark sends it to all tasks if small, else it splits hot sources.
    targets = stored(source_targets(sources, weights, most).select(
        F.col("source").alias("of"), "source_size", "first", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected")), "targets")
    # A fraction of few binary digits, so that adding it to a whole number is exact.
    offset = F.lit((random.Random(seed).randrange(1024) + 0.5) / 1024)
    rank = F.col("place") - F.col("first")
    copies = F.floor((rank + 1) * F.col("expected") + offset) - F.floor(rank * F.col("expected") + offset)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, all columns kept."""
    rows = stored(docs.withColumn(ROW_ID, F.monotonically_increasing_id()), "mixed")
    taken = stored(mix(by_row(rows), **options).where("copies > 0").select(F.col("doc_id").alias(ROW_ID), F.col("copies").alias("_copies")), "taken")
    return rows.join(taken, ROW_ID).withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
