"""The post feed: the stream's source filters and de-duplication of re-deliveries.

A post is eligible for classification when it is tagged exactly ``en`` (no
language is detected from the text), is not flagged as a repost (a missing
flag is not a repost) and its raw text does not start with ``RT``
(case-sensitive and untrimmed; null text counts as empty and passes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The predicates are written as plain comparisons so that Parquet can evaluate
# them in the scan; a null result drops the row, which is what a missing
# language tag must do.

def is_english() -> Column:
    return F.col("lang") == F.lit("en")


def is_not_repost() -> Column:
    return F.col("is_repost").isNull() | (F.col("is_repost") == F.lit(False))


def has_no_rt_prefix() -> Column:
    return F.col("content").isNull() | ~F.col("content").startswith("RT")


def eligible() -> Column:
    """All three source filters; their order does not matter."""
    return is_english() & is_not_repost() & has_no_rt_prefix()


def filter_language(posts: DataFrame) -> DataFrame:
    return posts.where(is_english())


def drop_reposts(posts: DataFrame) -> DataFrame:
    return posts.where(is_not_repost())


def drop_rt_prefix(posts: DataFrame) -> DataFrame:
    return posts.where(has_no_rt_prefix())


def select_eligible(posts: DataFrame) -> DataFrame:
    """Keep the posts the classifier sees; every delivered row stays."""
    return posts.where(eligible())


def distinct_posts(posts: DataFrame, columns: list[str], copies_col: str | None = None) -> DataFrame:
    """One row per ``post_id``, taken from the post's earliest delivery.

    Re-deliveries normally agree on every column but ``received_at``; when
    they do not (a later copy with its text missing, say), the first delivery
    wins.  Implemented as an aggregate (``min_by``) with map-side partial
    aggregation, so a post delivered very many times is collapsed inside each
    input task before the shuffle instead of piling up in one reducer.
    ``copies_col`` keeps the number of delivered rows of each post.
    """
    others = [c for c in columns if c != "post_id"]
    aggs = []
    if others:
        # A bare fixed-width column is aggregated by hashing; a struct needs a sort.
        first = F.col(others[0]) if len(others) == 1 else F.struct(*others)
        aggs.append(F.min_by(first, "received_at").alias("_first"))
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    if not aggs:
        return posts.select("post_id").distinct()
    out = posts.groupBy("post_id").agg(*aggs)
    return out.select("post_id", *[F.col("_first" if len(others) == 1 else f"_first.{c}").alias(c) for c in others],
                      *([copies_col] if copies_col else []))
