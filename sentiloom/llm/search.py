"""Ranked search of documents for many texts at once, without random access.

A block of documents holds, for every term searched for, the documents with that term, the
greatest contribution first.  These lists are read from the top, all to the same depth.  What
has been read of a document is the least it can score; the last contribution read in each list
limits what may still come.  Reading ends when nobody outside the best can catch up and their
scores are final.  The best of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.tables import LETTERS_AND_DIGITS, map_frames, stored

Item = tuple[int | None, list[int]]  # an item's id and its terms' numbers
List = tuple[np.ndarray, np.ndarray]  # documents with a term and what it adds to their scores, greatest first


def terms(text: str | bytes) -> list[bytes]:
    text = text.encode("utf-8", "replace") if isinstance(text, str) else text
    return text.translate(LETTERS_AND_DIGITS).split()


def best_documents(lists: list[List], number: int, k: int, least: int = 1, depth: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of ``number`` with the highest sums of at least ``least``, and their sums.

    Equal sums go by document number.
    """
    score, unread, begin = np.zeros(number, np.int64), np.ones((len(lists), number), bool), 0
    while True:
        bound = np.zeros(number, np.int64)  # what a document may still gain
        for (docs, gains), missing in zip(lists, unread):
            now = docs[begin:depth]
            score[now] += gains[begin:depth]
            missing[now] = False
            if depth < len(gains):
                bound += missing * gains[depth]
        needed = max(least, int(np.partition(score, -k)[-k])) if number >= k else least
        rivals = np.flatnonzero(score + bound >= needed)
        if not bound[rivals].any():
            best = rivals[np.lexsort((rivals, -score[rivals]))][:k]
            return best, score[best]
        begin, depth = depth, 2 * depth


def _lists(frame: pd.DataFrame, weights: np.ndarray, texts: int, total: int) -> list[List]:
    """What each term adds to the score of each document of a block, one list per term."""
    sizes = frame["terms"].str.len().to_numpy(np.int64)
    doc = np.repeat(np.arange(len(frame)), sizes)
    term, times = (np.concatenate([np.empty(0, np.int64), *frame[c]]).astype(np.int64) for c in ("terms", "times"))
    length = 10 + 90 * frame["n_terms"].to_numpy(np.int64) * texts // max(1, total)
    gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    order = np.lexsort((-gains, term))
    cuts = np.searchsorted(term[order], np.arange(1, len(weights)))
    return list(zip(np.split(doc[order], cuts), np.split(gains[order], cuts)))


def _search(docs: DataFrame, texts: list[tuple[int | None, str]], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for one block of items."""
    spark = docs.sparkSession
    number: dict[bytes, int] = {}
    items = [(item_id, [number.setdefault(t, len(number)) for t in dict.fromkeys(terms(text))]) for item_id, text in texts]
    shared = spark.sparkContext.broadcast(number)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            words = [terms(t) for t in frame["text"]]
            found = [np.unique(np.array([known[w] for w in own if w in known], np.int32), return_counts=True) for own in words]
            yield frame[["doc_id"]].assign(n_terms=[len(own) for own in words], terms=[t for t, _ in found],
                                           times=[n.astype(np.int32) for _, n in found])

    counted = stored(map_frames(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")), count,
                                "doc_id long, n_terms long, terms array<int>, times array<int>"), "terms")
    n_texts, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(max(1, len(number)), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms only
        weights[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1)))
    wanted = spark.sparkContext.broadcast((items, weights))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weights = wanted.value
        for frame in frames:
            frame = frame.sort_values("doc_id", na_position="last", ignore_index=True)
            lists, found = _lists(frame, weights, n_texts, total), []
            for i, (item_id, own) in enumerate(items):
                best, score = best_documents([lists[t] for t in own if weights[t]], len(frame), k)
                found.append(pd.DataFrame({"item": i, "doc_id": frame["doc_id"].iloc[best].array, "score": score}).assign(
                    item_id=pd.Series([item_id] * len(best), dtype="Int64")))
            yield pd.concat(found, ignore_index=True)

    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (map_frames(counted.where(F.size("terms") > 0), search, "item long, item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` rows of ``docs`` (``doc_id, text``) that match each of ``items`` (``item_id, text``) best.

    Returns ``item_id, rank, doc_id, score`` with scores above 0, equal ones by doc_id, a null one last.
    Terms are runs of letters, digits and characters beyond ASCII.  Rare terms weigh more, and
    further uses of a term add less and less, the less the longer the document.  Null texts have no
    terms.  Repeated documents are ranked each on their own, repeated items once; items that share an id
    but not their text have a ranking each.  Items go to the tasks in blocks of ``block_chars``
    characters, one pass over the documents each.  Other columns are ignored.
    """
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, (_search(docs, block, k) for block in _blocks(items, block_chars)), none)
