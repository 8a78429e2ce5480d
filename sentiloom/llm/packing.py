"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` different ones, so the
search runs on the length histogram: a filling found once is used for as many sequences as
the counts allow.  Best-fit decreasing gives the first solution; bin completion then looks
for one with fewer sequences, filling up the largest length left, until the lower bound is
reached or the search budget is spent.  The best solution found is dealt out to the documents
by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.encoding import TextEncoder
from sentiloom.llm.tables import interval_of, map_frames, stored

Filling = tuple[int, ...]  # lengths placed in one sequence, longest first


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """No packing needs fewer sequences (Martello and Toth's second bound)."""
    number = np.zeros(capacity + 1, dtype=object)
    for length, n in counts.items():
        number[length] = n
    weight = number * np.arange(capacity + 1)
    best = -(-int(weight.sum()) // capacity)
    half = capacity // 2
    many, heavy = np.cumsum(number), np.cumsum(weight)
    for small in range(1, half + 1):
        alone = many[capacity] - many[capacity - small]
        large = many[capacity - small] - many[half]
        gaps = large * capacity - (heavy[capacity - small] - heavy[half])
        rest = heavy[half] - heavy[small - 1] - gaps
        best = max(best, int(alone + large + max(0, -(-rest // capacity))))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing on the histogram: fillings and how many sequences use each."""
    rooms: list[int] = []
    open_at: dict[int, list[tuple[Filling, int]]] = {}

    def put(filling: Filling, times: int, room: int) -> None:
        if room not in open_at:
            insort(rooms, room)
            open_at[room] = []
        open_at[room].append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(rooms, length - 1)
            room = rooms[at] if at < len(rooms) else capacity
            filling, times = open_at[room].pop() if at < len(rooms) else ((), left)
            copies = min(room // length, left)
            used = min(times, left // copies)
            if at < len(rooms):
                if used < times:
                    open_at[room].append((filling, times - used))
                if not open_at[room]:
                    del open_at[room], rooms[at]
            put(filling + (length,) * copies, used, room - length * copies)
            left -= used * copies
    return [x for found in open_at.values() for x in found]


class BinCompletion:
    """Depth-first search for a packing that wastes less than the best one known.

    At each place of a filling the ``width`` longest lengths that fit are tried, and ``tries``
    fillings around each largest length; without these limits (None) the search is exhaustive.
    """

    def __init__(self, counts: dict[int, int], capacity: int, width: int | None = 3, tries: int | None = 48):
        self.counts, self.capacity, self.width, self.tries = dict(counts), capacity, width, tries
        self.lengths = sorted(counts)

    def take(self, filling: Filling, times: int) -> None:
        """Use a filling ``times`` times; a negative number undoes it."""
        for length, copies in Counter(filling).items():
            before = self.counts[length]
            self.counts[length] = before - copies * times
            if not self.counts[length]:
                self.lengths.remove(length)
            elif not before:
                insort(self.lengths, length)

    def extend(self, taken: Filling, room: int) -> Iterator[tuple[int, Filling]]:
        """Maximal fillings around ``taken`` with their waste; an exact fit dominates all others."""
        free = [x for x in self.lengths[:bisect_right(self.lengths, min(room, taken[-1]))][-(self.width or len(self.lengths)) - len(taken):]
                if taken.count(x) < self.counts[x]][-(self.width or len(self.lengths)):]
        if not free:
            yield room, taken
        elif free[-1] == room:
            yield 0, taken + (room,)
        else:
            for x in reversed(free):
                yield from self.extend(taken + (x,), room - x)

    def choices(self) -> Iterator[tuple[int, Filling]]:
        """Undominated fillings around the largest length left, least waste first."""
        largest = self.lengths[-1]
        found = sorted(set(islice(self.extend((largest,), self.capacity - largest), self.tries)))
        kept: list[tuple[int, Filling]] = []
        for waste, filling in found:  # no longer item takes less room elsewhere than one it could replace
            if not any(len(better) == len(filling) and all(a >= b for a, b in zip(better, filling))
                       for _, better in kept):
                kept.append((waste, filling))
        return iter(kept)

    def search(self, allowed: int, budget: float) -> tuple[list[tuple[Filling, int]] | None, float]:
        """A packing wasting at most ``allowed`` tokens, if one is found, and the budget left."""
        path: list[tuple[Filling, int, int]] = []
        open_choices = [self.choices()]
        while open_choices and budget > 0:
            budget -= 1
            waste, filling = next(open_choices[-1], (0, None))
            if filling is None:
                open_choices.pop()
                if path:
                    filling, times, lost = path.pop()
                    self.take(filling, -times)
                    allowed += lost
                continue
            if waste > allowed:
                continue
            times = min(self.counts[x] // copies for x, copies in Counter(filling).items())
            times = min(times, allowed // waste) if waste else times
            self.take(filling, times)
            path.append((filling, times, waste * times))
            allowed -= waste * times
            if not self.lengths:
                return [(f, n) for f, n, _ in path], budget
            open_choices.append(self.choices())
        return None, budget


def pack_lengths(counts: dict[int, int], capacity: int, budget: float = 10_000, width: int | None = 3,
                 tries: int | None = 48) -> list[tuple[Filling, int]]:
    """Fillings and their numbers of sequences that use up ``counts`` exactly.

    The search takes at most ``budget`` steps.  With an infinite one, and neither ``width`` nor
    ``tries``, no packing has fewer sequences.
    """
    if not counts:
        return []
    best, bound = best_fit(counts, capacity), lower_bound(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    while (sequences := sum(n for _, n in best)) > bound and budget > 0:
        # The last sequence of a packing may stay partly empty; one sequence less bounds the waste.
        better, budget = BinCompletion(counts, capacity, width, tries).search((sequences - 1) * capacity - total, budget)
        if better is None:
            break
        best = better
    return best


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = True, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of each document followed by ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``keys`` as they are, ``piece, start, length, ids_crc32`` and, if asked for, ``ids``
    (little-endian unsigned 32-bit).  The ids are the tokenizer library's.  A null text is empty
    and gives the end id alone.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_path)
        end, size = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for frame in frames:
            rows = []
            for row, text in enumerate(frame["text"]):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            out = pd.DataFrame(rows, columns=["row", *names])
            yield pd.concat([frame[list(keys)].iloc[out["row"]].reset_index(drop=True), out], axis=1)

    names = ["piece", "start", "length", "ids_crc32", "ids"]
    schema = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    given = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return map_frames(docs.select(*keys, F.coalesce("text", F.lit("")).alias("text")), batches, f"{given}, {schema}")


def pack(pieces: DataFrame, capacity: int = 4096, budget: int = 10_000, salts: int = 64, key: str = "doc_id") -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and more) with ``sequence_id`` and ``offset``.

    Lengths run from 1 to ``capacity``.  The histogram (at most ``capacity`` rows) is all the
    driver sees; the plan sent to the tasks has a row per length and an entry per filling.  Ranks within a length are counted per salt, so a length that holds most rows
    is spread over many tasks by ``key``, which tells documents apart.  Repeated rows are packed each on its own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces").withColumn("salt", F.pmod(F.xxhash64(key, "piece"), F.lit(salts)))
    groups = {(r["length"], r["salt"]): r["count"] for r in pieces.groupBy("length", "salt").count().collect()}
    counts: Counter[int] = Counter()
    first = []
    for (length, salt), n in sorted(groups.items()):
        first.append((length, salt, counts[length]))
        counts[length] += n

    places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    ends: dict[int, list[int]] = {length: [] for length in counts}
    sequence = 0
    for filling, times in pack_lengths(dict(counts), capacity, budget):
        offset = 0
        for length, copies in sorted(Counter(filling).items(), reverse=True):
            begin = ends[length][-1] if ends[length] else 0
            places[length].append((begin, copies, sequence, offset))
            ends[length].append(begin + copies * times)
            offset += length * copies
        sequence += times
    most = max(map(len, ends.values()), default=1)
    plan = spark.createDataFrame(
        [(length, ends[length], places[length]) for length in ends],
        "length long, ends array<long>, places array<struct<begin: long, copies: long, sequence: long, offset: long>>")
    starts = spark.createDataFrame(first, "length long, salt long, before long")

    order = Window.partitionBy("length", "salt").orderBy(key, "piece")
    ranked = (pieces.withColumn("in_salt", F.row_number().over(order) - 1)
              .join(F.broadcast(starts), ["length", "salt"])
              .withColumn("rank", F.col("before") + F.col("in_salt"))
              .join(F.broadcast(plan), "length")
              .withColumn("place", F.get("places", interval_of(F.col("ends"), F.col("rank"), most))))
    nth = F.col("rank") - F.col("place.begin")
    return (ranked.withColumn("sequence_id", F.col("place.sequence") + F.floor(nth / F.col("place.copies")))
            .withColumn("offset", F.col("place.offset") + nth % F.col("place.copies") * F.col("length"))
            .drop("salt", "in_salt", "before", "rank", "ends", "places", "place"))
