"""Removing long byte strings that occur earlier in the corpus, exactly and whatever their place.

A suffix array of the whole corpus would not fit any task, so equal strings are first brought
together.  Every window of ``min_length`` bytes names an anchor: the 32-byte gram inside it with
the lowest hash.  Equal windows name equal anchors.  Grams that very many texts hold come last in
this order, so a line that a third of all documents share rarely names one.  Neighbouring windows
with one anchor form a run, and runs are shuffled by their gram:

* a gram seen once needs no further work, and that is most text;
* a run whose bytes all occurred in an earlier run is removed as a whole;
* the few runs left, with one gram and different bytes, are compared by an enhanced suffix array
  of their surroundings.  Its common-prefix intervals are found with a stack, and those whose
  occurrences differ in the byte before them are the maximal repeats;
* a gram with more different surroundings than one suffix array should hold has its windows
  brought together one by one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import map_frames, stored

GRAM = 32
BLOCK = 1 << 21  # bytes looked at together
SLOT_BITS = 20  # grams are counted by this many bits of their hash
COMMON = 1 << 21  # a gram is common if it is more than one in this many
NO_ID = -(1 << 63)
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    n = len(data)
    if n < GRAM:
        return np.empty(0, np.uint64)
    eight = np.empty(n - 7, np.uint64)  # the eight bytes from each position on
    for at in range(min(8, n - 7)):
        eight[at::8] = np.frombuffer(data, "<u8", (n - at) // 8, at)
    hashes = sum(eight[8 * i:n - GRAM + 1 + 8 * i] * MIX[i] for i in range(4))
    hashes ^= hashes >> np.uint64(29)
    return hashes * MIX[0]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def runs(data: bytes, ends: np.ndarray, min_length: int, common: np.ndarray | None = None
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run in ``data``, and its gram's hash.

    ``ends`` are the ends of the texts that ``data`` joins; no window crosses them.  Grams whose
    slot is marked in ``common`` are anchors only of windows without any other gram.
    """
    if len(data) < min_length:
        return (np.empty(0, np.int64),) * 3
    hashes = gram_hashes(data)
    if common is not None:
        hashes = (hashes >> np.uint64(1)) | (common[_slots(hashes)].astype(np.uint64) << np.uint64(63))
    width, lowest, reach = min_length - GRAM + 1, hashes, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (hashes[:len(lowest) - 1] == lowest[:-1])
    inside = np.ones(len(lowest) + min_length, bool)
    for end in ends:
        inside[max(0, end - min_length + 1):end] = False
        new[end:end + 1] = True
    inside = inside[:len(lowest)]
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(lowest)) - 1
    whole = inside[first]
    return first[whole], last[whole], lowest[first[whole]].view(np.int64)


def _blocks(frame: pd.DataFrame, min_length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: bytes, ends, doc ids and where in its text each part begins."""
    parts, size = [], 0
    for doc_id, text in zip(frame["doc_id"], frame["text"]):
        for at in range(0, max(1, len(text) - min_length + 1), BLOCK):  # parts overlap by a window less one byte
            part = text[at:at + BLOCK + min_length - 1]
            parts.append((part, doc_id, at))
            size += len(part)
            if size >= BLOCK:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    return (b"".join(p for p, _, _ in parts), np.cumsum([len(p) for p, _, _ in parts]),
            np.array([d for _, d, _ in parts], np.int64), np.array([a for _, _, a in parts], np.int64))


def common_slots(texts: DataFrame, min_length: int) -> np.ndarray:
    """Marks, as packed bits, the slots of grams that make up more than one in ``COMMON`` of all.

    Every task counts its whole texts and reports the slots that stand out there.  A slot marked
    or missed by chance changes how evenly the work spreads, never which bytes repeat.
    """
    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for frame in frames:
            for data, *_ in _blocks(frame, min_length):
                seen += np.bincount(_slots(gram_hashes(data)), minlength=len(seen))
        total = int(seen.sum())
        mean = total / len(seen)
        slot = np.flatnonzero(seen > mean + 8 * mean ** 0.5 + 8)
        yield pd.DataFrame({"slot": np.append(slot, -1), "n": np.append(seen[slot], total)})

    found = stored(texts.mapInPandas(counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), "gram-counts")
    total = sum(r["n"] for r in found.where("slot < 0").collect())
    marked = np.zeros(1 << SLOT_BITS, bool)
    marked[[r["slot"] for r in found.where((F.col("slot") >= 0) & (F.col("n") * COMMON > total)).collect()]] = True
    return np.packbits(marked)


RUN = "gram long, bytes long, doc_id long, first int, last int, removed boolean"


def _earliest_first(found: pd.DataFrame) -> pd.DataFrame:
    """Runs in corpus order, all but the earliest of equal ones marked as removed.

    A repeated row has its runs at the same places, which are not earlier: they count once.
    """
    found = found.sort_values(["doc_id", "first"], kind="stable").drop_duplicates(["gram", "bytes", "doc_id", "first"])
    found["removed"] = found.duplicated(["gram", "bytes"])
    # Removed runs are done: any gram will do, so they spread evenly.
    found["gram"] = np.where(found["removed"], found["doc_id"] * 1_000_003 + found["first"], found["gram"])
    return found


def _all_runs(min_length: int, common_bits: np.ndarray):
    """Runs of whole texts.  Within a block only the earliest of equal runs travels as such."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.unpackbits(common_bits)
        for frame in frames:
            for data, ends, doc_ids, begins in _blocks(frame, min_length):
                first, last, gram = runs(data, ends, min_length, common)
                digest = xxhash.xxh64_digest
                code = np.frombuffer(b"".join([digest(data[a:b]) for a, b in
                                               zip(first.tolist(), (last + min_length).tolist())]), "<i8")
                text = np.searchsorted(ends, first, "right")
                shift = begins[text] - np.concatenate([[0], ends])[text]
                out = pd.DataFrame({"gram": gram, "bytes": code, "doc_id": doc_ids[text],
                                    "first": (first + shift).astype(np.int32), "last": (last + shift).astype(np.int32)})
                yield _earliest_first(out)

    return batches


def _repeated_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From runs ordered by gram, bytes and place: removed ones, and those that share a gram only.

    Keeps one run between batches, so a gram may have any number of them.
    """
    held, shared = None, False  # the latest run that is first of its bytes; whether its gram came before
    for frame in chain(frames, [None]):
        if frame is None:
            if held is not None and shared:
                yield held
            return
        yield frame[frame["removed"]]
        frame = pd.concat([held, frame[~frame["removed"]]], ignore_index=True).drop_duplicates(
            ["gram", "bytes", "doc_id", "first"])
        if not len(frame):
            continue
        gram, code = frame["gram"].to_numpy(), frame["bytes"].to_numpy()
        again = np.zeros(len(frame), bool)
        again[1:] = (gram[1:] == gram[:-1]) & (code[1:] == code[:-1])
        yield frame[again].assign(removed=True)
        own = frame[~again]
        same = own["gram"].to_numpy()[1:] == own["gram"].to_numpy()[:-1]
        before = np.concatenate([[held is not None and shared], same])
        yield own[:-1][before[:-1] | same]
        held, shared = own[-1:], bool(before[-1])


def maximal_repeats(texts: list[bytes], starts: np.ndarray, min_length: int):
    """Maximal repeats among the suffixes that begin in the first ``starts[i]`` bytes of ``texts[i]``.

    First yields the suffixes in text order, as arrays of text number and offset; then each
    repeat's length and all its occurrences, as indexes into those arrays.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    symbols[begins + sizes - 1] = 256 + np.arange(len(texts))  # every text ends in a symbol of its own
    levels, reach = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)], 1
    while reach < sizes.max() and levels[-1].max() < len(symbols) - 1:  # ranks by the first 1, 2, 4, ... symbols
        ahead = np.zeros(len(symbols), np.int64)
        ahead[:-reach] = levels[-1][reach:] + 1
        levels.append(np.unique(levels[-1] * (len(symbols) + 2) + ahead, return_inverse=True)[1])
        reach *= 2
    text = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    yield text, offset
    place = begins[text] + offset
    array = np.argsort(levels[-1][place], kind="stable")  # the suffix array
    here, there = place[array[1:]].copy(), place[array[:-1]].copy()
    common = np.zeros(len(here), np.int64)
    top = len(symbols) - 1
    for power in reversed(range(len(levels))):
        equal = levels[power][np.minimum(here, top)] == levels[power][np.minimum(there, top)]
        common += equal << power
        here, there = here + (equal << power), there + (equal << power)
    left = np.where(offset > 0, symbols[np.maximum(place - 1, 0)], -1 - text)[array]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])

    depths = np.append(np.where(common >= min_length, common, 0), 0)
    busy = (depths > 0) | (np.concatenate([[0], depths[:-1]]) > 0)
    stack: list[tuple[int, int]] = []  # common length and first index of the open intervals
    for i in np.flatnonzero(busy).tolist():
        depth, begin = int(depths[i]), i
        while stack and stack[-1][0] > depth:
            length, begin = stack.pop()
            if changes[i] > changes[begin]:  # else one byte more to the left is common as well
                yield length, array[begin:i + 1]
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, begin))


SPAN = "doc_id long, begin int, end int"


def _merged(doc_id: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """The spans of each document without overlaps."""
    order = np.lexsort((begin, doc_id))
    doc_id, begin, end = doc_id[order], begin[order], end[order]
    if not len(order):
        return pd.DataFrame({"doc_id": doc_id, "begin": begin, "end": end})
    lane = np.concatenate([[0], np.cumsum(doc_id[1:] != doc_id[:-1])]) << 40  # keeps documents apart
    reached = np.maximum.accumulate(end + lane)
    new = np.concatenate([[True], begin[1:] + lane[1:] > reached[:-1]])
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return pd.DataFrame({"doc_id": doc_id[new], "begin": begin[new], "end": reached[last] - lane[last]})


def _compared(min_length: int, enough: int = 1 << 16):
    """Spans of the surroundings, ordered by gram, that repeat an earlier one.

    Whole grams share a suffix array until it has ``enough`` bytes: small ones sort within the processor's cache.
    """
    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["gram", "doc_id", "first", "around"]).sort_values(["doc_id", "first"], ignore_index=True)
        repeats = maximal_repeats(frame["around"].tolist(), frame["starts"].to_numpy(), min_length)
        text, offset = next(repeats)
        out = [np.empty((0, 2), np.int64)]
        for length, found in repeats:
            later = found[found != found.min()]  # suffixes are numbered in corpus order
            out.append(np.stack([later, np.full(len(later), length)], axis=1))
        suffix, length = np.concatenate(out).T
        begin = frame["first"].to_numpy()[text[suffix]] + offset[suffix]
        return _merged(frame["doc_id"].to_numpy()[text[suffix]], begin, begin + length)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            gram, size = held["gram"].to_numpy(), held["around"].str.len().to_numpy().cumsum()
            begin = done = 0
            for end in (np.flatnonzero(gram[1:] != gram[:-1]) + 1).tolist():
                if size[end - 1] - done >= enough:
                    yield spans(held[begin:end])
                    begin, done = end, size[end - 1]
            held = held[begin:]
        if held is not None and len(held):
            yield spans(held)

    return batches


def _surroundings(min_length: int):
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(r["gram"], doc_id, r["first"], r["last"] - r["first"] + 1, text[r["first"]:r["last"] + min_length])
                    for doc_id, text, found in zip(frame["doc_id"], frame["text"], frame["runs"]) for r in found]
            yield pd.DataFrame(rows, columns=["gram", "doc_id", "first", "starts", "around"])

    return batches


def _single_windows(min_length: int, most: int = 1 << 18):
    """Every window of the given runs as a run of its own, about ``most`` at a time.

    Its gram and its bytes are the halves of one 128-bit hash.
    """
    def marked(rows: list[tuple[int, int, int, int]]) -> Iterator[pd.DataFrame]:
        gram, code, doc_id, first = np.array(rows, np.int64).reshape(-1, 4).T
        out = _earliest_first(pd.DataFrame({"gram": gram, "bytes": code, "doc_id": doc_id, "first": first, "last": first}))
        yield out[~out["removed"]]
        done = out[out["removed"]]
        joined = _merged(done["doc_id"].to_numpy(), done["first"].to_numpy(), done["first"].to_numpy() + min_length)
        yield pd.DataFrame({"gram": joined["doc_id"] * 1_000_003 + joined["begin"], "bytes": 0, "doc_id": joined["doc_id"],
                            "first": joined["begin"], "last": joined["end"] - min_length, "removed": True})

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[int, int, int, int]] = []
        for frame in frames:
            for doc_id, text, found in zip(frame["doc_id"], frame["text"], frame["runs"]):
                for run in found:
                    for at in range(run["first"], min(run["last"], len(text) - min_length) + 1):
                        rows.append((*struct.unpack(">qq", xxhash.xxh3_128_digest(text[at:at + min_length])), doc_id, at))
                    if len(rows) >= most:
                        yield from marked(rows)
                        rows = []
        yield from marked(rows)

    return batches


def repeated_spans(docs: DataFrame, min_length: int = 100, most_runs: int = 10_000) -> DataFrame:
    """``doc_id, begin, end``: byte spans that cover exactly what repeats an earlier string.

    A suffix array takes in at most ``most_runs`` different surroundings of one gram.
    """
    def brought_together(found: DataFrame) -> DataFrame:
        return found.repartition("gram").sortWithinPartitions("gram", "bytes", "doc_id", "first").mapInPandas(_repeated_runs, RUN)

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last")).alias("runs"))

    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text")
                        ).where(F.octet_length("text") >= min_length)
    found = stored(brought_together(texts.mapInPandas(_all_runs(min_length, common_slots(texts, min_length)), RUN)), "runs")
    shared = found.where("not removed")
    # Written tables have a known size: Spark sends them to all tasks if small, else it splits hot keys.
    common = stored(shared.groupBy("gram").count().where(F.col("count") > most_runs).select("gram"), "common-grams")
    crowded = stored(by_document(shared.join(common, "gram", "left_semi")), "crowded-runs")

    around = texts.join(by_document(shared.join(common, "gram", "left_anti")), "doc_id").mapInPandas(
        _surroundings(min_length), "gram long, doc_id long, first int, starts int, around binary")
    compared = around.repartition("gram").sortWithinPartitions("gram").mapInPandas(_compared(min_length), SPAN)
    windows = brought_together(texts.join(crowded, "doc_id").mapInPandas(_single_windows(min_length), RUN))
    whole = found.unionByName(windows).where("removed").select(
        "doc_id", F.col("first").alias("begin"), (F.col("last") + min_length).alias("end"))
    return whole.unionByName(compared)


def remove_repeats(docs: DataFrame, min_length: int = 100, carry: tuple[str, ...] = (),
                   whole_characters: bool = False) -> DataFrame:
    """Each row's ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes left of its text.

    Columns named in ``carry`` follow as they are.  With ``whole_characters`` a character that
    loses some of its bytes loses all.
    Every byte covered by a ``min_length``-byte string that also starts earlier goes: in a
    document with a smaller doc_id, or earlier in the same one.  All strings are judged on the
    input.  A null text is empty.  A repeated row repeats its result.  Different texts that share a
    doc_id count as one document and lose the same spans; rows without doc_id come first in order and are never cut.  Other columns are
    ignored.
    """
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *carry]
    schema = ", ".join(["doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
                        *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)])

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["spans"]):
                kept, at, n_spans, reached = [], 0, 0, -1
                for begin, end in sorted((s["begin"], min(s["end"], len(text))) for s in (spans if spans is not None else [])):
                    if end <= max(reached, begin):
                        continue
                    while whole_characters and text[begin] & 0xC0 == 0x80:
                        begin -= 1
                    while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                        end += 1
                    if begin > reached:
                        kept.append(text[at:begin])
                        n_spans += 1
                    at = reached = end
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((len(text), len(text) - len(left), n_spans, left))
            cut = pd.DataFrame(rows, columns=columns[1:5], index=frame.index)
            yield pd.concat([frame[["doc_id", *carry]], cut], axis=1)[columns]

    spans = stored(repeated_spans(docs, min_length), "spans").groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *carry)
            .join(spans, "doc_id", "left").transform(map_frames, batches, schema))
