"""Finding benchmark items in documents, small edits included.

An item that occurs with at most k edits leaves one of any k + 1 pieces of it untouched.  So an
automaton looks for exact pieces, and each hit is verified by Myers' bit-parallel edit distance
over the surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import by_row, map_frames, numbered, without

GAP = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-cased words with single spaces; punctuation and line breaks don't tell texts apart."""
    return GAP.sub(" ", text.lower()).strip()


def best_match(masks: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between a pattern of ``length`` characters and any substring of ``text``.

    ``masks`` has a bit for each place of a character in the pattern.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    more, less, distance, best = full, 0, length, length
    for char in text:
        equal = masks.get(char, 0)
        vertical = equal | less
        horizontal = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(horizontal | more), more & horizontal
        distance += bool(up & top) - bool(down & top)
        best = min(best, distance)
        up, down = up << 1, down << 1
        more, less = (down | ~(vertical | up)) & full, up & vertical & full
    return best


class ItemFinder:
    """Looks for a block of benchmark items in one text after the other.

    Items under ``min_chars`` characters are found as whole words without edits.
    """

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int):
        import ahocorasick

        self.items, self.pieces = [], ahocorasick.Automaton()
        for number, (item_id, text) in enumerate(items):
            errors = int(len(text) * error_rate) if len(text) >= min_chars else 0
            text = text if len(text) >= min_chars else f" {text} "
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            self.items.append(((item_id, None if item_id is not None else number), len(text), errors, masks))
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                self.pieces.get(text[begin:end], None) or self.pieces.add_word(text[begin:end], [])
                self.pieces.get(text[begin:end]).append((number, end))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[tuple[int | None, int | None], int]:
        """Distance of each item that occurs within its error budget, by its id and, without one, its place in the block."""
        text, found, tried = f" {plain(text)} ", {}, set()
        for at, places in self.pieces.iter(text):
            for number, end in places:
                start = at + 1 - end  # where the item begins if nothing before the piece was edited
                item_id, length, errors, masks = self.items[number]
                if found.get(item_id) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                distance = best_match(masks, length, text[max(0, start - errors):start + length + errors])
                if distance <= errors:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = plain(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 30,
                       block_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, item_id, distance`` for every benchmark item found in a whole text of ``docs``.

    An item may differ by ``error_rate`` edits per character of its plain form.  Items are sent
    to the tasks in blocks of ``block_chars`` characters, one pass over the documents each, so
    a benchmark of any size fits.  Items under ``min_chars`` characters, which small
    edits would turn into others, must occur as they are, as whole words.  Null and empty texts
    match nothing.  An item without id is reported with a null one.  Repeated rows are reported
    again, repeated items once.  Other columns are ignored.
    """
    texts, context = docs.select("doc_id", "text").where("text is not null"), docs.sparkSession.sparkContext

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast(block)

        def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_rate, min_chars) if shared.value else None
            for frame in frames:
                rows = [(doc_id, item_id, distance) for doc_id, text in zip(frame["doc_id"], frame["text"])
                        for (item_id, _), distance in (finder.find(text).items() if finder else ())]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"]).astype({"item_id": "Int64"})

        return map_frames(texts, batches, "doc_id long, item_id long, distance int")

    return reduce(DataFrame.unionByName, map(search, _blocks(benchmark, block_chars)))


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, all columns kept."""
    rows = numbered(docs)
    return without(rows, find_contamination(by_row(rows), benchmark, **options)).select(docs.columns)
