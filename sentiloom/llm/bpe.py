"""Counting byte-pair tokens without producing them.

A word of n symbols that undergoes m merges has n - m tokens, so only the merges matter.
Symbols sit in a linked list; a heap hands out the adjacent pair of lowest rank.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import map_frames

CHUNK = re.compile(r"[^ \t\n\r\f\v]+")


class WordMemory(dict):
    """What was computed for each white-space delimited chunk, forgotten as a whole when full.

    Chunks over ``longest`` characters are computed each time, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[str], object], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = value
        return value


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens left when the lowest-ranked adjacent pair is merged until none has a rank."""
    symbols = list(symbols)
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= size or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one side has been merged meanwhile
        merges += 1
        symbols[i], symbols[j] = pair[0] + pair[1], None
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (right := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[right], i, right))
        h = before[i]
        if h >= 0 and (left := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[left], h, left))
    return size - merges


class TokenCounter:
    """Token counts as the tokenizer file defines them: its normalizer, word splitter and merge ranks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        pairs = (m.split(" ", 1) if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.vocab = spec["model"]["vocab"]
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        # Words are remembered apart from the punctuation that chunks carry.
        self.known, self.words = WordMemory(self.chunk), WordMemory(self.word)

    def word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self.word_end]
        return merged_length([s for s in symbols if s in self.vocab], self.ranks)

    def chunk(self, chunk: str) -> int:
        """Tokens of a piece of text; a special token's string counts as that one token."""
        total = len(self.special.findall(chunk))
        for part in self.special.split(chunk) if total else [chunk]:
            if part:
                normal = self.normalizer.normalize_str(part) if self.normalizer else part
                total += sum(self.words[w] for w, _ in self.splitter.pre_tokenize_str(normal) if w)
        return total

    def count(self, text: str) -> int:
        return sum(map(self.known.__getitem__, CHUNK.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    The whole text counts, without begin or end tokens.  A null text is empty and has no
    tokens.  Rows are independent, so repeated rows repeat and an empty table stays empty;
    other columns are ignored.  The tokenizer must treat white space as a word boundary.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(tokenizer_path)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"],
                                "n_tokens": [counter.count(t) for t in frame["text"]]})

    text = F.coalesce("text", F.lit(""))
    counted = map_frames(docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")),
                         batches, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
