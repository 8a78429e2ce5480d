"""Token ids of whole texts, every word encoded once."""

from __future__ import annotations

import json
import re
from array import array

from sentiloom.llm.bpe import CHUNK, WordMemory

# How the word-level vocabulary splits lower-cased text, as its tokenizer file states it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for texts of these characters alone, whose lower case and normal form Python and the library agree on.
LETTERS = "a-zßà-öø-įı-ž"
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^ \t\n\r\f\v{LETTERS}0-9]+")
LATIN_TEXT = re.compile(r"[ \t\n\r\f\v!-~À-ÖØ-öø-įı-ž]*")


class TextEncoder:
    """Encodes texts as the tokenizer library does, without special tokens.

    White space must be a word boundary of the tokenizer.  Chunks between blanks are remembered;
    if the tokenizer splits words by ``WORD_PATTERN``, Latin texts are remembered word by word,
    so that punctuation makes no new chunks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.encode, self.tokenize = library.encode, library.model.tokenize
        self.split = library.pre_tokenizer.pre_tokenize_str if library.pre_tokenizer else None
        with open(path, encoding="utf-8") as file:
            self.by_word = json.dumps(WORD_PATTERN) in file.read(10_000)
        self.chunks, self.words = WordMemory(self.chunk), WordMemory(self.word)

    def chunk(self, chunk: str) -> bytes:
        return array("I", self.encode(chunk, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        parts = [word] if word.isascii() else [part for part, _ in self.split(word)]
        return array("I", [token.id for part in parts for token in self.tokenize(part)]).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self.by_word and "<|" not in text and LATIN_TEXT.fullmatch(text):
            return b"".join(map(self.words.__getitem__, LATIN_WORD.findall(text.lower())))
        return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))
