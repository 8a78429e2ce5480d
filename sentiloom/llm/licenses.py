"""Licence of every file in a source tree: from its own notice, else from the nearest directory.

The words around every sign of a licence are compared with known notices by the cosine of their
TF-IDF vectors, with document frequencies counted over all files.  A notice of another version or
variant is not a match, however close it is.  A file without a notice inherits from the licence
file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.license_texts import LICENSES
from sentiloom.llm.tables import map_frames, stored

WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
# Words that only licence notices are made of; windows are laid around them.
SIGNAL = re.compile(r"licen[cs]e|copying|gpl|rights|redistribution|permission|cc$|cc\d|unencumbered")
# What tells licences of one family apart, beside the number that follows one of the second group and
# the word after "SPDX-License-Identifier".
VARIANTS = {"affero", "lesser", "library", "nc", "nd", "neither", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike"}
BEFORE_VERSION = {"agplv", "apache", "artistic", "attribution", "bsd", "bsl", "by", "cc", "epl", "gfdl", "gpl", "gplv", "lgplv", "license",
                  "licence", "mit", "mpl", "v", "version"} | VARIANTS


def _terms(text: str) -> list[str]:
    """Words and numbers, a closing .0 left out."""
    return [w.removesuffix(".0") for w in WORD.findall(text.lower())]


def _variant(words: list[str]) -> frozenset[str]:
    return frozenset(w for before, w in zip(["", *words], words)
                     if w in VARIANTS or before == "identifier" or (w[0].isdigit() and before in BEFORE_VERSION))


class Matcher:
    """Compares the words around each signal with notices, TF-IDF weighted."""

    def __init__(self, frequency: dict[str, int], files: int, licenses: dict[str, list[str]], min_cosine: float):
        self.frequency, self.files, self.min_cosine = frequency, files, min_cosine
        # First signal, then words before it and in all, then variant: one window serves all notices of its shape.
        self.notices: dict[str, dict[tuple[int, int], dict[frozenset[str], list[tuple[str, dict[str, float]]]]]] = {}
        for name, texts in licenses.items():
            for words in map(_terms, texts):
                first = next(i for i, w in enumerate(words) if SIGNAL.match(w))
                shape = self.notices.setdefault(words[first], {}).setdefault((first, len(words)), {})
                shape.setdefault(_variant(words), []).append((name, self.vector(words)))

    def vector(self, words: list[str]) -> dict[str, float]:
        weights = {t: n * (math.log((self.files + 1) / (self.frequency.get(t, 0) + 1)) + 1) for t, n in Counter(words).items()}
        size = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / size for t, w in weights.items()}

    def best(self, text: str) -> tuple[float, str | None]:
        """Cosine and licence of the longest notice in the text, the closest and then the first one if several are as long."""
        words, found = _terms(text), (0, 0.0, None)
        for at in [i for i, w in enumerate(words) if SIGNAL.match(w)]:
            for (before, length), variants in self.notices.get(words[at], {}).items():
                # The window lies as the notice does around its first signal; it may run over line breaks.
                window = words[at - before:at - before + length] if at >= before else []
                notices = variants.get(_variant(window), []) if window else []
                own = self.vector(window) if notices else {}
                for name, notice in notices:
                    cosine = sum(w * own.get(t, 0.0) for t, w in notice.items())
                    if cosine >= self.min_cosine and (length, cosine) > found[:2]:
                        found = (length, cosine, name)
        return found[1:]


def _document_frequency(files: DataFrame, licenses: dict[str, list[str]]) -> tuple[dict[str, int], int]:
    known = {t for texts in licenses.values() for text in texts for t in _terms(text)}

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            counts[""] += len(frame)  # the number of files
            for text in frame["text"]:
                counts.update(known.intersection(_terms(text)))
        yield pd.DataFrame(list(counts.items()), columns=["term", "n"])

    rows = (files.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(batches, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())  # at most one row per template word
    counts = {r["term"]: r["n"] for r in rows}
    return counts, counts.pop("", 0)


def scan_licenses(files: DataFrame, licenses: dict[str, list[str]] = LICENSES, min_cosine: float = 0.8) -> DataFrame:
    """``doc_id, path, license, cosine, origin`` for each row of ``files`` (``doc_id, path, text``).

    ``origin`` is ``own`` for a notice in the file itself, ``inherited`` for the licence file of
    the nearest directory at or above it, and null, with a null licence, if there is neither.
    ``licenses`` maps names to notices, each with one of the words in ``SIGNAL``.  Whole texts are
    searched, and the longest notice in a file decides; of an SPDX expression the first licence counts.  A null text has no notice; a null path is a directory of its own
    with nothing to inherit.  Of several licence files in a directory the best match counts, then
    the name that sorts last.  Repeated rows repeat; other columns are ignored.
    """
    frequency, number = _document_frequency(files, licenses)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(frequency, number, licenses, min_cosine)
        for frame in frames:
            best = [matcher.best(t) for t in frame["text"]]
            yield frame[["doc_id", "path"]].assign(
                license=[name for _, name in best], cosine=[c for c, _ in best])

    own = stored(map_frames(files.select("doc_id", "path", F.coalesce("text", F.lit("")).alias("text")), batches,
                            "doc_id long, path string, license string, cosine double")
                 .withColumn("dir", F.regexp_replace("path", "/?[^/]*$", "")), "licenses")
    given = (own.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
             .groupBy("dir").agg(F.max(F.struct("cosine", "license")).alias("given")))
    # Every directory once with all directories above it; the longest one with a licence file is nearest.
    parts = F.split("dir", "/")
    above = (own.where("dir is not null").select("dir").distinct().withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .select("dir", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("above")))
    nearest = stored(above.join(given.withColumnRenamed("dir", "above"), "above").groupBy("dir")
                     .agg(F.max_by("given", "depth").alias("given")), "licenses")
    has_own = F.col("license").isNotNull()
    return own.join(nearest, "dir", "left").select(
        "doc_id", "path", F.coalesce("license", "given.license").alias("license"),
        F.when(has_own, F.col("cosine")).otherwise(F.col("given.cosine")).alias("cosine"),
        F.when(has_own, "own").when(F.col("given").isNotNull(), "inherited").alias("origin"))
