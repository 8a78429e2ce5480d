"""Quality rules: how far a document's character classes and common words lie from its language.

The references are measured on the corpus itself: for every language tag, the median share of
each character class and of each common word over all documents that pass the base rules.  A
document is compared with its own language's reference by Jensen-Shannon distance, which is 0
for equal and 1 for disjoint histograms.  The character classes of a language with few documents,
which would be their own reference, are compared with those of the whole corpus.  A short text
strays farther by chance, and is allowed what one in a thousand texts of its length exceeds.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.tables import stored

SPACE = r"\x20\x09-\x0D"
WORD_GAP = f"[{SPACE}]+"
SYMBOLS = "#*$%&|<>"
# Character classes of the histogram; what none of them matches is the last class.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:'\x22?()-]"}


def _count(text: Column, pattern: str) -> Column:
    """Characters matching a one-character pattern."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"(?:{pattern})+", ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words inside a run of ``window`` words that occurs twice or more in ``words``.

    Runs are compared by 64-bit hash.  Only documents with an equal pair sort their runs;
    equal ones are then neighbours, and the union of their spans is summed in text order.
    """
    def repeated(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = _let(ordered, lambda all_runs: F.filter(all_runs, lambda x, i: (
            (i > 0) & (F.get(all_runs, i - 1)["run"] == x["run"])) | F.coalesce(
                F.get(all_runs, i + 1)["run"] == x["run"], F.lit(False))))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda x: x["at"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda seen, at: F.struct((at + window).alias("end"),
                                      (seen["total"] + at + window - F.greatest(seen["end"], at)).alias("total")))["total"]

    runs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - window + 1), lambda i: F.xxhash64(F.slice(hashes, i, window))))
    return F.when(F.size(words) < window, 0).otherwise(_let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), repeated(r)).otherwise(0))).cast("long")


def common_words(docs: DataFrame, per_language: int = 12, longest: int = 5) -> DataFrame:
    """``lang, common``: each language's most frequent short words over all documents."""
    word = F.explode(F.split("text", WORD_GAP)).alias("word")
    counted = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), word)
               .where((F.char_length("word") <= longest) & (F.col("word") != ""))
               .groupBy("lang", "word").count())
    first = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (counted.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
            .groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common")))


def measure(docs: DataFrame, common: DataFrame, min_words: int, max_repeat_pct: int, window: int = 8) -> DataFrame:
    """Per document: word and line counts, the base rules, and both histograms as arrays of shares."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    # Base rules count words between ASCII white space; an all-blank text has none.
    known = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text")).join(common, "lang", "left")
    words = known.withColumn(
        "words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WORD_GAP)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = words.withColumn("n_repeat_words", _repeated_words(F.col("words"), window)).withColumn("lines", lines).withColumns(
        {f"c_{name}": _count(F.col("text"), pattern) for name, pattern in CLASSES.items()}
        | {"word_chars": (F.char_length("text") - _count(F.col("text"), f"[{SPACE}]")).cast("long"),
           "n_symbols": _count(F.col("text"), f"[{SYMBOLS}]").cast("long")})
    named = [F.col(f"c_{name}") for name in CLASSES]
    rest = F.col("word_chars") - reduce(lambda a, b: a + b, named)
    counts = _let(F.col("words"), lambda all_words: F.transform(
        "common", lambda w: F.size(all_words) - F.size(F.array_remove(all_words, w))))
    n_words = F.size("words").cast("long")
    return (words
            .select("doc_id", "lang", n_words.alias("n_words"), "word_chars", "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    "n_repeat_words",
                    F.transform(F.array(*named, rest), lambda c: F.try_divide(c, "word_chars")).alias("chars"),
                    F.transform(counts, lambda c: F.try_divide(c, n_words)).alias("common"))
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))))


def _with_rest(shares: Column) -> Column:
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, in base 2."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)))


def by_chance(bins: int, deviations: float = 3.09) -> float:
    """How far a text of one word strays from its own distribution over ``bins`` bins.

    The distance falls with the root of the words.  Its square times 8 ln 2 times the words follows the chi-square
    law, here at 3.09 standard deviations (one in a thousand) by Wilson and Hilferty's formula.
    """
    free = bins - 1
    return math.sqrt(free * (1 - 2 / (9 * free) + deviations * math.sqrt(2 / (9 * free))) ** 3 / (8 * math.log(2)))


def judge(docs: DataFrame, min_words: int = 20, max_repeat_pct: int = 30, max_distance: float = 0.06,
          few: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang``) with its counts, distances and verdict.

    ``kept`` is false if a base rule fails or if the character classes, the common words or their
    common share lie farther from the language's than ``max_distance`` plus what is due to chance.
    A language has a reference of its own for character classes from ``few`` sound documents on.  Texts
    under ``min_words`` words are never compared.  A null text has no words and fails the base
    rules; a null language is a language of its own.
    """
    # The written tables' size is known: Spark sends them to all tasks if small, else it splits hot languages.
    common = stored(common_words(docs), "common-words")
    measured = stored(measure(docs, common, min_words, max_repeat_pct), "quality")
    sound = measured.where(~F.col("base_failed"))

    def median(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.percentile_approx(F.get(name, F.lit(i)), 0.5), F.lit(0.0)) for i in range(size)])

    def whole(shares: Column) -> Column:
        """Medians don't add up to 1 by themselves."""
        total = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
        return F.transform(shares, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))

    overall = sound.agg(median("chars", len(CLASSES) + 1).alias("chars")).first()["chars"]
    reference = stored(sound.groupBy("lang").agg(
        F.count("*").alias("n"), median("chars", len(CLASSES) + 1).alias("own_chars"), median("common", 12).alias("lang_common"))
        .select("lang", "lang_common", whole(F.when(F.col("n") < few, F.lit(overall)).otherwise(F.col("own_chars"))).alias("lang_chars")),
        "languages")
    common_share, lang_share = (F.slice(_with_rest(F.col(c)), F.lit(-1), F.lit(1)) for c in ("common", "lang_common"))
    distances = {
        "char_distance": (divergence(F.col("chars"), F.col("lang_chars")), by_chance(len(CLASSES) + 1)),
        "word_distance": (divergence(_with_rest(F.col("common")), _with_rest(F.slice("lang_common", F.lit(1), F.size("common")))), by_chance(13)),
        "share_distance": (divergence(_with_rest(common_share), _with_rest(lang_share)), by_chance(2))}
    far = reduce(lambda a, b: a | b, [F.col(name) > max_distance + slack / F.sqrt("n_words") for name, (_, slack) in distances.items()])
    return (measured.join(reference, "lang", "left")
            .withColumns({name: distance for name, (distance, _) in distances.items()})
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~F.coalesce(far, F.lit(False))))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", *distances))
