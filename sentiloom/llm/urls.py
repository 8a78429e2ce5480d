"""Allowing or blocking pages by their URL: host rules first, a character model for the rest.

The URLs that rules decide teach two smoothed Markov models, one of allowed and one of blocked
URLs.  They read neither the host nor the start of the path that the rule asks for, else they
would only learn the rules.  A URL no rule fits goes to the model that explains it better per
character, beyond a threshold set on labelled URLs of hosts that the models have not seen.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.tables import stored

ORDERS = 6  # a character is predicted from up to five before it
SMOOTHING = 4.0
FOLDS = 5
BLOCKED, ALLOWED, HELD_OUT = 1, 2, 2  # kinds of labelled URLs; held-out ones are two higher


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.char_length(rest) + 4), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits and its verdict; both null if none does."""
    fits, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one that fits is the outermost condition
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits, verdict = F.when(here, rule).otherwise(fits), F.when(here, rules[rule]).otherwise(verdict)
    return fits, verdict


def grams(rows: DataFrame) -> DataFrame:
    """``row_id, kind, gram`` for every character of each ``url``: the character and the five before it, as one number.

    A URL is preceded by zeros and closed by a line end, which is predicted as well.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                coded = [b"\0" * (ORDERS - 1) + u.encode("utf-8", "replace") + b"\n" for u in frame["url"]]
                sizes = np.array([len(c) for c in coded])
                symbols = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
                own = np.ones(len(symbols), bool)
                for i in range(ORDERS - 1):
                    own[np.cumsum(sizes) - sizes + i] = False
                at = np.flatnonzero(own)
                yield pd.DataFrame({c: np.repeat(frame[c].to_numpy(), sizes - ORDERS + 1) for c in ("row_id", "kind")}
                                   | {"gram": sum(symbols[at - i] << 8 * i for i in range(ORDERS))})

    return rows.select("row_id", "kind", "url").mapInPandas(batches, "row_id long, kind int, gram long")


def preferences(found: DataFrame) -> DataFrame:
    """``gram, learnt, full``: how much likelier allowed URLs go on with a gram's last character than blocked ones.

    The logarithm is taken for models without the held-out URLs (``learnt``) and of all labelled
    ones (``full``).  Counts are exact, and the table grows with the URLs.  No gram has more than
    256 longer ones or characters to follow it, so no key of the joins is crowded.
    """
    kind = F.col("kind")
    used = {"learnt_0": kind == BLOCKED, "learnt_1": kind == ALLOWED,
            "full_0": kind.isin(BLOCKED, BLOCKED + HELD_OUT), "full_1": kind.isin(ALLOWED, ALLOWED + HELD_OUT)}
    seen = stored(found.groupBy("gram").agg(*[F.count_if(of).alias(c) for c, of in used.items()]), "grams")
    model = None
    for order in range(ORDERS):  # each order leans on the one below as far as it has seen little
        own = seen.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("gram")).agg(
            *[F.sum(c).alias(c) for c in used])
        context = Window.partitionBy(F.shiftright("gram", 8))
        own = own.withColumns({f"{c}_context": F.sum(c).over(context) for c in used})
        if model is not None:
            own = own.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(
                model.withColumnRenamed("gram", "shorter"), "shorter")
        model = own.select("gram", *[((F.col(c) + SMOOTHING * (F.lit(1 / 256) if model is None else F.col(f"{c}_chance")))
                                      / (F.col(f"{c}_context") + SMOOTHING)).alias(f"{c}_chance") for c in used])
    return stored(model.select("gram", *[(F.ln(f"{m}_1_chance") - F.ln(f"{m}_0_chance")).alias(m) for m in ("learnt", "full")]),
                  "gram-preferences")


def threshold(held_out: DataFrame, step: float = 0.01) -> float:
    """The score that best parts allowed from blocked URLs, both kinds weighing the same."""
    bins = F.floor(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score"))) / step)
    table = np.zeros((2, int(40 / step) + 2))
    for row in held_out.groupBy(bins.alias("bin"), "allowed").count().collect():
        table[int(row["allowed"]), row["bin"] + int(20 / step)] = row["count"]
    if not table.sum(axis=1).all():
        return 0.0
    share = table / table.sum(axis=1, keepdims=True)
    right = np.cumsum(share[0]) - np.cumsum(share[1])  # blocked below less allowed below
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return (best[len(best) // 2] + 1) * step - 20


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the model's ``score`` for each row of ``pages``.

    ``rules`` maps ``host/path`` to allow or block; a rule fits its host and all subdomains if
    the path starts with its own, and the longest wins.  A null URL counts as an empty one.
    Without labelled URLs of both kinds the models know nothing and allow what no rule blocks.
    Repeated rows get the same verdict; other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    rows = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    held_out = F.when(F.pmod(F.xxhash64("host"), F.lit(FOLDS)) == 0, HELD_OUT).otherwise(0)
    kind = F.when(F.col("ruled") == "allow", ALLOWED + held_out).when(F.col("ruled").isNotNull(), BLOCKED + held_out).otherwise(0)
    # What a rule has looked at is left out: scheme, host and the start of the path, at least its first slash.
    asked = F.greatest(F.char_length(F.regexp_extract("rule", "/.*", 0)), F.lit(1))
    before = F.when(F.col("host") != "", F.instr("url", "://") + 2 + F.char_length("host") + F.coalesce(asked, F.lit(1))).otherwise(0)
    rows = stored(rows.withColumn("rule", rule).withColumn("ruled", ruled).withColumn("kind", kind)
                  .withColumn("url", F.substr("url", before + 1))
                  .withColumn("row_id", F.monotonically_increasing_id()), "urls")
    found = grams(rows)
    # Rounded, because sums in another order differ in their last digits.
    means = found.join(preferences(found), "gram").groupBy("row_id").agg(
        *[F.round(F.avg(m), 12).alias(m) for m in ("learnt", "full")])
    scored = stored(rows.join(stored(means, "scores"), "row_id"), "scored-urls")
    least = threshold(scored.where(F.col("kind") > HELD_OUT).select(
        F.col("learnt").alias("score"), (F.col("ruled") == "allow").alias("allowed")))
    return (scored.withColumnRenamed("full", "score")
            .withColumn("verdict", F.coalesce("ruled", F.when(F.col("score") >= least, "allow").otherwise("block")))
            .select("page_id", "host", "path", "rule", "verdict", "score"))
