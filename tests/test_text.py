"""Cleaning steps on hand-made texts (all sample texts are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from sentiloom.functions import text

# (raw text, tokens after tokenize, terms after stop-word removal or None when unchanged)
CASES = [
    ("  Sunny DAY  today ", ["suny", "day", "today"], None),
    ("@ann thanks HTTP://x.io httpd", ["thanks"], None),
    ("(@ann) #@bob www.site.org", ["(@an", "@bob", "w.site.org"], None),
    ("#Great #so#fun", ["great", "sofun"], None),
    ("gooood cooool 2000", ["god", "col", "20"], None),
    ("wow!!! what?! ...", ["wow", "what?"], None),
    ("nice😀 😀 a😀a", ["nice", "a"], ["nice"]),
    (":) :( <3 5$", [":", ":", "<3", "5$"], None),
    ("end.\nNext\t@ann", ["end\nnext\t@an"], None),
    ("this is not good", ["this", "is", "not", "god"], ["god"]),
    ("it will be too soon", ["it", "wil", "be", "to", "son"], ["wil", "son"]),
    ("love love love", ["love", "love", "love"], None),
    ("@ann http://x.io", [], None),
    ("", [], None),
    (None, [], None),
    ("😀😀 𝐀𝐀", ["𝐀𝐀"], None),
    ("RT @x: Hi", ["rt", "hi"], ["rt", "hi"]),
    ("a\u00a0b  c", ["a\u00a0b", "c"], None),  # a no-break space does not split
    ("x.\u2028", ["x.\u2028"], None),  # U+2028 is neither trimmed nor whitespace for punctuation
    ("ΟΔΟΣ İstanbul", ["οδοσ", "istanbul"], None),
]


@pytest.fixture(scope="module")
def cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, content string")
    return {r.i: r for r in df.select("i", text.tokenize("content").alias("tokens"),
                                      text.terms("content").alias("terms")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_tokenize_and_stop_words(cases, i):
    raw, tokens, terms = CASES[i]
    assert cases[i].tokens == tokens, raw
    assert cases[i].terms == (terms if terms is not None else tokens), raw


def test_steps_one_by_one(spark):
    df = spark.createDataFrame([("  A#b @x httpz 😀!  oo.\tp, ",)], "content string")
    split = text.split_words(text.normalize_text("content"))
    row = df.select(
        text.normalize_text("content").alias("norm"), split.alias("split"),
        text.drop_mentions(split).alias("mentions"), text.drop_links(split).alias("links"),
        text.strip_emoji(split).alias("emoji"), text.strip_hash_marks(split).alias("hash"),
        text.collapse_repeats(split).alias("collapse"), text.strip_trailing_punct(split).alias("punct"),
        text.drop_empty_tokens(split).alias("empty")).first()
    assert row.norm == "a#b @x httpz 😀!  oo.\tp,"
    assert row.split == ["a#b", "@x", "httpz", "😀!", "", "oo.\tp,"]
    assert row.mentions == ["a#b", "httpz", "😀!", "", "oo.\tp,"]
    assert row.links == ["a#b", "@x", "😀!", "", "oo.\tp,"]
    assert row.emoji == ["a#b", "@x", "httpz", "!", "", "oo.\tp,"]
    assert row.hash == ["ab", "@x", "httpz", "😀!", "", "oo.\tp,"]
    assert row.collapse == ["a#b", "@x", "htpz", "😀!", "", "o.\tp,"]
    assert row.punct == ["a#b", "@x", "httpz", "😀", "", "oo\tp"]
    assert row.empty == ["a#b", "@x", "httpz", "😀!", "oo.\tp,"]


def test_split_law_and_idempotent_normalize(spark):
    df = spark.createDataFrame([(" Ab  c\t",), ("",), ("x",)], "content string")
    n = text.normalize_text("content")
    rows = df.select(n.alias("n"), text.normalize_text(n).alias("nn"),
                     F.array_join(text.split_words(n), " ").alias("joined")).collect()
    for r in rows:
        assert r.n == r.nn == r.joined


def test_custom_stop_words(spark):
    df = spark.createDataFrame([("The cat and THE dog",)], "content string")
    row = df.select(text.terms("content", ["The", "DOG"]).alias("t")).first()
    assert row.t == ["cat", "and"]


def test_fused_tokenizer_equals_stepwise(spark, sf001):
    """The fused tokenizer equals the token-by-token definition on every post of a data set."""
    from sentiloom.plans.common import distinct_feed

    posts = distinct_feed(spark, sf001)
    texts = spark.createDataFrame([(c[0],) for c in CASES], "content string")
    for df in (posts.select("content"), texts):
        diff = df.select(text.tokenize("content").alias("a"), text.tokenize_stepwise("content").alias("b"),
                         text.terms("content").alias("c"),
                         text.remove_stop_words(text.tokenize_stepwise("content")).alias("d"))
        assert diff.where("a != b or c != d").count() == 0
