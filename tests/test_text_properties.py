"""Generated texts: the fused tokenizer equals the token-by-token definition."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentiloom.functions import text

# Made-up building blocks chosen to hit every cleaning rule and its edges.
PIECES = [" ", "  ", "\t", "\n", "\u00a0", "\u2028", "@", "http", "#", "a", "aa", "o", "oo", "B",
          "\u0130", "\u03a3", "!", "?", ".", ",", "...", "\U0001F600", "\u200d", "\ufe0f",
          "\U0001F44D\U0001F3FD", "\U0001D400", "\u00a9", "$", "<3", ":)", "the", "not", "will", "too",
          "RT", "x", "\u00e9", "\u0301"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_fused_equals_stepwise(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "content string")
    out = df.select(
        "content",
        text.tokenize("content").alias("fused"),
        text.tokenize_stepwise("content").alias("stepwise"),
        text.terms("content").alias("terms"),
        text.remove_stop_words(text.tokenize_stepwise("content")).alias("terms_stepwise"),
    ).collect()
    for r in out:
        assert r.fused == r.stepwise, repr(r.content)
        assert r.terms == r.terms_stepwise, repr(r.content)
        assert all(t != "" for t in r.fused)
