"""Corpus CSV export and read-back with awkward made-up rows."""

import pytest

from sentiloom.schemas import CORPUS_SCHEMA
from sentiloom.sources import corpus

ROWS = [
    (1, 4, "Fri Jan 24 09:12:43 UTC 2025", "NO_QUERY", "ann", "plain text"),
    (2, 0, "Fri Jan 24 09:12:44 UTC 2025", None, "bob", "commas, inside, text"),
    (3, 2, "Fri Jan 24 09:12:45 UTC 2025", "NO_QUERY", "cy", 'she said "hi" twice ""'),
    (4, None, "Fri Jan 24 09:12:46 UTC 2025", "NO_QUERY", "di", "line one\r\nline two"),
    (5, 4, "Fri Jan 24 09:12:47 UTC 2025", "NO_QUERY", "ed", "  blanks kept  \n"),
    (6, 0, "Fri Jan 24 09:12:48 UTC 2025", "NO_QUERY", "fi", None),
    (6, 0, "Fri Jan 24 09:12:48 UTC 2025", "NO_QUERY", "fi", None),
]


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_round_trip(spark, tmp_dir, compression):
    df = spark.createDataFrame(ROWS, CORPUS_SCHEMA)
    corpus.write_labeled_csv(df, f"{tmp_dir}/csv", compression)
    back = corpus.read_labeled_csv(spark, f"{tmp_dir}/csv")
    assert back.schema == CORPUS_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_whole_corpus_survives_plain_and_gzipped(spark, sf0001, tmp_dir):
    rows = spark.read.schema(CORPUS_SCHEMA).parquet(f"{sf0001}/corpus_train.parquet")
    for compression in (None, "gzip"):
        corpus.write_labeled_csv(rows.coalesce(1), f"{tmp_dir}/{compression}", compression)
        back = corpus.read_labeled_csv(spark, f"{tmp_dir}/{compression}")
        assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
