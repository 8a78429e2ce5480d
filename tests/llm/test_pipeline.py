"""Pipeline stages on made-up documents whose doc_id is null or shared."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BIG = (1 << 60) + 1  # no floating-point number


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def kept(stage, docs, data_dir=""):
    return sorted(((r["doc_id"], r["text"]) for r in stage(docs.sparkSession, docs, data_dir).collect()), key=str)


def made_up(seed, number=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(number))


def test_a_rejected_row_takes_no_other_along(spark, tmp_dir):
    item, good = made_up(0, 20), [made_up(i) for i in range(1, 5)]
    rows = [(None, good[0]), (None, good[1]), (BIG, good[2]), (BIG, good[3])]
    assert kept(corpus_pipeline.good_quality, frame(spark, [*rows, (None, "short"), (BIG, "few words")])) == sorted(rows, key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    hits = [(None, f"{made_up(8)} {item}"), (BIG, f"{item} {made_up(9)}")]
    assert kept(corpus_pipeline.uncontaminated, frame(spark, rows + hits), tmp_dir) == sorted(rows, key=str)


def test_repeats_are_cut_from_the_row_that_holds_them(spark):
    first, second, third = made_up(1), made_up(2), made_up(3)
    rows = [(1, first), (BIG, second), (BIG, f"{third}{first}"), (None, f"{first}!")]
    assert kept(corpus_pipeline.without_repeats, frame(spark, rows)) == sorted(
        [(1, first), (BIG, second), (BIG, third), (None, "!")], key=str)


def test_one_row_of_each_group_stays(spark):
    text, other = made_up(1), made_up(2)
    rows = [(5, text)] * 7 + [(9, text), (None, text), (None, other), (None, other)]
    assert kept(corpus_pipeline.one_of_each, frame(spark, rows)) == sorted([(5, text), (None, other)], key=str)


def test_cut_texts_keep_their_own_replacement_characters(spark):
    """U+FFFD in a text is a character like any other; one that is cut in the middle goes."""
    first = "".join(random.Random(3).choices("éèêàö", k=90))
    got = dict(kept(corpus_pipeline.without_repeats, frame(spark, [(1, first), (2, "� x" + first + "�")])))
    assert got == {1: first, 2: "� x�"}


def test_packed_pieces_tell_documents_of_one_id_apart(spark):
    rows = frame(spark, [(5, "one two"), (5, "three"), (None, None), (None, "four")])
    out = corpus_pipeline.packed(spark, rows, "").collect()
    assert len({r["_row_id"] for r in out}) == 4 and sorted(r["length"] for r in out) == [1, 2, 2, 3]
    assert corpus_pipeline.packed(spark, rows.limit(0), "").count() == 0


def test_all_stages_together_and_on_empty_tables(spark, tmp_dir):
    item, texts = made_up(0, 20), [made_up(i, 300) for i in range(1, 9)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = frame(spark, [*enumerate(texts), (20, texts[0]), (21, "short"), (22, f"{made_up(9, 300)} {item}"), (23, None)])
    rows.write.parquet(f"{tmp_dir}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_dir).collect()} == set(range(8))
    rows.limit(0).write.mode("overwrite").parquet(f"{tmp_dir}/none/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
