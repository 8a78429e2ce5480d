"""Operators on documents against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiloom.llm import bpe, contamination, encoding, licenses, packing, pages, quality, repeats, shards, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=5, number=120):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß,.") for _ in range(rng.randint(1, 8))) for _ in range(50)]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(10, 60))) for _ in range(10)]
    texts = [None, "", "   \n\t", "x" * 99, "x" * 350, "ab " * 200, "one two", "日本語 😀 <|endoftext|> İΣ"]
    while len(texts) < number:
        parts = []
        for _ in range(rng.randint(0, 6)):
            part = rng.choice(passages) if rng.random() < 0.6 else " ".join(rng.choices(words, k=rng.randint(1, 50)))
            at = rng.randrange(len(part))
            parts.append(part[:at] + rng.choice(["", "X"]) + part[at + 1:])
        texts.append(rng.choice([" ", "\n", ""]).join(parts))
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last two columns clash with names the operators add.
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", 1, "a", "b") for i, t in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shards_are_equal_gapless_and_complete(docs, rows, empty):
    out = shards.shuffle_into_shards(docs, shards=7, piece_rows=5).collect()
    assert sorted((r["doc_id"], r["text"]) for r in out) == sorted(rows)
    sizes = Counter(r["shard"] for r in out)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(size))
    assert shards.shuffle_into_shards(empty).count() == 0


def test_communication_matrix_has_its_margins_and_mean():
    matrices = [shards.communication_matrix([30, 0, 70], [40, 60], seed) for seed in range(3000)]
    assert all(m.sum(axis=0).tolist() == [40, 60] and m.sum(axis=1).tolist() == [30, 0, 70] for m in matrices)
    assert sum(m[0, 0] for m in matrices) / 3000 == pytest.approx(12, abs=0.2)


def test_quality_counts(docs, rows, empty):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(runs)
        covered = {j for i, run in enumerate(runs) if count[run] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = got[doc_id]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge(empty).count() == 0


def test_quality_rejects_text_unlike_its_language(spark):
    rng = random.Random(1)
    words = ["the", "of", "and", "in", *("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(200))]
    texts = [" ".join(rng.choices(words, weights=[40] * 4 + [1] * 200, k=200)) for _ in range(60)]
    odd = [texts[0].upper(), " ".join(w + "%%%" for w in texts[1].split()), " ".join(rng.choices(words[4:], k=200))]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + odd)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.judge(frame).where("not kept").collect()} == {60, 61, 62}


def test_quality_compares_documents_of_every_language(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(20)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(4)]
    rows = [(10 * lang + i, text, f"x-{lang:03}") for lang in range(300) for i, text in enumerate([*texts, texts[0].upper()])]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in judged.where("not kept").collect()) == [10 * lang + 4 for lang in range(300)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(docs, rows, tokenizer, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in bpe.count_tokens(docs, tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    assert bpe.count_tokens(empty, tokenizer).count() == 0


def test_packed_pieces_give_back_every_document(docs, rows, tokenizer, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    pieces = packing.token_pieces(docs, tokenizer, capacity=64)
    out = packing.pack(pieces, capacity=64).orderBy("doc_id", "piece").collect()
    for doc_id, text in rows:
        own = [r for r in out if r["doc_id"] == doc_id]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(r["ids"] for r in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
    reached = Counter()
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == reached[r["sequence_id"]]
        reached[r["sequence_id"]] += r["length"]
    assert max(reached.values()) <= 64
    assert packing.pack(packing.token_pieces(empty, tokenizer)).count() == 0


def test_packing_search_beats_best_fit_and_keeps_all_lengths():
    better = 0
    for seed in range(150):
        rng = random.Random(seed)
        capacity = rng.choice([10, 20, 50])
        counts = Counter(rng.randint(1, capacity) if rng.random() < 0.5 else rng.randint(capacity // 4, capacity // 2 + 1)
                         for _ in range(rng.randint(1, 40)))
        first, plan = packing.best_fit(counts, capacity), packing.pack_lengths(counts, capacity)
        used = Counter()
        for filling, times in plan:
            assert sum(filling) <= capacity
            used.update({length: n * times for length, n in Counter(filling).items()})
        number = sum(n for _, n in plan)
        assert used == counts and packing.lower_bound(counts, capacity) <= number <= sum(n for _, n in first)
        better += number < sum(n for _, n in first)
    assert better


def test_near_duplicates_link_all_within_reach(spark, docs, rows, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(got[i]["fingerprint"], 16) for i, _ in rows}
    assert prints[0] == prints[1] == prints[2] == 0
    _check_components(prints, {i: r["component_id"] for i, r in got.items()}, 3)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [2, 3])
def test_close_fingerprints_of_turned_bits(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            prints.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "print long"), max_bits)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    _check_components({s: p for p, s in signed.items()}, {s: roots.get(s, s) for s in signed.values()}, max_bits)


def _check_components(prints, found, max_bits):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits and top(i) != top(j):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    assert found == {i: top(i) for i in prints}


def test_repeats_removed_exactly(docs, rows, empty):
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(x for x, c in zip(data, covered) if not c)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        expected[doc_id] = (len(data), sum(covered), spans, hashlib.sha256(kept).digest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest())
           for r in repeats.remove_repeats(docs).collect()}
    assert got == expected
    assert repeats.remove_repeats(empty).count() == 0


def covered_bytes(spans):
    return {(r["doc_id"], at) for r in spans.collect() for at in range(r["begin"], r["end"])}


@pytest.mark.parametrize("most_runs", [0, 3])
def test_crowded_grams_lose_the_same_bytes(docs, most_runs):
    assert covered_bytes(repeats.repeated_spans(docs, most_runs=most_runs)) == covered_bytes(repeats.repeated_spans(docs))


@pytest.mark.parametrize("most_runs", [0, 10_000])
def test_repeated_rows_keep_their_text(docs, most_runs):
    twice = docs.unionByName(docs).repartition(3)
    assert covered_bytes(repeats.repeated_spans(twice, most_runs=most_runs)) == covered_bytes(repeats.repeated_spans(docs))


def test_a_line_in_all_texts_does_not_gather_them(spark):
    rng = random.Random(8)
    line = " this line of sixty characters stands in every text of them "
    texts = [rng.randbytes(90).hex() + line + rng.randbytes(90).hex() for _ in range(400)]
    frame = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    most = []
    for common in (None, np.unpackbits(repeats.common_slots(frame, 100))):
        grams = Counter()
        for text in texts:
            grams.update(set(repeats.runs(text.encode(), np.array([len(text)]), 100, common)[2].tolist()))
        most.append(max(grams.values()))
    assert most[1] < 10 and most[0] > 50  # a gram with a letter of its own beside the line is still shared by some
    assert not covered_bytes(repeats.repeated_spans(frame))


def test_maximal_repeats_have_all_occurrences():
    found = repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"qbcdv"], [6, 6, 5], 3)
    text, offset = next(found)
    groups = {(length, frozenset((int(text[i]), int(offset[i])) for i in where)) for length, where in found}
    assert groups == {(4, frozenset({(0, 1), (1, 1)})), (3, frozenset({(0, 2), (1, 2), (2, 1)}))}


def test_benchmark_items_found_with_edits(spark, docs, empty):
    rng = random.Random(2)
    items = [" ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(20)) for _ in range(4)]
    edited = items[1][:30].upper() + "#" + items[1][31:80] + items[1][82:]
    far = "".join(c if i % 4 else "z" for i, c in enumerate(items[2]))
    texts = [None, "", "before " + items[0].replace(" ", ",\n") + " after", edited * 2, far, items[3][:60]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (8, None), (9, "ab"), (None, "x")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in contamination.find_contamination(frame, benchmark).collect()}
    assert set(found) == {(2, 0), (3, 1)} and found[2, 0] == 0 < found[3, 1]
    one_by_one = contamination.find_contamination(frame, benchmark, block_chars=1)
    assert {(r["doc_id"], r["item_id"]) for r in one_by_one.collect()} == set(found)
    assert {r["doc_id"] for r in contamination.clean_documents(frame, benchmark).collect()} == {0, 1, 4, 5}
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(frame, benchmark.limit(0)).count() == 0


def test_short_items_and_items_without_id_are_found(spark):
    texts = ["So: what is the capital of France?", "what is the capital of frances", "the long item without an id of its own, here", "none"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (None, "A long item without an id of its own"), (None, "...")],
                                      "item_id long, text string")
    found = contamination.find_contamination(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (2, None)}


def test_edit_distance_to_substrings():
    rng = random.Random(3)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 25)))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for char in text:
            new = [0]
            for i, own in enumerate(pattern):
                new.append(min(row[i] + (own != char), row[i + 1] + 1, new[-1] + 1))
            row, best = new, min(best, new[-1])
        masks = {c: sum(1 << i for i, own in enumerate(pattern) if own == c) for c in pattern}
        assert contamination.best_match(masks, len(pattern), text) == best


def test_ids_stay_exact_beside_null_ones(spark, tokenizer):
    """Every operator that runs in Python gives back an id no floating-point number holds, next to a null one."""
    big = (1 << 60) + 1
    text = " ".join(f"word{i}" for i in range(30))
    frame = spark.createDataFrame([(big, text), (None, "other words")], "doc_id long, text string").coalesce(1)
    asked = frame.withColumnRenamed("doc_id", "item_id").where("item_id is not null")
    page = frame.select(frame.doc_id.alias("page_id"), F.lit("http://h.example/").alias("url"), frame.text.alias("html"))
    outputs = [bpe.count_tokens(frame, tokenizer), packing.token_pieces(frame, tokenizer), simhash.near_duplicates(frame),
               repeats.remove_repeats(frame), licenses.scan_licenses(frame.withColumn("path", F.lit("a/b"))),
               pages.main_text(page).withColumnRenamed("page_id", "doc_id")]
    for out in outputs:
        assert {r["doc_id"] for r in out.collect()} == {big, None}
    assert [(r["doc_id"], r["item_id"]) for r in contamination.find_contamination(frame, asked).collect()] == [(big, big)]


def test_lone_junk_is_no_reference_for_itself(spark):
    rng = random.Random(6)
    words = ["the", "of", "and", *("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100))]
    rows = [(i, " ".join(rng.choices(words, k=150)), "en") for i in range(30)]
    junk = " ".join("".join(rng.choice("%&$|=+~") for _ in range(5)) for _ in range(150))
    judged = quality.judge(spark.createDataFrame([*rows, (99, junk, "zz")], "doc_id long, text string, lang string"))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [99]


def test_words_are_encoded_as_in_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(tokenizer), encoding.TextEncoder(tokenizer)
    assert encoder.by_word
    rng = random.Random(7)
    alphabet = list("aAbßÀéÿŸİıſžŽñ'stvellrdm09.,!?<|>_-\t\n\r\f\v    ×÷ªº²") + ["'ll", "<|endoftext|>", "日", "é", "\x1c", "\x85", "\xa0"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet if rng.random() < 0.5 else alphabet[:9] + alphabet[12:40], k=rng.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_unlimited_search_is_exact():
    for seed in range(40):
        rng = random.Random(seed)
        counts = Counter(rng.randint(2, 10) for _ in range(rng.randint(1, 9)))
        plan = packing.pack_lengths(counts, 12, budget=float("inf"), width=None, tries=None)

        def fewest(lengths, rooms):
            if not lengths:
                return len(rooms)
            first, rest = lengths[0], lengths[1:]
            options = [rooms[:i] + (r - first,) + rooms[i + 1:] for i, r in enumerate(rooms) if r >= first]
            return min(fewest(rest, o) for o in {tuple(sorted(o)) for o in [*options, (*rooms, 12 - first)]})

        assert sum(n for _, n in plan) == fewest(tuple(sorted(counts.elements(), reverse=True)), ())
