"""Search, mixing and resampling against brute-force versions, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentiloom.llm import mixing, resampling, search

# The last columns clash with names that the operators add.
SCHEMA = "doc_id long, text string, source string, score string, place string, rank string, size string, target string"
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
BIG = (1 << 60) + 1  # no floating-point number
ORDER_LAST = math.inf


def made_up_rows(seed=3, number=300):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdEé日7", k=rng.randint(1, 5))) for _ in range(80)]
    texts = [None, "", " \n\t", "...", "x" * 5000, "ab CD " * 3000, "a\x00b\x7fc d"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.choice([3, 20, 30, 200]))) for _ in range(number)]
    rows = [(i, t, "Z" if i % 40 == 8 else rng.choice(["hot", "hot", "hot", "a", "é", None])) for i, t in enumerate(texts)]
    return rows + [(BIG, texts[9], "hot"), (None, texts[9], "a"), (None, texts[10], None)] + rows[8:12] * 2


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in rows], SCHEMA).repartition(5)


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def last_if_null(doc_id):
    return ORDER_LAST if doc_id is None else doc_id


def test_search_finds_the_best_documents(spark, docs, rows):
    rng = random.Random(1)
    items = [(1, rows[20][1]), (2, "nothing-like-it"), (3, None), (4, ""), (None, rows[30][1]), (BIG, rows[40][1][:60])]
    items += [(10 + i, " ".join(rng.choices(rows[50][1].split(), k=12))) for i in range(10)]
    counts = [Counter(terms(text)) for _, text, _ in rows]
    sizes = [sum(c.values()) for c in counts]
    number, total = sum(map(bool, sizes)), sum(sizes)
    frequency = Counter(t for c in counts for t in c)
    expected = []
    for item_id, text in items:
        scores = []
        for (doc_id, *_), count, size in zip(rows, counts, sizes):
            length = 10 + 90 * size * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * length)) for t in set(terms(text)) if t in count)
            if score > 0:
                scores.append((-score, last_if_null(doc_id), doc_id))
        expected += [(item_id, i + 1, doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scores, key=lambda x: x[:2])[:10])]
    given = spark.createDataFrame([(i, t, "x") for i, t in items + items[:1]], "item_id long, text string, rank string")
    for options in ({}, {"block_chars": 100}):
        got = search.search_documents(docs, given, **options).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert search.search_documents(docs.limit(0), given).count() == search.search_documents(docs, given.limit(0)).count() == 0


def test_reading_stops_early_with_the_right_documents():
    rng = np.random.default_rng(5)
    for n_lists, number in [(1, 500), (5, 900), (12, 2000)]:
        gains = rng.integers(0, 50, (n_lists, number)) * (rng.random((n_lists, number)) < 0.4)
        lists = [(order, g[order]) for g in gains for order in [np.argsort(-g, kind="stable")[:np.count_nonzero(g)]]]
        total = gains.sum(axis=0)
        best, score = search.best_documents(lists, number, 10, depth=4)
        expected = sorted(range(number), key=lambda d: (-total[d], d))[:10]
        assert best.tolist() == [d for d in expected if total[d]] and score.tolist() == total[best].tolist()


def test_mix_comes_near_its_targets(spark, docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:  # share the rest anew until no source is above its limit
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert full  # else the test would not see the limit
    taken, longest = Counter(), defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in order)
    assert sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0
    out = Counter((r["doc_id"], r["text"]) for r in mixing.mixed(docs).collect())
    assert sum(out.values()) == sum(r["copies"] for r in got) and mixing.mixed(docs).columns == docs.columns


def test_resampling_draws_the_highest_scores(spark, docs, rows):
    targets = [rows[20][1], rows[21][1] + " extra", None]

    def runs(text):
        words = terms(text)
        return [zlib.crc32(r.encode()) % 100 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    own, wanted = (Counter(b for t in texts for b in runs(t)) for texts in ([r[1] for r in rows], targets))
    here, there = sum(own.values()) + 100, sum(wanted.values()) + 100
    expected = []
    for doc_id, text, _ in rows:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * here / ((own[b] + 1) * there))) for b in runs(text)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(gains), weight, score, len(terms(text)) >= 20))
    best = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], last_if_null(e[0])))
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    for percent in (25, 100, 0):
        got = resampling.resample(docs, target, percent=percent, buckets=100).collect()
        assert sorted((tuple(r)[:4] for r in got), key=str) == sorted((e[:4] for e in expected), key=str)
        drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
        number = percent * len(best) // 100
        assert [r["rank"] for r in drawn] == list(range(1, number + 1))
        assert [(r["doc_id"], r["score"]) for r in drawn] == [(e[0], e[3]) for e in best[:number]]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(rows)


def test_many_equal_scores_are_cut_by_id(spark):
    numbers = spark.range(1000).withColumnRenamed("id", "n")
    for wanted in (1, 17, 500, 1000):
        assert resampling.lowest_reaching(numbers, numbers["n"], wanted, ways=3) == wanted - 1
