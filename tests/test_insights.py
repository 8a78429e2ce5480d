"""Model comparison, cross-validation, word contributions and hashtags."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.time import epoch_hour
from sentiloom.operators import features, topics
from sentiloom.operators import model as model_ops
from sentiloom.plans import corpus_jobs, feature_jobs, feed_jobs, insight_jobs, model_jobs
from sentiloom.plans.common import trained_model, training_rows


def test_hashtags(spark):
    # Made-up posts.
    cases = {"#Fun! and #so#fun": ["fun", "so"], "&#39; a#b # #-x": [], " \t#Eins\n#zwei_2 #eins": ["eins", "zwei_2"],
             "#coool": ["coool"], "#́a #é": ["é"], "": [], None: []}
    rows = spark.createDataFrame([(t,) for t in cases], "content string").select("content", text.hashtags("content").alias("h"))
    assert {r.content: r.h for r in rows.collect()} == cases


def test_hashtag_counts_add_up(spark, sf0001):
    got = {r.hashtag: r for r in insight_jobs.hashtag_sentiment(spark, sf0001).collect()}
    posts = feed_jobs.select_eligible_posts(spark, sf0001).select("post_id").count()
    assert got and all(r.n_total == r.n_positive + r.n_negative + r.n_neutral <= posts for r in got.values())


def test_word_contributions_add_up_to_scores(spark, sf0001):
    words = {r.word: r for r in insight_jobs.explain_model_words(spark, sf0001).collect()}
    _, model = trained_model(spark, sf0001)
    rows = features.with_terms(model_ops.score(model, training_rows(spark, sf0001))).select("terms", "score").collect()
    for row in rows:
        assert sum(words[w].contribution for w in row.terms) == pytest.approx(row.score, abs=1e-9)
    assert {w for row in rows for w in row.terms} == set(words)
    for word in list(words)[:50]:
        assert words[word].n_rows == sum(word in row.terms for row in rows)
        assert words[word].n_sharing == sum(w.bucket == words[word].bucket for w in words.values())


def test_compared_models(spark):
    posts = spark.createDataFrame([(1, "fine"), (1, "fine"), (2, "bad fine"), (3, None)], "post_id long, content string")
    buckets = {r.word: r.bucket for r in features.hashed_tf(spark.createDataFrame(
        [("fine", ["fine"]), ("bad", ["bad"])], "word string, terms array<string>"), ["word"]).collect()}
    old = spark.createDataFrame([(buckets["fine"], 1.0, 0.5)], "bucket int, idf double, weight double")
    new = spark.createDataFrame([(buckets["bad"], 2.0, -0.5)], "bucket int, idf double, weight double")
    got = sorted(tuple(r) for r in insight_jobs.compare_models(posts, old, new).collect())
    assert got == [(1, 0.5, 0.0, "Positive", "Neutral")] * 2 + [
        (2, 0.5, -1.0, "Positive", "Negative"), (3, 0.0, 0.0, "Neutral", "Neutral")]
    same = insight_jobs.compare_models(posts, old, old)
    assert same.where("old_sentiment != new_sentiment").isEmpty()


def test_compared_versions_are_the_trained_ones(spark, sf0001):
    """The pairs of sentiments are those of the two weight tables, each applied on its own."""
    weights = [{r.bucket: r.weight for r in job(spark, sf0001).collect()} for job in (
        model_jobs.train_svm_one_step, model_jobs.train_svm_sgd)]
    idf = {r.bucket: r.idf for r in feature_jobs.fit_idf(spark, sf0001).collect()}
    rows = features.with_terms(feed_jobs.select_eligible_posts(spark, sf0001).select("content")
                               .withColumn("rid", F.monotonically_increasing_id()))
    scores = defaultdict(lambda: [0.0, 0.0])
    for r in features.hashed_tf(rows, ["rid"], keep_empty=True).collect():
        for i, own in enumerate(weights):
            scores[r.rid][i] += own.get(r.bucket, 0.0) * idf.get(r.bucket, 0.0) * (r.tf or 0.0)
    band = ["Negative", "Neutral", "Positive"]
    expected = Counter(tuple(band[1 + (s > 0.3) - (s < -0.2)] for s in pair) for pair in scores.values())
    got = {(r.old_sentiment, r.new_sentiment): r.n_posts for r in insight_jobs.compare_model_versions(spark, sf0001).collect()}
    assert got == expected


def test_cross_validation_and_thresholds(spark, sf0001):
    size = corpus_jobs.corpus_size(spark, sf0001).first().n_rows
    folds = insight_jobs.cross_validate_model(spark, sf0001).collect()
    assert all(r.n_train + r.n_test == size == sum(f.n_test for f in folds) for r in folds)
    assert sum(r.tp + r.tn for r in folds) > size / 2
    bounds = sorted(insight_jobs.neutral_band_tradeoff(spark, sf0001).collect())
    assert len(bounds) == 21 and bounds[10].n_above == sum(r.tp + r.fp for r in folds)
    assert all(a.n_above >= b.n_above and a.n_below <= b.n_below for a, b in zip(bounds, bounds[1:]))


def words_of(rows):
    return features.with_terms(rows).select("terms")


def test_feature_recipes(spark, sf0001):
    current, kept, pairs = (r for r in sorted(insight_jobs.compare_feature_recipes(spark, sf0001).collect()))
    assert [current.recipe, kept.recipe, pairs.recipe] == ["current", "stop_words_kept", "word_pairs"]
    assert current.n_buckets <= kept.n_buckets < pairs.n_buckets and current.n_rows == pairs.n_rows
    assert current.n_right == sum(r.tp + r.tn for r in insight_jobs.cross_validate_model(spark, sf0001).collect())


def test_topics_add_up_to_the_whole_evaluation(spark, sf0001):
    rows = insight_jobs.evaluate_by_topic(spark, sf0001).collect()
    assert all(r.n_rows == r.n_positive + r.n_negative + r.n_neutral for r in rows)
    assert len({(r.topic, r.labelled) for r in rows}) == len(rows)
    assert sum(r.n_rows for r in rows if r.labelled != "Neutral") == model_jobs.evaluate_saved_model(spark, sf0001).first().n_rows


def test_hourly_words_add_up_to_scores(spark, sf0001):
    rows = insight_jobs.explain_hourly_mood(spark, sf0001).collect()
    posts = model_ops.score(trained_model(spark, sf0001)[1], feed_jobs.select_eligible_posts(spark, sf0001), keep=["terms"])
    hours, uses, holding = Counter(), Counter(), Counter()
    for post in posts.select(epoch_hour("created_at").alias("hour"), "terms", "score").collect():
        hours[post.hour] += post.score
        uses.update((post.hour, w) for w in post.terms)
        holding.update((post.hour, w) for w in set(post.terms))
    assert {(r.hour, r.word): (r.n_posts, r.n_uses) for r in rows} == {k: (holding[k], n) for k, n in uses.items()}
    for hour, score in hours.items():
        assert sum(r.contribution for r in rows if r.hour == hour) == pytest.approx(score, abs=1e-6)


def test_vocabulary_drift(spark, sf0001):
    known = {w for r in words_of(training_rows(spark, sf0001)).collect() for w in r.terms}
    days = defaultdict(list)
    for r in features.with_terms(feed_jobs.select_eligible_posts(spark, sf0001)).select("created_at", "terms").collect():
        days[r.created_at.date()].append(r.terms)
    got = {r.day: tuple(r)[1:6] for r in insight_jobs.watch_vocabulary_drift(spark, sf0001).collect()}
    assert got == {day: (len(posts), sum(map(len, posts)), sum(w not in known for p in posts for w in p),
                         len({w for p in posts for w in p} - known), sum(bool(p) and not known & set(p) for p in posts)) for day, posts in days.items()}


def test_large_partitions_are_dealt_anew_before_clustering(spark):
    rows = spark.range(0, 1000, 1, 2)
    kept = topics.cached_vectors(rows, 1000, rows_per_partition=100)
    assert kept.rdd.getNumPartitions() == 10 and kept.distinct().count() == 1000
    assert topics.cached_vectors(rows, 1000, rows_per_partition=500).rdd.getNumPartitions() == 2


def test_posts_about_one_thing_share_a_topic(spark):
    rng = random.Random(9)  # made-up posts about three things
    themes = [["goal", "match", "team", "league"], ["rain", "sun", "cloud", "wind"], ["vote", "party", "law", "senate"]]
    rows = [(i, i % 3, rng.choices(themes[i % 3], k=rng.randint(3, 6))) for i in range(150)] + [(999, None, [])]
    placed, words = topics.group_by_topic(spark.createDataFrame(rows, "id long, theme int, terms array<string>"), topics=3)
    pairs = {(r.theme, r.topic) for r in placed.collect()}
    assert len(pairs) == 4 and (None, None) in pairs
    typical = {r.topic: set(r.words) for r in words.collect()}
    assert all(typical[topic] == set(themes[theme]) for theme, topic in pairs if theme is not None)
    assert topics.group_by_topic(placed.limit(0).drop("topic"))[0].count() == 0
