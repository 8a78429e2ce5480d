"""Counter store upkeep and dashboard reports on made-up counter rows."""

import datetime as dt

import pytest

from sentiloom.functions.time import hour_label
from sentiloom.operators import counts, reports

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
SCHEMA = ("batch_id long, hour long, n_total long, n_positive long, n_negative long, n_neutral long, "
          "written_at timestamp")


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        (1, 100, 10, 3, 2, 5, t(0)),
        (1, 100, 10, 3, 2, 5, t(0)),        # identical replay
        (2, 100, 4, 1, 1, 2, t(15)),
        (2, 100, 4, 1, 1, 2, t(99)),        # replay with a later written_at
        (2, 99, 2, 1, None, 1, t(15)),      # late posts in an earlier hour; a counter is missing
        (3, 101, 6, 2, 2, 2, t(30)),
        (4, 101, 5, -1, 2, 4, t(45)),       # negative counter
        (5, 102, 7, 2, 2, 2, t(60)),        # does not add up
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_counts(store):
    r = counts.merge_counts(store).first()
    assert (r.n_total, r.n_positive, r.n_negative, r.n_neutral) == (34, 8, 9, 16)


def test_merge_hourly_counts_and_totals_agree(store):
    hourly = {r.hour: tuple(r)[1:] for r in counts.merge_hourly_counts(store).collect()}
    assert hourly == {99: (2, 1, 0, 1), 100: (14, 4, 3, 7), 101: (11, 1, 4, 6), 102: (7, 2, 2, 2)}
    totals = counts.merge_counts(store).first()
    assert sum(v[0] for v in hourly.values()) == totals.n_total


def test_empty_store_gives_zeros(spark):
    r = counts.merge_counts(spark.createDataFrame([], SCHEMA)).first()
    assert tuple(r) == (0, 0, 0, 0)


def test_compaction_is_idempotent(store):
    once = counts.compact_counts(store)
    first = sorted(tuple(r) for r in once.collect())
    again = sorted(tuple(r) for r in counts.compact_counts(once).collect())
    assert first == again
    assert {r[0]: r[-1] for r in first} == {99: 1, 100: 2, 101: 2, 102: 1}


def test_validation_reasons(store):
    reasons = sorted((r.batch_id, r.reason) for r in counts.invalid_rows(store).collect())
    assert reasons == [(2, "missing_counter"), (4, "negative_counter"), (5, "sum_mismatch")]


def test_hour_labels(spark):
    df = spark.createDataFrame([(418032,), (473375,)], "hour long")
    labels = {r.hour: r.label for r in df.select("hour", hour_label("hour").alias("label")).collect()}
    assert labels == {418032: "2017-09-09 - 0:00 to 1:00", 473375: "2024-01-01 - 23:00 to 0:00"}


def test_shares(spark):
    totals = spark.createDataFrame([(75029, 18379, 14506, 42144)],
                                   "n_total long, n_positive long, n_negative long, n_neutral long")
    polar = {r.sentiment: (r.n, r.share) for r in reports.polarity_share(totals).collect()}
    assert polar["Positive"][0] == 18379
    assert polar["Positive"][1] + polar["Negative"][1] == pytest.approx(1.0)
    shares = {r.sentiment: r.share for r in reports.sentiment_share(totals).collect()}
    assert shares["Neutral"] == pytest.approx(42144 / 75029)
    zero = spark.createDataFrame([(0, 0, 0, 0)], "n_total long, n_positive long, n_negative long, n_neutral long")
    assert all(r.share is None for r in reports.polarity_share(zero).collect())


def test_recent_timeline_takes_newest_hours_oldest_first(spark):
    hourly = spark.createDataFrame([(h, 1, 1) for h in range(418000, 418030, 2)],
                                   "hour long, n_positive long, n_negative long")
    rows = reports.recent_timeline(hourly, 12).collect()
    assert [r.hour for r in rows] == list(range(418006, 418030, 2))


def test_latest_posts_order(spark):
    stored = spark.createDataFrame(
        [(i, t(i // 2), "x", "Positive", 0.5) for i in range(8)] + [(7, t(3), "x", "Positive", 0.5)],
        "post_id long, ts timestamp, content string, sentiment string, score double")
    rows = reports.latest_posts(stored, 5).collect()
    assert [r.post_id for r in rows] == [7, 7, 6, 5, 4]


def test_store_laws_on_odd_table(spark, data_root):
    """On the odd table (replays, missing counters): totals = sum of hours; compaction is idempotent."""
    from sentiloom.sources.tables import read_table

    store = read_table(spark, f"{data_root}/odd", "batch_counts")
    totals = tuple(counts.merge_counts(store).first())
    hourly = counts.merge_hourly_counts(store).collect()
    assert totals == tuple(sum(r[i] for r in hourly) for i in range(1, 5))
    once = counts.compact_counts(store)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in counts.compact_counts(once).collect())


def test_second_compaction_replaces_the_first(spark, sf0001, tmp_dir):
    from sentiloom.plans import store_jobs
    from sentiloom.sources.tables import published_table

    first = store_jobs.compact_batch_counts(spark, sf0001, f"{tmp_dir}/compacted")
    rows = sorted(map(tuple, first.collect()))
    store_jobs.compact_batch_counts(spark, sf0001, f"{tmp_dir}/compacted")
    assert sorted(map(tuple, published_table(spark, f"{tmp_dir}/compacted").collect())) == rows
    assert sorted(map(tuple, first.collect())) == rows
