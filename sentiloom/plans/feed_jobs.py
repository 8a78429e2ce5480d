"""Source filters and time buckets over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.functions.time import epoch_hour as epoch_hour_col
from sentiloom.plans.common import distinct_feed, feed_posts
from sentiloom.sources import feed


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.filter_language(feed_posts(spark, data_dir))


def drop_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.drop_reposts(feed_posts(spark, data_dir))


def drop_rt_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.drop_rt_prefix(feed_posts(spark, data_dir))


def select_eligible_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.select_eligible(feed_posts(spark, data_dir))


def epoch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = distinct_feed(spark, data_dir, ("post_id", "created_at"))
    return posts.select("post_id", "created_at", epoch_hour_col("created_at").alias("hour"))
