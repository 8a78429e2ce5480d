"""Evaluation of scores against labels, in one aggregate per scored set.

A score above zero predicts positive; zero and below predict negative, and
the neutral band plays no part.  All counts come from one hash aggregate with
partial aggregation, so evaluation is a single pass over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def metric_columns(score: str = "score", label: str = "label") -> list[Column]:
    s, y = F.col(score), F.col(label)
    pos_pred, pos_label = s > 0, y == 1.0
    n_rows = F.count(F.lit(1))
    tp = _count_if(pos_pred & pos_label)
    tn = _count_if(~pos_pred & ~pos_label)
    return [
        n_rows.alias("n_rows"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        _count_if(s > 0).alias("n_score_positive"),
        _count_if(s < 0).alias("n_score_negative"),
        _count_if(pos_label).alias("n_label_positive"),
        _count_if(y == 0.0).alias("n_label_negative"),
        tp.alias("tp"),
        _count_if(pos_pred & ~pos_label).alias("fp"),
        tn.alias("tn"),
        _count_if(~pos_pred & pos_label).alias("fn"),
        (F.lit(100.0) * F.try_divide(tp + tn, n_rows)).alias("accuracy_pct"),
    ]


METRIC_NAMES = ["n_rows", "min_score", "max_score", "n_score_positive", "n_score_negative",
                "n_label_positive", "n_label_negative", "tp", "fp", "tn", "fn", "accuracy_pct"]


def evaluate(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row of every metric; on no rows the counts are 0 and the rest null."""
    return scored.agg(*metric_columns(score, label))


def evaluate_splits(named: dict[str, DataFrame], score: str = "score", label: str = "label") -> DataFrame:
    """One metrics row per named scored set, tagged ``split``; empty sets still give a row."""
    parts = [evaluate(df, score, label).select(F.lit(name).alias("split"), *METRIC_NAMES)
             for name, df in named.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def corpus_size(labelled: DataFrame) -> DataFrame:
    return labelled.agg(F.count(F.lit(1)).alias("n_rows"))


def score_range(scored: DataFrame, score: str = "score") -> DataFrame:
    return scored.agg(F.min(score).cast("double").alias("min_score"),
                      F.max(score).cast("double").alias("max_score"))


def score_sign_counts(scored: DataFrame, score: str = "score") -> DataFrame:
    s = F.col(score)
    return scored.agg(_count_if(s > 0).alias("n_score_positive"), _count_if(s < 0).alias("n_score_negative"))


def label_counts(labelled: DataFrame, label: str = "label") -> DataFrame:
    y = F.col(label)
    return labelled.agg(_count_if(y == 1.0).alias("n_label_positive"),
                        _count_if(y == 0.0).alias("n_label_negative"))


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return evaluate(scored, score, label).select("tp", "fp", "tn", "fn")


def accuracy(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return evaluate(scored, score, label).select(
        "n_rows", (F.col("tp") + F.col("tn")).alias("n_correct"), "accuracy_pct")
