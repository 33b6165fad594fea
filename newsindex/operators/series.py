"""Daily series and their inspection.

A daily series is a DataFrame keyed by ``day``, an eight-character text key.
Keys are never validated: back-dated and malformed keys are groups of their
own, and a null key is a group too. Every aggregate here runs as Spark's
partial-then-final hash aggregation, so each task shuffles about one row per
day it saw, however large or skewed the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    day_key,
    exact_mean,
    mean_of_text,
    primary_tone,
    to_number,
)


def daily_mean(df: DataFrame, day: Column, value: str, name: str) -> DataFrame:
    """Exact mean of numeric text ``value`` per day; nulls and other text are skipped."""
    return df.groupBy(day.alias("day")).agg(mean_of_text(value).alias(name))


def goldstein_series(events: DataFrame) -> DataFrame:
    """Mean Goldstein score per event day: ``day, average_goldstein``."""
    return daily_mean(events, F.col("event_day"), "goldstein", "average_goldstein")


def confidence_series(mentions: DataFrame) -> DataFrame:
    """Mean confidence per day of the mention: ``day, average_confidence``."""
    return daily_mean(mentions, day_key("mention_time"), "confidence", "average_confidence")


def tone_series(articles: DataFrame) -> DataFrame:
    """Mean primary tone and count of present tone components per record day.

    ``report_count`` counts non-null components, numeric or not, so ``n/a``
    is counted but not averaged; ``average_tone`` averages numeric ones.
    """
    component = primary_tone("tone")
    return articles.groupBy(day_key("record_id").alias("day")).agg(
        exact_mean(to_number(component)).alias("average_tone"),
        F.count(component).alias("report_count"),
    )


def report_count_series(articles: DataFrame) -> DataFrame:
    """Number of article rows per record day: ``day, report_count``."""
    return articles.groupBy(day_key("record_id").alias("day")).agg(
        F.count(F.lit(1)).alias("report_count"))


def day_bounds(series: DataFrame) -> DataFrame:
    """Smallest and largest non-null day key by text order; nulls when there is none."""
    return series.agg(F.min("day").alias("min_day"), F.max("day").alias("max_day"))


def distinct_days(series: DataFrame) -> DataFrame:
    """Exact number of distinct non-null day keys (0 when empty)."""
    return series.agg(F.count_distinct("day").alias("distinct_days"))


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
