"""Row selections and projections over feed DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_condition(a: str, b: str, both_ways: bool = False) -> Column:
    """Actor 1 country is ``a`` and actor 2 country is ``b`` (or the reverse).

    Comparison is exact text, so case and spaces matter and nulls never match.
    The reverse direction is an OR on the same scan, so a row matching both
    (``a == b``) is kept once.
    """
    c1, c2 = F.col("actor1_country"), F.col("actor2_country")
    cond = (c1 == F.lit(a)) & (c2 == F.lit(b))
    if both_ways:
        cond = cond | ((c1 == F.lit(b)) & (c2 == F.lit(a)))
    return cond


def country_pair(events: DataFrame, a: str, b: str, both_ways: bool = False) -> DataFrame:
    """Events in which ``a`` acts on ``b`` (and, with ``both_ways``, ``b`` on ``a``)."""
    return events.where(pair_condition(a, b, both_ways))


def with_theme(articles: DataFrame, text: str) -> DataFrame:
    """Article records whose theme list contains ``text`` (case-sensitive substring).

    Null theme lists drop. Raises when the DataFrame has no ``themes`` column.
    """
    if "themes" not in articles.columns:
        raise ValueError("article records have no 'themes' column")
    return articles.where(F.col("themes").contains(text))


def on_day(series: DataFrame, day: str) -> DataFrame:
    """Rows of a daily series whose day key equals ``day`` exactly."""
    return series.where(F.col("day") == F.lit(day))


def project_mentions(mentions: DataFrame) -> DataFrame:
    """The four mention fields the confidence series needs; no row is removed."""
    return mentions.select("event_id", "mention_time", "mention_identifier", "confidence")


def project_articles(articles: DataFrame) -> DataFrame:
    """Record id, packed tone and theme list of article records."""
    return articles.select("record_id", "tone", "themes")
