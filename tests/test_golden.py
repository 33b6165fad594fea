"""Golden rows: small hand-built feed rows through the operators.

All rows here are made up for the tests; each one exercises one rule.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    document_key,
    primary_tone,
    prune_themes,
    stamp_to_timestamp,
    valid_day,
    web_domain,
)
from newsindex.operators.selections import country_pair, on_day, with_theme
from newsindex.operators.series import (
    confidence_series,
    day_bounds,
    distinct_days,
    report_count_series,
    tone_series,
)
from newsindex.plans.events import bilateral_series
from tests.helpers import assert_same_rows

EVENTS = [
    ("20240101", "CHN", "USA", "4.0"),     # forward
    ("20240101", "CHN", "USA", "4.0"),     # repeated row is kept
    ("20240101", "USA", "CHN", "-5.0"),    # pooled mean is 1.0, not a mean of means
    ("20240101", "USA", "CHN", None),      # null score is skipped
    ("20240101", "USA", "GBR", "9.0"),     # other pair
    ("20240101", "CHN", None, "9.0"),      # null country
    ("20240102", "chn", "USA", "9.0"),     # wrong case: day absent
    ("20240103", "CHN", "USA", None),      # day present with a null mean
    ("19200101", "USA", "CHN", "-2.0"),    # back-dated key is its own day
    ("20240104", "CHN", "USA", " 3.5"),    # leading space is trimmed
    ("20240104", "USA", "CHN", "n/a"),     # not a number: skipped
]

MENTIONS = [
    ("20240101000000", "100"),
    ("20240101234500", "10"),    # low confidence is kept
    ("20240102000000", "40"),    # keyed by the mention's day
    ("20240102001500", None),    # null confidence is skipped
    (None, "70"),                # null day is a group of its own
]

ARTICLES = [
    ("20240101000000-0", "ENV_OIL;TAX;ENV_OIL;", "-3.0,1,4"),
    ("20240101000000-1", "SPECIAL_ENVOY;", "1.0,2,1"),
    ("20240101000000-2", "ENV_COAL", "n/a,0,0"),     # counted, not averaged
    ("20240101000000-3", "ENV_COAL", ",0,0"),        # blank tone: not counted
    ("20240101000000-4", "env_lower;TAX", "9.0,9,0"),  # wrong case: not themed
    ("20240102000000-0", "ENV_SOLAR", None),         # day present with count 0
    ("20240103000000-0", None, "5.0,5,0"),           # volume only
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(
        EVENTS, "event_day string, actor1_country string, actor2_country string, goldstein string")


@pytest.fixture()
def mentions(spark):
    return spark.createDataFrame(MENTIONS, "mention_time string, confidence string")


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame(ARTICLES, "record_id string, themes string, tone string")


def test_country_pair_keeps_three_rows_each_way(events):
    assert country_pair(events, "CHN", "USA").count() == 4
    assert country_pair(events, "USA", "CHN").count() == 4
    assert country_pair(events, "CHN", "USA", both_ways=True).count() == 8


def test_bilateral_series(events):
    got = bilateral_series(events, "CHN", "USA").toPandas()
    want = pd.DataFrame({"day": ["19200101", "20240101", "20240103", "20240104"],
                         "average_goldstein": [-2.0, 1.0, None, 3.5]})
    assert_same_rows(got, want)


def test_bilateral_series_is_symmetric(events):
    assert_same_rows(bilateral_series(events, "USA", "CHN").toPandas(),
                     bilateral_series(events, "CHN", "USA").toPandas())


def test_same_country_counts_each_row_once(spark):
    rows = spark.createDataFrame([("20240101", "USA", "USA", "2.0")],
                                 "event_day string, actor1_country string, "
                                 "actor2_country string, goldstein string")
    assert country_pair(rows, "USA", "USA", both_ways=True).count() == 1


def test_day_bounds_and_distinct_days(events):
    series = bilateral_series(events, "CHN", "USA")
    assert day_bounds(series).first().asDict() == {"min_day": "19200101", "max_day": "20240104"}
    assert distinct_days(series).first()[0] == 4
    assert on_day(series, "20240101").first()["average_goldstein"] == 1.0


def test_inspection_of_empty_series(spark):
    empty = spark.createDataFrame([], "day string, average_goldstein double")
    assert day_bounds(empty).first().asDict() == {"min_day": None, "max_day": None}
    assert distinct_days(empty).first()[0] == 0


def test_confidence_series(mentions):
    got = confidence_series(mentions).toPandas()
    want = pd.DataFrame({"day": ["20240101", "20240102", None],
                         "average_confidence": [55.0, 40.0, 70.0]})
    assert_same_rows(got, want)


def test_theme_tone_series(articles):
    got = tone_series(with_theme(articles, "ENV")).toPandas()
    want = pd.DataFrame({"day": ["20240101", "20240102"], "average_tone": [-1.0, None],
                         "report_count": [3, 0]})
    assert_same_rows(got, want)


def test_volume_series(articles):
    got = report_count_series(articles).toPandas()
    want = pd.DataFrame({"day": ["20240101", "20240102", "20240103"],
                         "report_count": [5, 1, 1]})
    assert_same_rows(got, want)


def test_theme_filter_needs_the_column(spark):
    with pytest.raises(ValueError):
        with_theme(spark.createDataFrame([("x",)], "record_id string"), "ENV")


@pytest.mark.parametrize("themes,expected", [
    ("ENV_OIL;TAX;ENV_OIL;", "ENV_OIL;ENV_OIL"),
    ("SPECIAL_ENVOY;", "SPECIAL_ENVOY"),
    ("env_lower;TAX", ""),
    ("", None),
    (None, None),
    ("ENV_COAL;;ENV_COAL", "ENV_COAL;ENV_COAL"),
])
def test_prune_themes(spark, themes, expected):
    df = spark.createDataFrame([(themes,)], "themes string")
    assert df.select(prune_themes("themes", "ENV")).first()[0] == expected


@pytest.mark.parametrize("tone,expected", [
    ("-3.0,1,4", "-3.0"), (" 2.5 ,1", "2.5"), (",0,0", None), ("n/a,0", "n/a"), (None, None),
    ("7", "7"),
])
def test_primary_tone(spark, tone, expected):
    df = spark.createDataFrame([(tone,)], "tone string")
    assert df.select(primary_tone("tone")).first()[0] == expected


@pytest.mark.parametrize("day,ok", [
    ("20240229", True), ("20230229", False), ("2024010", False), ("2024-01-01", False),
    ("19200101", True), (None, False), ("2024013a", False),
])
def test_valid_day(spark, day, ok):
    df = spark.createDataFrame([(day,)], "d string")
    assert df.select(valid_day("d")).first()[0] is ok


def test_stamps_read_as_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("20240310023000",), ("20240230120000",), ("2024031002300",)],
                               "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_seconds(stamp_to_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1710037800, None, None]


@pytest.mark.parametrize("url,domain", [
    ("https://www.Example.org/a/b?x=1", "example.org"),
    ("http://news.example.com?q", "news.example.com"),
    ("example.com/path", None),
    ("https://WWW.www.example.com/", "www.example.com"),
])
def test_web_domain(spark, url, domain):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(web_domain("u")).first()[0] == domain


@pytest.mark.parametrize("url,key", [
    ("HTTPS://News.Example.COM/Path/A/?utm=1#top", "https://news.example.com/Path/A"),
    ("https://example.com/", "https://example.com"),
    ("https://example.com//", "https://example.com/"),
    ("no-scheme/Page/", "no-scheme/Page"),
])
def test_document_key(spark, url, key):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(document_key("u")).first()[0] == key


def test_geo_grid_survives_absurd_coordinates(spark, scratch_dir):
    """Numeric but impossible coordinates must not fail the job under ANSI mode."""
    import os

    from newsindex.plans.events import event_geo_grid

    rows = [("20240101", "1.5", "1.5", "2.0", "events/2024/01/01/a.export.CSV"),
            ("20240101", "99999999999", "1.5", "2.0", "events/2024/01/01/a.export.CSV"),
            ("20240101", "-0.5", "n/a", "2.0", "events/2024/01/01/a.export.CSV")]
    spark.createDataFrame(rows, "event_day string, action_geo_lat string, action_geo_lon string, "
                                "goldstein string, source_file string") \
        .write.parquet(os.path.join(scratch_dir, "news_events.parquet"))
    got = [tuple(r) for r in event_geo_grid(spark, scratch_dir).collect()]
    assert got == [("202401", 1, 1, 1, 2.0)]


def test_gcam_entries_without_a_value_are_skipped(spark, scratch_dir):
    """Entries with no ':' or no number must be skipped, not fail (made-up records)."""
    import os

    from newsindex.plans.articles import gcam_dimension_means

    rows = [("20240101000000-1", "wc:10,c1.1:2,broken,c1.1:x,,v2.1: 0.5",
             "gkg/2024/01/01/20240101000000.gkg.csv")]
    spark.createDataFrame(rows, "record_id string, gcam string, source_file string") \
        .write.parquet(os.path.join(scratch_dir, "article_records.parquet"))
    got = sorted(tuple(r) for r in gcam_dimension_means(spark, scratch_dir).collect())
    assert got == [("20240101", "c1.1", 1, 2.0), ("20240101", "v2.1", 1, 0.5),
                   ("20240101", "wc", 1, 10.0)]


def test_row_count_audit(spark, events):
    from newsindex.operators.series import row_count

    assert row_count(events).first()["row_count"] == len(EVENTS)
    assert row_count(events.where(F.lit(False))).first()["row_count"] == 0
