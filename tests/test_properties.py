"""Properties of the daily series over generated event and article rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsindex.operators.selections import country_pair, with_theme
from newsindex.operators.series import goldstein_series, report_count_series, tone_series
from newsindex.plans.events import bilateral_series
from tests.helpers import assert_same_rows

COUNTRIES = st.sampled_from(["CHN", "USA", "GBR", "chn", "USA ", None])
SCORES = st.one_of(st.none(), st.sampled_from(["n/a", " 2.5", ""]),
                   st.decimals(min_value=-10, max_value=10, places=1).map(str))
DAYS = st.sampled_from(["20240101", "20240102", "19200101", "2024013", None])
EVENT_ROWS = st.lists(st.tuples(DAYS, COUNTRIES, COUNTRIES, SCORES), min_size=0, max_size=40)
EVENT_SCHEMA = "event_day string, actor1_country string, actor2_country string, goldstein string"

THEMES = st.one_of(st.none(), st.sampled_from(["ENV_OIL;TAX;", "SPECIAL_ENVOY", "env_x", "",
                                               "TAX;;ENV_COAL;ENV_COAL"]))
TONES = st.one_of(st.none(), st.sampled_from([",1,2", "n/a,1", " 3.25,1", "-7.5,2,3", "4"]))
ARTICLE_ROWS = st.lists(
    st.tuples(st.sampled_from(["20240101000000-1", "20240102000000-2", "x"]), THEMES, TONES),
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=EVENT_ROWS)
def test_bilateral_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert_same_rows(bilateral_series(df, "CHN", "USA").toPandas(),
                     bilateral_series(df, "USA", "CHN").toPandas())


@SETTINGS
@given(rows=EVENT_ROWS)
def test_or_form_equals_union_of_directions(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    union = country_pair(df, "CHN", "USA").unionByName(country_pair(df, "USA", "CHN"))
    assert_same_rows(bilateral_series(df, "CHN", "USA").toPandas(),
                     goldstein_series(union).toPandas())


@SETTINGS
@given(rows=EVENT_ROWS)
def test_exact_means_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    one = {r["day"]: r["average_goldstein"] for r in goldstein_series(df.coalesce(1)).collect()}
    many = {r["day"]: r["average_goldstein"]
            for r in goldstein_series(df.repartition(7)).collect()}
    assert one == many


@SETTINGS
@given(rows=ARTICLE_ROWS)
def test_volume_sums_to_rows_and_bounds_theme_count(spark, rows):
    df = spark.createDataFrame(rows, "record_id string, themes string, tone string")
    volume = {r["day"]: r["report_count"] for r in report_count_series(df).collect()}
    assert sum(volume.values()) == len(rows)
    for r in tone_series(with_theme(df, "ENV")).collect():
        assert r["report_count"] <= volume[r["day"]]
    assert df.where(F.col("themes").contains("ENV")).count() <= len(rows)
