"""Plan checks: one scan per series, pruned and pushed-down reads, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from newsindex.plans import articles, events, files, mentions, panel, quality
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    """The physical plan before adaptive re-planning (printed once)."""
    return df._jdf.queryExecution().sparkPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str) -> int:
    return plan.count("FileScan parquet")


def test_bilateral_index_is_one_pruned_scan_with_pushed_filters(spark):
    df = events.bilateral_index(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    text = formatted(df)
    assert scans(plan) == 1
    assert "ReadSchema: struct<event_day:string,actor1_country:string,actor2_country:string," \
           "goldstein:string,source_file:string>" in text
    assert "Or(And(EqualTo(actor1_country,CHN),EqualTo(actor2_country,USA))" in text
    assert "StringEndsWith(source_file,.export.CSV)" in text


def test_a_date_range_bounds_the_paths_that_are_read(spark):
    text = formatted(events.bilateral_index(spark, data_dir("sf0.01"), "2021-05-01", "2021-05-07"))
    assert "GreaterThanOrEqual(source_file,events/2021/05/01/)" in text
    assert "LessThan(source_file,events/2021/05/08)" in text


def test_theme_index_pushes_the_theme_filter(spark):
    df = articles.theme_index(spark, data_dir("sf0.01"))
    text = formatted(df)
    assert "StringContains(themes,ENV)" in text
    assert "ReadSchema: struct<record_id:string,themes:string,tone:string,source_file:string>" \
        in text


def test_panel_scans_each_feed_once(spark):
    plan = plan_of(panel.daily_panel(spark, data_dir("sf0.01")))
    assert scans(plan) == 3


JOBS = [(m, n) for m in (events, mentions, articles, files, quality, panel)
        for n in sorted(vars(m)) if n.endswith("_SQL") and hasattr(m, n[:-4].lower())]


@pytest.mark.parametrize("module,name", JOBS, ids=[n[:-4].lower() for _, n in JOBS])
def test_no_python_evaluation(spark, module, name):
    df = getattr(module, name[:-4].lower())(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job,expected", [
    (panel.goldstein_rolling_mean, 1),
    (panel.volume_anomaly_days, 1),
    (panel.series_upsert, 1),
    (panel.daily_series_refresh, 3),
    (articles.rising_themes, 1),
    (files.manifest_reconcile, 4),
    (events.bilateral_quad_mix_daily, 1),
    (events.event_mention_counts, 2),
], ids=lambda x: getattr(x, "__name__", str(x)))
def test_each_input_is_read_once(spark, job, expected):
    assert scans(plan_of(job(spark, data_dir("sf0.001")))) == expected


def test_top_k_limits_groups_before_the_shuffle(spark):
    plan = plan_of(mentions.top_sources_daily(spark, data_dir("sf0.001")))
    executed = mentions.top_sources_daily(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" in executed and "Partial" in executed


def test_daily_series_aggregate_before_the_shuffle(spark):
    df = events.bilateral_index(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.index("partial_sum") > text.index("Exchange hashpartitioning")


def test_global_top_k_limits_each_task_before_gathering(spark):
    df = articles.top_persons(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    gather = text.index("Exchange SinglePartition")
    assert "WindowGroupLimit" in text[gather:] and "Partial" in text[gather:]
