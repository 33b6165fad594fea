"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from newsindex.plans.articles import ARTICLES_IN_RANGE, approx_tone_quantiles_daily
from newsindex.plans.mentions import (
    MENTIONS_IN_RANGE,
    approx_distinct_sources_daily,
    heavy_hitter_outlets,
)
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_sources_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duckdb.connect().execute(
        f"SELECT substr(mention_time, 1, 8), count(DISTINCT source_name) "
        f"FROM read_parquet('{root}/event_mentions.parquet') WHERE {MENTIONS_IN_RANGE} "
        f"GROUP BY 1").fetchall())
    got = approx_distinct_sources_daily(spark, root).collect()
    assert len(got) == len(exact)
    for row in got:
        assert abs(row["distinct_sources"] - exact[row["day"]]) <= 0.05 * exact[row["day"]]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_tone_quantiles_within_rank_bounds(spark, scale):
    root = data_dir(scale)
    rows = duckdb.connect().execute(
        f"SELECT substr(record_id, 1, 8) AS day, "
        f"TRY_CAST(trim(split_part(tone, ',', 1)) AS DOUBLE) AS t "
        f"FROM read_parquet('{root}/article_records.parquet') WHERE {ARTICLES_IN_RANGE}").fetchall()
    by_day = {}
    for day, t in rows:
        if t is not None:
            by_day.setdefault(day, []).append(t)
    got = approx_tone_quantiles_daily(spark, root).collect()
    assert len(got) == len(by_day)
    for row in got:
        values = sorted(by_day[row["day"]])
        n = len(values)
        assert row["tones"] == n
        for q, v in ((0.5, row["median_tone"]), (0.9, row["p90_tone"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_heavy_hitters(spark):
    root = data_dir("sf0.01")
    counts = dict(duckdb.connect().execute(
        f"SELECT source_name, count(*) FROM read_parquet('{root}/event_mentions.parquet') "
        f"WHERE {MENTIONS_IN_RANGE} GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["source_name"]: r["estimated_mentions"] for r in heavy_hitter_outlets(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)
