"""Jobs stay exact when one key holds a third of all rows.

The mention rows here are made up for the test: one outlet holds a third of
them, one day holds a burst, and one document mentions thousands of events.
"""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from newsindex.plans.mentions import heavy_hitter_outlets, source_reach, top_sources_daily
from newsindex.plans.network import story_clusters
from tests.helpers import assert_same_rows

N = 30000


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    rng = random.Random(5)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        day = "20230105" if i % 3 == 1 else f"2023{rng.randint(1, 12):02d}{rng.randint(1, 28):02d}"
        source = "hot.example" if hot else f"outlet{rng.randint(1, 400)}.example"
        event = rng.randint(1, 6000)
        document = "https://hot.example/live" if i % 10 == 0 else f"https://{source}/doc{rng.randint(1, 20000)}"
        rows.append((event, f"{day}101500", "1", source, document,
                     f"mentions/{day[:4]}/{day[4:6]}/{day[6:]}/{day}101500.mentions.CSV"))
    pdf = pd.DataFrame(rows, columns=["event_id", "mention_time", "mention_type", "source_name",
                                      "mention_identifier", "source_file"])
    root = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(pdf).write.parquet(os.path.join(root, "event_mentions.parquet"))
    return root, pdf


def test_source_reach_with_a_hot_outlet(spark, skewed_root):
    root, pdf = skewed_root
    pdf = pdf.assign(day=pdf["mention_time"].str[:8])
    want = pdf.groupby("source_name").agg(
        mentions=("event_id", "size"), distinct_events=("event_id", "nunique"),
        active_days=("day", "nunique")).reset_index()
    assert_same_rows(source_reach(spark, root).toPandas(), want)


def test_top_sources_on_a_burst_day(spark, skewed_root):
    root, pdf = skewed_root
    daily = pdf.assign(day=pdf["mention_time"].str[:8]).groupby(["day", "source_name"]) \
        .size().rename("mentions").reset_index()
    daily["rank"] = daily.groupby("day")["mentions"].rank(method="min", ascending=False).astype(int)
    want = daily[daily["rank"] <= 10].astype({"rank": "int32"})
    assert_same_rows(top_sources_daily(spark, root).toPandas(), want)


def test_heavy_hitters_find_the_hot_outlet(spark, skewed_root):
    root, _ = skewed_root
    got = {r["source_name"]: r["estimated_mentions"] for r in heavy_hitter_outlets(spark, root).collect()}
    assert got == {"hot.example": N // 3}


def test_story_with_a_hot_document(spark, skewed_root):
    root, pdf = skewed_root
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in pdf["event_id"]:
        parent.setdefault(e, e)
    for _, group in pdf.groupby("mention_identifier")["event_id"]:
        first = find(group.iloc[0])
        for e in group.iloc[1:]:
            a, b = find(e), find(first)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {e: find(e) for e in parent}
    sizes = pd.Series(comp).value_counts()
    got = story_clusters(spark, root).toPandas()
    assert len(got) == len(comp)
    assert all(got["story_id"] == got["event_id"].map(comp))
    assert all(got["story_size"] == got["story_id"].map(sizes))
