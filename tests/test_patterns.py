"""Bursts and change points against versions that try every way, and plain readings of their jobs."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from newsindex.plans.articles import theme_counts_daily, volume_index
from newsindex.plans.events import bilateral_matrix
from newsindex.plans.patterns import change_points, count_sets, pair_change_points, theme_bursts, theme_itemsets
from tests.conftest import data_dir


def valid(day):
    import datetime as dt
    try:
        return day is not None and len(day) == 8 and day.isdigit() and bool(dt.datetime.strptime(day, "%Y%m%d"))
    except ValueError:
        return False


def viterbi(held, reports):
    """States of all days at the least cost, by the plain two-state algorithm."""
    p0 = sum(held) / sum(reports)
    if 2 * p0 >= 1:
        return [0] * len(held), None
    cost = [[-(r * math.log(p) + (n - r) * math.log(1 - p)) for r, n in zip(held, reports)] for p in (p0, 2 * p0)]
    turn, total, back = math.log(len(held)), (0.0, math.inf), []
    for day in range(len(held)):
        into = [min((total[0], 0), (total[1], 1)), min((total[1], 1), (total[0] + turn, 0))]
        back.append([x[1] for x in into])
        total = tuple(into[s][0] + cost[s][day] for s in (0, 1))
    state, states = int(total[1] < total[0]), []
    for step in reversed(back):
        states.append(state)
        state = step[state]
    return states[::-1], cost


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bursts_equal_the_plain_algorithm(spark, tables):
    root = data_dir(tables)
    volume = sorted((r["day"], r["report_count"]) for r in volume_index(spark, root).collect() if valid(r["day"]))
    place = {day: i for i, (day, _) in enumerate(volume)}
    themes = {}
    for r in theme_counts_daily(spark, root).collect():
        if r["day"] in place:
            themes.setdefault(r["theme"], [0] * len(volume))[place[r["day"]]] = r["records"]
    want = {}
    for theme, held in themes.items():
        states, cost = viterbi(held, [n for _, n in volume])
        for state, run in itertools.groupby(range(len(held)), key=states.__getitem__):
            run = list(run)
            if state:
                want[theme, volume[run[0]][0]] = (volume[run[-1]][0], len(run), sum(held[i] for i in run),
                                                  sum(cost[0][i] - cost[1][i] for i in run))
    got = {(r["theme"], r["start_day"]): (r["end_day"], r["days"], r["records"], r["weight"]) for r in theme_bursts(spark, root).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()} and got
    assert all(got[k][3] == pytest.approx(want[k][3]) for k in got)


def test_change_points_equal_all_ways_to_cut():
    draw = random.Random(2)
    for _ in range(150):
        n = draw.randint(1, 9)
        values = np.array([draw.choice([0.0, 0.0, 1.0, 5.0, draw.random()]) for _ in range(n)])
        penalty = 2 * values.var(ddof=1) * math.log(n) if n > 1 else 0.0
        ways = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        def total(cuts):
            return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cuts, [*cuts[1:], n]))
        least = min(map(total, ways))
        assert change_points(values) == min((w for w in ways if total(w) <= least + 1e-9), key=lambda w: (len(w), w))


def test_a_lasting_shift_is_found():
    assert change_points(np.r_[np.tile([1.0, 1.2], 50), np.tile([-3.0, -3.2], 30), np.tile([2.0, 2.1], 40)]) == [0, 100, 160]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_segments_hold_every_day_once(spark, tables):
    root = data_dir(tables)
    series = {}
    for r in bilateral_matrix(spark, root).collect():
        if valid(r["day"]) and r["average_goldstein"] is not None:
            series.setdefault((r["country_a"], r["country_b"]), []).append((r["day"], r["average_goldstein"]))
    got = {}
    for r in sorted(pair_change_points(spark, root).collect(), key=lambda r: r["segment"]):
        got.setdefault((r["country_a"], r["country_b"]), []).append(r)
    assert got.keys() == series.keys()
    for pair, segments in got.items():
        values, at = sorted(series[pair]), 0
        for number, s in enumerate(segments, 1):
            part = values[at:at + s["days"]]
            assert (s["segment"], s["first_day"], s["last_day"]) == (number, part[0][0], part[-1][0])
            assert s["level"] == pytest.approx(sum(v for _, v in part) / len(part))
            at += s["days"]
        assert at == len(values)


def test_topics_of_odd_records(spark, scratch_dir):
    """Made-up records: repeated rows and themes, null and empty lists, a set of six themes and all its subsets."""
    lists = ["A;B;C;D;E;F;"] * 2 + ["F;E;D;C;B;A;A;", "b;A;C", "b;C;A;;", "C;A;b;B;", "A;B", "", None, ";;", "Z\u00e9;A"]
    rows = [(f"20210101000000-{i}", themes, "gkg/2021/01/01/20210101000000.gkg.csv") for i, themes in enumerate(lists)]
    spark.createDataFrame([*rows, rows[3]], "record_id string, themes string, source_file string").write.parquet(
        f"{scratch_dir}/article_records.parquet")
    held = [{t for t in (themes or "").split(";") if t} for themes in [*lists, lists[3]]]
    for percent in (1.0, 20.0, 25.0, 30.0, 100.0):
        want = {";".join(s): (k, n) for k in range(3, 8) for s in itertools.combinations(sorted(set().union(*held)), k)
                if (n := sum(h.issuperset(s) for h in held)) and n * 100 >= percent * len(held)}
        got = theme_itemsets(spark, scratch_dir, min_percent=percent).collect()
        assert {r["themes"]: (r["size"], r["records"]) for r in got} == want and len(got) == len(want)


def test_counting_topics_leaves_one_row_a_set_and_task(spark):
    """However many records there are, and however many themes they hold."""
    records = spark.range(0, 30_000, 1, 3).selectExpr(
        "array_compact(array(if(id % 2 = 0, 'A', null), 'rare', if(id % 3 = 0, 'B', null), 'C', if(id % 5 = 0, 'D', null))) AS items")
    counts = records.mapInArrow(count_sets([(0, 1), (0, 2, 3)], ["A", "B", "C", "D"]), "number bigint, records bigint").collect()
    assert len(counts) == 6
    assert [sum(r["records"] for r in counts if r["number"] == i) for i in (0, 1)] == [5_000, 3_000]
