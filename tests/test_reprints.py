"""Reports and their reprints, against a comparison of all records with each other."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

import pytest

from newsindex.plans import network
from newsindex.plans.network import alike_profiles, possibly_alike, reprint_adjusted_theme_index
from newsindex.session import cut_lineage
from tests.conftest import data_dir
from tests.helpers import duck


def _date(record_id):
    try:
        return dt.datetime.strptime(record_id[:8], "%Y%m%d").date()
    except (TypeError, ValueError):
        return None


def _number(tone):
    try:
        return float((tone or "").split(",")[0])
    except ValueError:
        return None


def plain_reports(records):
    """``{day: (reports, records, mean tone)}`` from rows of ``record_id, tone, gcam``."""
    rows = [(_date(i), {e for e in (gcam or "").split(",") if e}, _number(tone))
            for i, (tone, gcam) in {r[0]: r[1:] for r in records}.items() if _date(i)]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (day, own, _) in enumerate(rows):
        for j, (other_day, other, _) in enumerate(rows[:i]):
            if own and abs((day - other_day).days) <= 3 and len(own & other) / len(own | other) >= 0.8:
                group[top(i)] = top(j)
    reports, days = {}, {}
    for i, row in enumerate(rows):
        reports.setdefault(top(i), []).append(row)
    for members in reports.values():
        tones = [t for _, _, t in members if t is not None]
        days.setdefault(min(m[0] for m in members), []).append((len(members), mean(tones) if tones else None))
    return {f"{day:%Y%m%d}": (len(r), sum(n for n, _ in r), mean(x) if (x := [t for _, t in r if t is not None]) else None)
            for day, r in days.items()}


def check(spark, root, records):
    got = {r["day"]: (r["reports"], r["records"], r["average_tone"]) for r in reprint_adjusted_theme_index(spark, root).collect()}
    want = plain_reports(records)
    assert got.keys() == want.keys()
    for day, row in want.items():
        assert got[day][:2] == row[:2] and got[day][2] == pytest.approx(row[2])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_equal_a_comparison_of_all_records(spark, tables):
    from newsindex.plans.articles import ARTICLES_IN_RANGE
    root = data_dir(tables)
    check(spark, root, duck(root).execute(
        f"SELECT record_id, tone, gcam FROM article_records WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV')").fetchall())


def test_reprints_count_once(spark, scratch_dir):
    """Made-up records: chains of reprints, exact copies, profiles just below and at the limit, empty ones."""
    base = [f"c{i}:1" for i in range(20)]
    texts = [("01", base), ("03", base[2:]), ("06", base[4:]), ("07", base), ("20", base), ("20", base), ("20", base[5:]),
             ("02", []), ("02", []), ("09", ["wc:1", "x:1", "y:1", "z:1", "q:1"]), ("09", ["wc:1", "x:1", "y:1", "z:1"]), ("12", ["wc:1"])]
    rows = [(f"202101{day}000000-{i}", f"{i}.5,1" if i % 4 else "n/a", ",".join(entries), "ENV_OIL;",
             f"gkg/2021/01/{day}/202101{day}000000.gkg.csv") for i, (day, entries) in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], "record_id string, tone string, gcam string, themes string, source_file string").write.parquet(
        f"{scratch_dir}/article_records.parquet")
    check(spark, scratch_dir, [r[:3] for r in rows])


def test_only_like_profiles_become_pairs(spark):
    """Made-up profiles of few different entries, so that most have some in common, each with changed copies."""
    draw, profiles = random.Random(3), []
    for size in range(5, 45):
        base = draw.sample(range(120), size)
        for _ in range(6):
            kept = draw.sample(base, size - draw.randint(0, size // 8))
            entries = {*kept, *draw.sample(range(120), draw.randint(0, size // 8))}
            profiles.append((f"{len(profiles):03}", dt.date(2021, 1, draw.randint(1, 7)), sorted(f"c{e}:1" for e in entries)))
    alike = {(i, j) for i, day, own in profiles for j, other_day, other in profiles
             if i < j and abs((day - other_day).days) <= 3 and len({*own} & {*other}) / len({*own} | {*other}) >= 0.8}
    table = spark.createDataFrame(profiles, "id string, date date, entries array<string>")
    assert {tuple(r) for r in alike_profiles(table).collect()} == alike
    possible = {tuple(r) for r in possibly_alike(table).collect()}
    assert possible >= alike and len(possible) < 2 * len(alike)


def test_profiles_are_ranked_where_they_lie(spark, monkeypatch):
    """Made-up profiles; before they are compared, none of them is shuffled."""
    days = [dt.date(1969, 12, 29) + dt.timedelta(days=i) for i in range(12)]
    profiles = [(f"{i:02}", day, ["a:1", "b:1", "\u00e9:1", "d:1", f"e:{i}"] * (i != 5)) for i, day in enumerate(days)]
    profiles += [("same", days[0], ["a:1"]), ("date", None, ["a:1"]), ("none", days[0], None)]
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(network, "cut_lineage", noted)
    found = alike_profiles(spark.createDataFrame(profiles, "id string, date date, entries array<string>"), similarity=0.6)
    assert sorted(tuple(r) for r in found.collect()) == [
        (f"{i:02}", f"{j:02}") for i in range(12) for j in range(i + 1, min(i + 4, 12)) if 5 not in (i, j)]
    assert len(plans) == 1 and "Repartition" not in plans[0]
