"""Patterns in the archive: topics, surges of themes, and lasting shifts between countries.

The last two look for the best division of a series of days. A series has at most one
value a day, so each is small and is divided in one task, all series side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsindex.functions.columns import valid_day
from newsindex.plans.articles import ARTICLES_IN_RANGE, load_articles, theme_counts_daily, theme_tokens, volume_index
from newsindex.plans.events import bilateral_matrix
from newsindex.session import cut_lineage
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START


def larger_sets(found: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """All sets of one more member whose subsets are among ``found``, which are sorted tuples of one size."""
    known = set(found)
    joined = ((*a, b[-1]) for _, alike in groupby(sorted(known), key=lambda s: s[:-1]) for a, b in combinations(alike, 2))
    return [s for s in joined if known.issuperset(combinations(s, len(s) - 1))]


def count_sets(sets: list[tuple[int, ...]], themes: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: ``number, records`` of each of the ``sets``, one row a task, however many records it reads.

    The one column read lists the themes of each record; sets hold positions in ``themes``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, values = np.zeros(len(sets), np.int64), pa.array(themes, pa.string())
        for batch in batches:
            items = batch.column(0)
            theme, record = pc.index_in(items.flatten(), value_set=values), pc.list_parent_indices(items)
            held = np.zeros((len(themes), batch.num_rows), bool)
            held[theme.drop_null().to_numpy(), record.filter(theme.is_valid()).to_numpy()] = True
            records += [np.count_nonzero(held[list(s)].all(axis=0)) for s in sets]
        yield pa.RecordBatch.from_pydict({"number": np.arange(len(sets)), "records": records})
    return counted


def theme_itemsets(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   min_percent: float = 5.0) -> DataFrame:
    """Topics: sets of three or more themes that ``min_percent`` percent of all records hold together.

    Sets are counted size by size, each only if all its subsets are frequent. Records stay where they
    are: a task passes on one count for each set. How many sets there are depends on ``min_percent``,
    not on the number of records. Subsets of a set are listed too.
    """
    records = cut_lineage(load_articles(spark, root, start, end).select(F.array_distinct(theme_tokens()).alias("items")))
    least = max(1, math.ceil(round(min_percent * records.count() / 100, 9)))
    themes = [row["theme"] for row in records.select(F.explode("items").alias("theme")).groupBy("theme").count().where(
        F.col("count") >= least).orderBy("theme").collect()]
    topics, sets = [], list(combinations(range(len(themes)), 2))
    while sets:
        counts = records.mapInArrow(count_sets(sets, themes), "number bigint, records bigint").groupBy("number").agg(
            F.sum("records").alias("records")).where(F.col("records") >= least).collect()
        found = {sets[row["number"]]: row["records"] for row in counts}
        topics += [{"themes": ";".join(themes[i] for i in s), "size": len(s), "records": n} for s, n in found.items() if len(s) >= 3]
        sets = larger_sets(found)
    return spark.createDataFrame(pa.Table.from_pylist(topics, pa.schema(
        {"themes": pa.string(), "size": pa.int32(), "records": pa.int64()})))


THEME_ITEMSETS_SQL = f"""
WITH RECURSIVE numbered AS (
  SELECT row_number() OVER () AS r, themes FROM article_records WHERE {ARTICLES_IN_RANGE}
), held AS (
  SELECT DISTINCT r, unnest(string_split(themes, ';')) AS theme FROM numbered
), frequent AS (
  SELECT r, theme FROM held WHERE theme <> '' AND theme IN (
    SELECT theme FROM held GROUP BY theme HAVING count(*) * 100 >= 5 * (SELECT count(*) FROM numbered))
), pairs AS (
  SELECT a.r, a.theme, b.theme AS next FROM frequent a JOIN frequent b ON a.r = b.r AND a.theme < b.theme
), together AS (
  SELECT * FROM pairs WHERE (theme, next) IN (
    SELECT (theme, next) FROM pairs GROUP BY theme, next HAVING count(*) * 100 >= 5 * (SELECT count(*) FROM numbered))
), sets AS (
  SELECT r, next AS last, theme || ';' || next AS themes, 2 AS size FROM together
  UNION ALL
  SELECT s.r, t.next, s.themes || ';' || t.next, s.size + 1 FROM sets s JOIN together t ON s.r = t.r AND t.theme = s.last
)
SELECT themes, size, count(*) AS records FROM sets WHERE size >= 3
GROUP BY ALL HAVING count(*) * 100 >= 5 * (SELECT count(*) FROM numbered)
"""


def burst_runs(position: np.ndarray, held: np.ndarray, reports_before: np.ndarray, reports: np.ndarray,
               share: float, turn: float) -> list[tuple[int, int, float]]:
    """Bursts of a theme as first and last row and weight, from the days that have the theme.

    ``position`` numbers these days among all days, ``held`` has their records on the theme,
    ``reports`` all of them, and ``reports_before`` those of all earlier days. ``turn`` is the
    cost of starting a burst. Days without the theme speak against a burst, so none begins or ends there.
    """
    hit, miss = math.log(2.0), math.log1p(-2 * share) - math.log1p(-share)
    gain = held * hit + (reports - held) * miss
    between = np.r_[0.0, (reports_before[1:] - reports_before[:-1] - reports[:-1]) * miss]
    # Best gain so far when normal and when bursting, the runs that gave it, and the open run.
    normal, closed = 0.0, None
    burst, behind, first, weight = -math.inf, None, 0, 0.0
    for i in range(len(position)):
        go_on, begin = burst + between[i], normal - turn
        if begin >= go_on:
            behind, first, weight, burst = closed, i, 0.0, begin
        else:
            weight, burst = weight + between[i], go_on
        burst += gain[i]
        weight += gain[i]
        if burst > normal + 1e-12:
            normal, closed = burst, (behind, first, i, weight)
    runs = []
    while closed:
        closed, *run = closed
        runs.append(tuple(run))
    return runs[::-1]


def _bursts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    share, out = float(rows["records"].sum()) / float(rows["all_reports"].iloc[0]), []
    if 2 * share < 1:
        position, held, reports = (rows[c].to_numpy(np.int64) for c in ("position", "records", "reports"))
        days = rows["day"].to_numpy()
        out = [(rows["theme"].iloc[0], days[a], days[b], int(position[b] - position[a]) + 1, int(held[a:b + 1].sum()), weight)
               for a, b, weight in burst_runs(position, held, rows["upto"].to_numpy(np.int64) - reports, reports, share,
                                              math.log(rows["all_days"].iloc[0]))]
    return pd.DataFrame(out, columns=["theme", "start_day", "end_day", "days", "records", "weight"])


def theme_bursts(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """When each theme surged: periods in which it took about twice its usual share of all reports.

    An automaton with a normal and a bursting state explains the days of a theme at the least
    cost: each state expects its share of the day's reports, and turning to bursting costs extra.
    """
    everything = Window.partitionBy(F.lit(0))  # one row a day
    days = volume_index(spark, root, start, end).where(valid_day("day")).select(
        "day", F.col("report_count").alias("reports"), F.row_number().over(everything.orderBy("day")).alias("position"),
        F.sum("report_count").over(everything.orderBy("day")).alias("upto"),
        F.sum("report_count").over(everything).alias("all_reports"), F.count(F.lit(1)).over(everything).alias("all_days"))
    counts = theme_counts_daily(spark, root, start, end).select("theme", "day", "records")
    return counts.join(days, "day").groupBy("theme").applyInPandas(
        _bursts, "theme string, start_day string, end_day string, days int, records bigint, weight double")


def change_points(values: np.ndarray) -> list[int]:
    """First positions of the segments that explain ``values`` at the least cost.

    A segment costs its squared deviations from its mean, and twice the variance of all values
    times the logarithm of their number. At a tie there are fewer segments and earlier cuts.
    """
    n = len(values)
    if n < 2 or (values == values[0]).all():
        return [0]
    centred = values - values.mean()
    penalty = 2 * float(centred @ centred) / (n - 1) * math.log(n)
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred * centred)]
    cost, segments, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):  # the best way to cut what begins at i, by where its first segment ends
        size = np.arange(1, n - i + 1)
        total = squares[i + 1:] - squares[i] - (sums[i + 1:] - sums[i]) ** 2 / size + penalty + cost[i + 1:]
        tied = np.flatnonzero(total <= total.min() + 1e-9)
        end = tied[np.argmin(segments[i + 1 + tied])]
        cost[i], segments[i], following[i] = total[end], segments[i + 1 + end] + 1, i + 1 + end
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def _levels(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day")
    days, values = rows["day"].to_numpy(), rows["average_goldstein"].to_numpy(np.float64)
    cuts = change_points(values)
    ends = [*cuts[1:], len(values)]
    return pd.DataFrame({
        "country_a": rows["country_a"].iloc[0], "country_b": rows["country_b"].iloc[0], "segment": range(1, len(cuts) + 1),
        "first_day": days[cuts], "last_day": [days[b - 1] for b in ends], "days": [b - a for a, b in zip(cuts, ends)],
        "level": [float(values[a:b].mean()) for a, b in zip(cuts, ends)]})


def pair_change_points(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Lasting levels of the score between two countries: each segment after the first starts on a day of change.

    The daily scores of a pair are cut where that explains them at the least cost; all ways to
    cut are weighed. Days without a score are passed over.
    """
    return bilateral_matrix(spark, root, start, end).where(valid_day("day") & F.col("average_goldstein").isNotNull()).select(
        "country_a", "country_b", "day", "average_goldstein").groupBy("country_a", "country_b").applyInPandas(
        _levels, "country_a string, country_b string, segment int, first_day string, last_day string, days int, level double")
