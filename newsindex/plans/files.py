"""Jobs over the listing of delivered files, and audits across the three feeds.

The listing has one row per delivery: late listings and re-deliveries of the
same path are normal. Paths compare as exact text throughout.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import day_key, day_to_date, stamp_to_timestamp, valid_day
from newsindex.plans.sqltext import in_range_sql
from newsindex.sources.layouts import (
    BATCHES_PER_DAY,
    DEFAULT_END,
    DEFAULT_START,
    FEEDS,
    FeedLayout,
)
from newsindex.sources.tables import (
    as_date,
    folder_date,
    in_range,
    read_feed,
    read_feed_all,
    read_feed_files,
)


def _listed_in_range(files: DataFrame, start: str, end: str) -> DataFrame:
    """Listing rows whose path a feed read of [start, end] would pick up."""
    per_feed = [(F.col("feed") == F.lit(name)) & in_range("file_path", layout.suffix, start, end)
                for name, layout in FEEDS.items()]
    return files.where(reduce(lambda a, b: a | b, per_feed))


def redelivery_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivery of every listed path, with its number of deliveries.

    Latest is by ``listed_at``, ties broken by the larger ``file_id``. One
    aggregation on the path with map-side combining: ``max_by`` keeps one
    candidate row per path and task, so a path delivered many times never
    gathers its rows in one place.
    """
    files = read_feed_files(spark, root)
    cols = ["file_id", "file_path", "feed", "file_stamp", "bytes", "md5", "listed_at"]
    latest = files.groupBy("file_path").agg(
        F.max_by(F.struct(*cols), F.struct("listed_at", "file_id")).alias("row"),
        F.count(F.lit(1)).alias("deliveries"))
    return latest.select(*[F.col("row")[c].alias(c) for c in cols], "deliveries")


REDELIVERY_RESOLUTION_SQL = """
SELECT file_id, file_path, feed, file_stamp, bytes, md5, listed_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY file_path) AS deliveries,
         row_number() OVER (PARTITION BY file_path ORDER BY listed_at DESC, file_id DESC) AS rn
  FROM feed_files
) WHERE rn = 1
"""


def late_file_report(spark: SparkSession, root: str, max_hours: float = 24.0) -> DataFrame:
    """Per feed and batch day: distinct paths delivered more than ``max_hours`` late.

    Batch time is the path's ``file_stamp`` read as UTC; each delivery is
    judged by its own ``listed_at``.
    """
    files = read_feed_files(spark, root)
    batch = stamp_to_timestamp("file_stamp")
    delay_hours = (F.unix_micros(F.col("listed_at")) - F.unix_micros(batch)) / F.lit(3.6e9)
    late = files.select(
        "feed", "file_path", day_to_date(F.substring("file_stamp", 1, 8)).alias("file_date"),
        delay_hours.alias("delay_hours"),
    ).where(F.col("delay_hours") > F.lit(max_hours))
    return late.groupBy("feed", "file_date").agg(
        F.count_distinct("file_path").alias("late_files"),
        F.max("delay_hours").alias("max_delay_hours"))


LATE_FILE_REPORT_SQL = """
WITH d AS (
  SELECT feed, file_path,
         CASE WHEN regexp_full_match(file_stamp, '[0-9]{14}')
              THEN CAST(try_strptime(substr(file_stamp, 1, 8), '%Y%m%d') AS DATE) END AS file_date,
         (epoch_us(listed_at) - epoch_us(CAST(CASE WHEN regexp_full_match(file_stamp, '[0-9]{14}')
              THEN try_strptime(file_stamp, '%Y%m%d%H%M%S') END AS TIMESTAMP)
              AT TIME ZONE 'UTC')) / 3.6e9 AS delay_hours
  FROM feed_files
)
SELECT feed, file_date, count(DISTINCT file_path) AS late_files, max(delay_hours) AS max_delay_hours
FROM d WHERE delay_hours > 24 GROUP BY ALL
"""


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: listed paths, listed paths with no rows, and rows of unlisted paths.

    The listing is read once; each feed table is reduced to one row per
    ``source_file`` with its row count. Listed paths and present paths are
    stacked and combined per (feed, path) in one aggregation, so the
    reconciliation moves paths, never rows. Every feed gets its row, even
    with neither files nor rows.
    """
    listed = read_feed_files(spark, root).select(
        "feed", F.col("file_path").alias("path"), F.lit(True).alias("listed"),
        F.lit(None).cast("bigint").alias("rows"))
    present = [read_feed_all(spark, root, layout).groupBy(F.col("source_file").alias("path"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("feed"), "path", F.lit(None).cast("boolean").alias("listed"),
                       "rows")
               for name, layout in FEEDS.items()]
    seeds = spark.range(len(FEEDS)).select(
        F.element_at(F.array(*[F.lit(n) for n in FEEDS]), F.col("id").cast("int") + 1).alias("feed"),
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("boolean").alias("listed"),
        F.lit(None).cast("bigint").alias("rows"))
    stacked = reduce(DataFrame.unionByName, [listed.where(F.col("feed").isin(*FEEDS)), *present,
                                             seeds])
    per_path = stacked.groupBy("feed", "path").agg(
        F.max("listed").alias("listed"), F.sum("rows").alias("rows"))
    return per_path.groupBy("feed").agg(
        F.count_if(F.col("listed")).alias("listed_files"),
        F.count_if(F.col("listed") & F.col("rows").isNull()).alias("files_without_rows"),
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("rows"))),
                   F.lit(0)).cast("bigint").alias("rows_without_file"))


def _manifest_sql(feed: str, table: str) -> str:
    return f"""
SELECT '{feed}' AS feed,
  (SELECT count(DISTINCT file_path) FROM feed_files WHERE feed = '{feed}') AS listed_files,
  (SELECT count(DISTINCT file_path) FROM feed_files
     WHERE feed = '{feed}' AND file_path NOT IN
       (SELECT source_file FROM {table} WHERE source_file IS NOT NULL)) AS files_without_rows,
  (SELECT count(*) FROM {table} WHERE source_file IS NULL OR source_file NOT IN
       (SELECT file_path FROM feed_files WHERE feed = '{feed}')) AS rows_without_file"""


MANIFEST_RECONCILE_SQL = "\nUNION ALL\n".join(
    _manifest_sql(name, layout.table) for name, layout in FEEDS.items())


def feed_file_listing(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """The distinct files a feed read of [start, end] picks up, with delivery counts."""
    files = _listed_in_range(read_feed_files(spark, root), start, end)
    return files.groupBy("file_path").agg(
        F.first("feed").alias("feed"), F.count(F.lit(1)).alias("deliveries"),
        F.max("listed_at").alias("last_listed_at"),
    ).select("feed", "file_path", folder_date("file_path").alias("file_date"),
             "deliveries", "last_listed_at")


def _listed_in_range_sql() -> str:
    return "(" + " OR ".join(
        f"(feed = '{name}' AND {in_range_sql(layout.suffix, 'file_path')})"
        for name, layout in FEEDS.items()) + ")"


FEED_FILE_LISTING_SQL = f"""
SELECT first(feed) AS feed, file_path,
       CAST(try_strptime(regexp_extract(file_path, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                     '%Y/%m/%d') AS DATE) AS file_date,
       count(*) AS deliveries, max(listed_at) AS last_listed_at
FROM feed_files WHERE {_listed_in_range_sql()} GROUP BY file_path
"""


def files_per_day(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Per feed and day folder in range: distinct delivered files and share of 96 batches."""
    files = _listed_in_range(read_feed_files(spark, root), start, end)
    counts = files.groupBy("feed", folder_date("file_path").alias("file_date")).agg(
        F.count_distinct("file_path").alias("files"))
    return counts.withColumn("coverage", F.col("files") / F.lit(float(BATCHES_PER_DAY)))


FILES_PER_DAY_SQL = f"""
SELECT feed,
       CAST(try_strptime(regexp_extract(file_path, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                     '%Y/%m/%d') AS DATE) AS file_date,
       count(DISTINCT file_path) AS files, count(DISTINCT file_path) / 96 AS coverage
FROM feed_files WHERE {_listed_in_range_sql()} GROUP BY ALL
"""


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per calendar day in [start, end], generated on the executors."""
    first, last = as_date(start), as_date(end)
    days = max((last - first).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def coverage_gaps(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Per feed, the days in [start, end] whose folder holds no file of that feed."""
    files = _listed_in_range(read_feed_files(spark, root), start, end)
    covered = files.select("feed", folder_date("file_path").alias("missing_day")).distinct()
    expected = calendar(spark, start, end).select(
        F.explode(F.array(*[F.lit(n) for n in FEEDS])).alias("feed"),
        F.col("day").alias("missing_day"))
    return expected.join(covered, ["feed", "missing_day"], "left_anti")


COVERAGE_GAPS_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS missing_day
  FROM generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 DAY) g(d)
), feeds AS (SELECT unnest(['events', 'mentions', 'gkg']) AS feed),
covered AS (
  SELECT DISTINCT feed,
         CAST(try_strptime(regexp_extract(file_path, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                       '%Y/%m/%d') AS DATE) AS missing_day
  FROM feed_files WHERE {_listed_in_range_sql()}
)
SELECT feed, missing_day FROM feeds, days
EXCEPT SELECT feed, missing_day FROM covered
"""


def _feed_rows(spark: SparkSession, root: str, start: str, end: str,
               key) -> list[tuple[str, DataFrame]]:
    """In-range rows of every feed with its day key column ``key``."""
    out = []
    for name, layout in FEEDS.items():
        rows = read_feed(spark, root, layout, start, end)
        out.append((name, rows.select(key(layout).alias("key"))))
    return out


def _day_key_of(layout: FeedLayout) -> Column:
    if layout.feed == "events":
        return F.col("event_day")
    if layout.feed == "mentions":
        return day_key("mention_time")
    return day_key("record_id")


def feed_row_count(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Per feed: number of in-range raw rows, repeats included (0 when none)."""
    parts = [rows.agg(F.lit(name).alias("feed"), F.count(F.lit(1)).alias("row_count"))
             for name, rows in _feed_rows(spark, root, start, end, lambda _: F.lit(1))]
    return reduce(DataFrame.unionByName, parts)


def _feed_union_sql(select: str) -> str:
    return "\nUNION ALL\n".join(
        select.format(feed=name, table=layout.table,
                      key={"events": "event_day", "mentions": "substr(mention_time, 1, 8)",
                           "gkg": "substr(record_id, 1, 8)"}[name],
                      in_range=in_range_sql(layout.suffix))
        for name, layout in FEEDS.items())


FEED_ROW_COUNT_SQL = _feed_union_sql(
    "SELECT '{feed}' AS feed, count(*) AS row_count FROM {table} WHERE {in_range}")


def day_key_audit(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Per feed: in-range rows whose day key is null, malformed or outside [start, end]."""
    lo, hi = as_date(start), as_date(end)
    parts = []
    for name, rows in _feed_rows(spark, root, start, end, _day_key_of):
        key = F.col("key")
        ok = valid_day(key)
        parts.append(rows.agg(
            F.lit(name).alias("feed"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(key.isNull()).alias("null_keys"),
            F.count_if(key.isNotNull() & ~ok).alias("malformed_keys"),
            F.count_if(ok & ~day_to_date(key).between(F.lit(lo), F.lit(hi))).alias("outside_range"),
        ))
    return reduce(DataFrame.unionByName, parts)


DAY_KEY_AUDIT_SQL = _feed_union_sql(
    "SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE {key} IS NULL) AS null_keys,"
    " count(*) FILTER (WHERE {key} IS NOT NULL AND NOT (coalesce(regexp_full_match({key},"
    " '[0-9]{{8}}'), false) AND try_strptime({key}, '%Y%m%d') IS NOT NULL)) AS malformed_keys,"
    " count(*) FILTER (WHERE coalesce(regexp_full_match({key}, '[0-9]{{8}}'), false)"
    " AND try_strptime({key}, '%Y%m%d') IS NOT NULL AND NOT CAST(try_strptime({key}, '%Y%m%d') AS DATE)"
    f" BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}') AS outside_range"
    " FROM {table} WHERE {in_range}")
