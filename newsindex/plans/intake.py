"""Intake of raw lines: every feed's lines in one table, some files delivered more than once.

A file's newest delivery replaces its earlier ones entirely, including lines
that it no longer has. Lines keep their text as delivered: fields are split at
every tab, quotation marks and spaces are ordinary characters, and names such
as ``_tmp_...`` are read like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsindex.functions.columns import NUMBER_TYPE, day_key, primary_tone, prune_themes, to_number
from newsindex.operators.selections import country_pair, project_articles, project_mentions, with_theme
from newsindex.plans.panel import DAILY_SERIES_REFRESH_SQL
from newsindex.plans.sqltext import in_range_sql
from newsindex.session import scratch_path
from newsindex.sources.layouts import (
    ARTICLES,
    BIGINT_COLUMNS,
    DEFAULT_END,
    DEFAULT_START,
    EVENTS,
    FEEDS,
    MENTIONS,
    FeedLayout,
)
from newsindex.sources.sinks import WriteReport, land, write_csv_audited
from newsindex.sources.tables import as_date, folder_date, in_range, read_table


def lines_in_range(lines: DataFrame, start: str | dt.date = DEFAULT_START,
                   end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Raw lines of the feeds' files in the day folders of [start, end], with their ``feed``."""
    wanted = F.lit(False)
    if as_date(start) <= as_date(end):
        for layout in FEEDS.values():
            wanted |= F.col("file_path").startswith(f"{layout.feed}/") & in_range(
                "file_path", layout.suffix, start, end)
    return lines.where(wanted).withColumn("feed", F.split_part("file_path", F.lit("/"), F.lit(1)))


def _has_text() -> Column:
    return F.col("line").rlike(r"[^ \t]")


def _fields() -> Column:
    """The line's fields, empty ones null, filled up or cut to the width of the feed."""
    fields = F.transform(F.split("line", "\t", -1), lambda text: F.nullif(text, F.lit("")))
    width = F.lit(EVENTS.width)
    for layout in (MENTIONS, ARTICLES):
        width = F.when(F.col("feed") == layout.feed, F.lit(layout.width)).otherwise(width)
    missing = F.greatest(width - F.size(fields), F.lit(0))
    filled = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), missing))
    return F.when(F.col("feed") == EVENTS.feed, filled).otherwise(F.slice(filled, F.lit(1), width))


def archive_records(lines: DataFrame, start: str | dt.date = DEFAULT_START,
                    end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Records of each file's newest delivery: ``line_id, feed, file_path, file_date, fields``.

    Blank lines are no records, though a delivery of blank lines alone still
    replaces the earlier ones. The join is on file and delivery, so both of its
    sides are shuffled and adaptive execution can split a very large file.
    """
    lines = lines_in_range(lines, start, end)
    newest = lines.groupBy("file_path").agg(F.max("delivery_id").alias("delivery_id"))
    return lines.where(_has_text()).join(newest, ["file_path", "delivery_id"], "left_semi").select(
        "line_id", "feed", "file_path", folder_date("file_path").alias("file_date"),
        _fields().alias("fields"))


def feed_rows(records: DataFrame, layout: FeedLayout) -> DataFrame:
    """Records of one feed with named columns, as its landed table has them."""
    def field(i: int, name: str) -> Column:
        text = F.get("fields", F.lit(i))
        return (text.try_cast("bigint") if name in BIGINT_COLUMNS else text).alias(name)

    width = F.size("fields")
    extras = [F.when(width > layout.width, F.slice("fields", F.lit(layout.width + 1), width - layout.width))
              .alias("extra_fields")] if layout.adaptive else []
    return records.where(F.col("feed") == layout.feed).select(
        *[field(i, name) for i, name in enumerate(layout.columns)], *extras,
        F.col("file_path").alias("source_file"), "file_date")


def raw_archive_intake(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Every record of the raw archive, its fields bound by position."""
    return archive_records(read_table(spark, root, "raw_lines"), start, end)


def take_in_archive(lines: DataFrame, out_root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    a: str = "CHN", b: str = "USA", t: str = "ENV") -> dict[str, WriteReport]:
    """Write a table for each feed, and the extracts that analysts ask for as headered CSV.

    The tables go to ``out_root/<table>.parquet``, where every other job reads them; the
    extracts (events of ``a`` on ``b`` and of ``b`` on ``a``, records on theme ``t``,
    the mention projection) are made from them and go to ``out_root/extracts``. Returns
    the loaded rows of each feed. A feed without rows writes nothing.
    """
    spark, out_root = lines.sparkSession, out_root.rstrip("/")
    # Written once, so that the lines are read and resolved once for all three feeds.
    staged = scratch_path(spark, "records")
    archive_records(lines, start, end).write.partitionBy("feed").parquet(staged)
    records = spark.read.schema("line_id long, file_path string, file_date date, fields array<string>, "
                                "feed string").parquet(staged)
    reports = {}
    for layout in FEEDS.values():
        uri = f"{out_root}/{layout.table}.parquet"
        reports[layout.feed] = land(feed_rows(records, layout), uri)
        if not reports[layout.feed].written:
            continue
        rows = spark.read.parquet(uri)
        if layout is EVENTS:
            extracts = {f"events_{x}_{y}": country_pair(rows, x, y).select(*layout.table_columns)
                        for x, y in ((a, b), (b, a))}
        elif layout is MENTIONS:
            extracts = {"mentions": project_mentions(rows)}
        else:
            extracts = {f"articles_{t}": project_articles(with_theme(rows, t)).select(
                "record_id", "tone", prune_themes("themes", t).alias("themes"),
                primary_tone("tone").alias("primary_tone"))}
        for name, extract in extracts.items():
            write_csv_audited(extract, f"{out_root}/extracts/{name}")
    return reports


def _series_entries(a: str, b: str, t: str) -> Column:
    """What a line adds to the daily series: ``series, day, score, reports`` for each.

    Every line, blank ones too, also has an entry without a series: it shows
    that the delivery exists even if no series uses its lines.
    """
    def value(layout: FeedLayout, name: str) -> Column:
        return F.get("fields", F.lit(layout.columns.index(name)))

    def entry(series: str | None, day: Column, score: Column, reports: Column) -> Column:
        return F.struct(F.lit(series).cast("string").alias("series"), day.cast("string").alias("day"),
                        score.cast(NUMBER_TYPE).alias("score"), reports.cast("long").alias("reports"))

    none = F.lit(None)
    actors = [value(EVENTS, f"actor{i}_country") for i in (1, 2)]
    between = (((actors[0] == a) & (actors[1] == b)) | ((actors[0] == b) & (actors[1] == a)))
    article_day = day_key(value(ARTICLES, "record_id"))
    tone = primary_tone(value(ARTICLES, "tone"))

    def of(layout: FeedLayout, condition: Column | None = None) -> Column:
        own = (F.col("feed") == layout.feed) & _has_text()
        return own if condition is None else own & condition

    return F.filter(F.array(
        entry(None, none, none, none),
        F.when(of(EVENTS, between), entry("bilateral", value(EVENTS, "event_day"),
                                          to_number(value(EVENTS, "goldstein")), none)),
        F.when(of(MENTIONS), entry("confidence", day_key(value(MENTIONS, "mention_time")),
                                   to_number(value(MENTIONS, "confidence")), none)),
        F.when(of(ARTICLES, value(ARTICLES, "themes").contains(t)),
               entry("theme_tone", article_day, to_number(tone), tone.isNotNull())),
        F.when(of(ARTICLES), entry("volume", article_day, none, F.lit(1))),
    ), lambda e: e.isNotNull())


def delivery_parts(lines: DataFrame, a: str = "CHN", b: str = "USA", t: str = "ENV") -> DataFrame:
    """What each delivery of a file adds to each day of the four series.

    ``lines`` come from ``lines_in_range``. Sums are exact, and there is one small row for
    each delivery, series and day, however many lines a file has.
    """
    entries = lines.withColumn("fields", _fields()).select(
        "file_path", "delivery_id", F.inline(_series_entries(a, b, t)))
    return entries.groupBy("file_path", "delivery_id", "series", "day").agg(
        F.sum("score").alias("total"), F.count("score").alias("n"), F.sum("reports").alias("reports"))


def series_value(condition: Column | None = None) -> tuple[Column, Column]:
    """Value and report count of a series' day from its parts, of those that meet ``condition``."""
    def part(name: str) -> Column:
        return F.col(name) if condition is None else F.when(condition, F.col(name))

    return F.try_divide(F.sum(part("total")).cast("double"), F.sum(part("n"))), F.sum(part("reports"))


def series_revisions(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     a: str = "CHN", b: str = "USA", t: str = "ENV") -> DataFrame:
    """Each day of the four series by its files' first deliveries and by their newest ones.

    The lines are read once; which delivery is a file's first or newest is
    settled on the small sums of each delivery.
    """
    parts = delivery_parts(lines_in_range(read_table(spark, root, "raw_lines"), start, end), a, b, t)
    file = Window.partitionBy("file_path")
    sides = parts.withColumns({
        "first": F.col("delivery_id") == F.min("delivery_id").over(file),
        "latest": F.col("delivery_id") == F.max("delivery_id").over(file),
    }).where("series IS NOT NULL AND (first OR latest)")
    first_value, first_count = series_value(F.col("first"))
    latest_value, latest_count = series_value(F.col("latest"))
    days = sides.groupBy("series", "day").agg(
        first_value.alias("first_value"), latest_value.alias("latest_value"),
        first_count.alias("first_count"), latest_count.alias("latest_count"),
        (F.max("first") != F.max("latest")).alias("one_sided"))
    values_differ = F.coalesce(F.abs(F.col("first_value") - F.col("latest_value")) > 1e-9,
                               F.col("first_value").isNull() != F.col("latest_value").isNull())
    return days.select(
        "series", "day", "first_value", "latest_value", "first_count", "latest_count",
        (F.col("one_sided") | ~F.col("first_count").eqNullSafe(F.col("latest_count")) | values_differ)
        .alias("revised"))


def _records_sql(pick: str) -> str:
    wanted = " OR ".join(f"(starts_with(file_path, '{x.feed}/') AND {in_range_sql(x.suffix, 'file_path')})"
                         for x in FEEDS.values())
    return f"""
SELECT line_id, split_part(file_path, '/', 1) AS feed, file_path,
       strptime(regexp_extract(file_path, '^[^/]+/([0-9/]{{10}})/', 1), '%Y/%m/%d')::DATE AS file_date,
       list_transform(string_split(line, chr(9)), lambda x: nullif(x, '')) AS split_fields
FROM raw_lines r
WHERE ({wanted}) AND trim(line, ' ' || chr(9)) <> ''
  AND delivery_id = (SELECT {pick}(delivery_id) FROM raw_lines o WHERE o.file_path = r.file_path)
"""


RAW_ARCHIVE_INTAKE_SQL = f"""
SELECT line_id, feed, file_path, file_date,
       CASE feed WHEN 'mentions' THEN list_resize(split_fields, {MENTIONS.width})
                 WHEN 'gkg' THEN list_resize(split_fields, {ARTICLES.width})
                 ELSE list_resize(split_fields, greatest(len(split_fields), {EVENTS.width})) END AS fields
FROM ({_records_sql('max')})
"""


def _series_sql(pick: str) -> str:
    """The four series over the records of each file's first (``min``) or newest (``max``) delivery."""
    tables = ", ".join(
        f"{x.table} AS (SELECT file_path AS source_file, "
        + ", ".join(f"split_fields[{i}] AS {name}" for i, name in enumerate(x.columns, 1))
        + f" FROM ({_records_sql(pick)}) WHERE feed = '{x.feed}')" for x in FEEDS.values())
    return f"WITH {tables} SELECT * FROM ({DAILY_SERIES_REFRESH_SQL})"


CORRECTED_SERIES_SQL = _series_sql("max")

SERIES_REVISIONS_SQL = f"""
WITH f AS ({_series_sql('min')}), l AS ({_series_sql('max')})
SELECT coalesce(f.series, l.series) AS series, coalesce(f.day, l.day) AS day,
       f.value AS first_value, l.value AS latest_value,
       f.report_count AS first_count, l.report_count AS latest_count,
       f.series IS NULL OR l.series IS NULL OR f.report_count IS DISTINCT FROM l.report_count
         OR (f.value IS NULL) <> (l.value IS NULL) OR coalesce(abs(f.value - l.value) > 1e-9, false)
         AS revised
FROM f FULL JOIN l ON f.series = l.series AND f.day IS NOT DISTINCT FROM l.day
"""
