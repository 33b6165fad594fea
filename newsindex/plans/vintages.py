"""The daily series as they stood some time after each day, for tests of forecasts without later data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import day_key, day_to_date, primary_tone, to_number, valid_day
from newsindex.operators.selections import country_pair
from newsindex.plans.articles import ARTICLES_IN_RANGE, load_articles
from newsindex.plans.events import EVENTS_IN_RANGE, load_events
from newsindex.plans.intake import series_value
from newsindex.plans.mentions import MENTIONS_IN_RANGE, load_mentions
from newsindex.plans.sqltext import number_sql, valid_day_sql
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START
from newsindex.sources.tables import folder_date, read_feed_files

DELAYS = (1, 7, 30, 365)


def _file_parts(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, a: str = "CHN",
                 b: str = "USA", t: str = "ENV") -> DataFrame:
    """What each feed file adds to each day of the four series: exact sums, one small row for a file, series and day."""
    nothing = F.lit(None).cast("bigint")
    tone = primary_tone("tone")
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True).select(
        "source_file", F.lit("bilateral").alias("series"), F.col("event_day").alias("day"),
        to_number("goldstein").alias("score"), nothing.alias("reports"))
    mentions = load_mentions(spark, root, start, end).select(
        "source_file", F.lit("confidence").alias("series"), day_key("mention_time").alias("day"),
        to_number("confidence").alias("score"), nothing.alias("reports"))
    of_volume = F.struct(F.lit("volume").alias("series"), F.lit(None).cast("decimal(30,12)").alias("score"),
                         F.lit(1).cast("bigint").alias("reports"))
    of_theme = F.struct(F.lit("theme_tone").alias("series"), to_number(tone).alias("score"),
                        tone.isNotNull().cast("bigint").alias("reports"))
    articles = load_articles(spark, root, start, end).select(
        "source_file", day_key("record_id").alias("day"),
        F.inline(F.when(F.col("themes").contains(t), F.array(of_volume, of_theme)).otherwise(F.array(of_volume))))
    return events.unionByName(mentions).unionByName(articles).groupBy("source_file", "series", "day").agg(
        F.sum("score").alias("total"), F.count("score").alias("n"), F.sum("reports").alias("reports"))


def series_vintages(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, a: str = "CHN",
                    b: str = "USA", t: str = "ENV", delays: Sequence[int] = DELAYS) -> DataFrame:
    """Each day of the four series by the rows known ``delays`` days after it, beside its final value.

    A row is known from the day on which its file was first listed, or from the date of the
    file's folder if it never was. Feeds are reduced to sums for each file before they meet the
    listing, and each delay is answered from these sums.
    """
    listed = read_feed_files(spark, root).groupBy(F.col("file_path").alias("source_file")).agg(
        F.min("listed_at").alias("listed_at"))
    on_listing = F.date_from_unix_date(F.floor(F.unix_seconds("listed_at") / 86400).cast("int"))
    parts = _file_parts(spark, root, start, end, a, b, t).where(valid_day("day")).join(listed, "source_file", "left").groupBy(
        "series", "day", F.coalesce(on_listing, folder_date("source_file")).alias("known")).agg(
        *(F.sum(name).alias(name) for name in ("total", "n", "reports")))
    (value, reports), (final_value, final_reports) = series_value(F.col("in_time")), series_value()
    return parts.select("*", F.explode(F.array(*(F.lit(d).cast("int") for d in delays))).alias("delay")).withColumn(
        "in_time", F.col("known") <= F.date_add(day_to_date("day"), F.col("delay"))).groupBy("series", "day", "delay").agg(
        value.alias("value"), reports.alias("report_count"), final_value.alias("final_value"), final_reports.alias("final_count"))


SERIES_VINTAGES_SQL = f"""
WITH rows AS (
  SELECT 'bilateral' AS series, event_day AS day, source_file, {number_sql('goldstein')} AS score, NULL AS report
  FROM news_events
  WHERE {EVENTS_IN_RANGE} AND (actor1_country, actor2_country) IN (('CHN', 'USA'), ('USA', 'CHN'))
  UNION ALL SELECT 'confidence', substr(mention_time, 1, 8), source_file, {number_sql('confidence')}, NULL
  FROM event_mentions WHERE {MENTIONS_IN_RANGE}
  UNION ALL SELECT 'theme_tone', substr(record_id, 1, 8), source_file, {number_sql("split_part(tone, ',', 1)")},
                   CAST(coalesce(trim(split_part(tone, ',', 1)), '') <> '' AS INTEGER)
  FROM article_records WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV')
  UNION ALL SELECT 'volume', substr(record_id, 1, 8), source_file, NULL, 1 FROM article_records WHERE {ARTICLES_IN_RANGE}
), listed AS (
  SELECT file_path, CAST(min(listed_at) AT TIME ZONE 'UTC' AS DATE) AS known FROM feed_files GROUP BY file_path
), dated AS (
  SELECT r.*, CAST(strptime(day, '%Y%m%d') AS DATE) AS date,
         coalesce(known, CAST(strptime(regexp_extract(source_file, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'), '%Y/%m/%d') AS DATE)) AS known
  FROM (SELECT * FROM rows WHERE {valid_day_sql('day')}) r LEFT JOIN listed ON file_path = source_file
)
SELECT series, day, delay,
       CAST(sum(score) FILTER (known <= date + delay) AS DOUBLE) / nullif(count(score) FILTER (known <= date + delay), 0) AS value,
       CAST(sum(report) FILTER (known <= date + delay) AS BIGINT) AS report_count,
       CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS final_value, CAST(sum(report) AS BIGINT) AS final_count
FROM dated, (VALUES {', '.join(f'({d})' for d in DELAYS)}) d(delay) GROUP BY ALL
"""
