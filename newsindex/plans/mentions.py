"""Jobs over the mention feed.

Mentions are the largest feed and one outlet holds about a tenth of them, so
every job here aggregates with map-side combining before its shuffle: the
hot outlet or the burst day collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    day_key,
    epoch_seconds,
    exact_mean,
    stamp_to_timestamp,
    to_number,
)
from newsindex.operators.ranking import top_k
from newsindex.operators.selections import project_mentions
from newsindex.operators.series import confidence_series
from newsindex.plans.sqltext import in_range_sql, mean_sql
from newsindex.sources.layouts import ARTICLES, DEFAULT_END, DEFAULT_START, EVENTS, MENTIONS
from newsindex.sources.tables import folder_date, read_feed, read_feed_all

MENTIONS_IN_RANGE = in_range_sql(MENTIONS.suffix)


def load_mentions(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """In-range mention rows."""
    return read_feed(spark, root, MENTIONS, start, end)


def confidence_index(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Daily mean mention confidence, keyed by the day of the mention.

    Every in-range mention counts: no threshold and no de-duplication.
    """
    return confidence_series(load_mentions(spark, root, start, end))


CONFIDENCE_INDEX_SQL = f"""
SELECT substr(mention_time, 1, 8) AS day, {mean_sql('confidence')} AS average_confidence
FROM event_mentions WHERE {MENTIONS_IN_RANGE} GROUP BY ALL
"""


def mention_projection(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Event id, mention time, document and confidence of every in-range mention."""
    return project_mentions(load_mentions(spark, root, start, end))


MENTION_PROJECTION_SQL = f"""
SELECT event_id, mention_time, mention_identifier, confidence
FROM event_mentions WHERE {MENTIONS_IN_RANGE}
"""


def mentions_landing(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """In-range mention rows exactly as delivered, plus the ``file_date`` of their folder.

    This is the table ``newsindex.sources.sinks.land`` writes partitioned by
    ``file_date``.
    """
    rows = load_mentions(spark, root, start, end).select(*MENTIONS.table_columns)
    return rows.withColumn("file_date", folder_date("source_file"))


MENTIONS_LANDING_SQL = f"""
SELECT *, try_strptime(regexp_extract(source_file, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                   '%Y/%m/%d')::DATE AS file_date
FROM event_mentions WHERE {MENTIONS_IN_RANGE}
"""


def approx_distinct_sources_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                                  end: str = DEFAULT_END, lg_k: int = 14) -> DataFrame:
    """Per mention day: exact mention count and a sketch estimate of distinct outlets.

    A HyperLogLog sketch (``hll_sketch_agg``) keeps a state of at most
    ``2**lg_k`` slots per day, whatever the number of outlets, and merges
    across tasks. Small days stay in its exact list mode; at ``lg_k=14`` the
    relative standard error of large days is about 0.8%.
    """
    mentions = load_mentions(spark, root, start, end)
    return mentions.groupBy(day_key("mention_time").alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_name", lg_k)).cast("double")
        .alias("distinct_sources"),
    )


def heavy_hitter_outlets(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, share: float = 0.01) -> DataFrame:
    """Outlets holding at least ``share`` of all in-range mentions, with their counts.

    Counts are exact: a per-outlet aggregation with map-side combining costs
    one row per outlet and task, so the hot outlet never moves whole. The
    total is a one-row aggregate of the same scan, joined to every outlet on
    a constant key (a single broadcast row).
    """
    mentions = load_mentions(spark, root, start, end)
    per_outlet = mentions.groupBy("source_name").agg(F.count(F.lit(1)).alias("n"))
    total = per_outlet.agg(F.sum("n").alias("total")).withColumn("one", F.lit(1))
    joined = per_outlet.withColumn("one", F.lit(1)).join(F.broadcast(total), "one")
    return joined.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "source_name", F.col("n").cast("double").alias("estimated_mentions"))


def source_reach(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Per outlet: mentions, distinct events covered and distinct active days."""
    mentions = load_mentions(spark, root, start, end)
    return mentions.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct(day_key("mention_time")).alias("active_days"),
    )


SOURCE_REACH_SQL = f"""
SELECT source_name, count(*) AS mentions, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT substr(mention_time, 1, 8)) AS active_days
FROM event_mentions WHERE {MENTIONS_IN_RANGE} GROUP BY source_name
"""


def top_sources_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned outlets of each day, ties at the boundary kept."""
    mentions = load_mentions(spark, root, start, end)
    daily = mentions.select(day_key("mention_time").alias("day"), "source_name") \
        .where(F.col("day").isNotNull()) \
        .groupBy("day", "source_name").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(daily, "mentions", k, groups=["day"])


TOP_SOURCES_DAILY_SQL = f"""
WITH daily AS (
  SELECT substr(mention_time, 1, 8) AS day, source_name, count(*) AS mentions
  FROM event_mentions WHERE {MENTIONS_IN_RANGE} AND mention_time IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM (
  SELECT day, source_name, mentions,
         CAST(rank() OVER (PARTITION BY day ORDER BY mentions DESC) AS INTEGER) AS rank
  FROM daily
) WHERE rank <= 10
"""


def event_source_breadth(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Per event: mentions, distinct outlets and distinct documents."""
    mentions = load_mentions(spark, root, start, end)
    return mentions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("source_name").alias("sources"),
        F.count_distinct("mention_identifier").alias("documents"),
    )


EVENT_SOURCE_BREADTH_SQL = f"""
SELECT event_id, count(*) AS mentions, count(DISTINCT source_name) AS sources,
       count(DISTINCT mention_identifier) AS documents
FROM event_mentions WHERE {MENTIONS_IN_RANGE} GROUP BY event_id
"""


def mention_lag_histogram(spark: SparkSession, root: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Mentions per whole hour (floored) between an event's coding and the mention."""
    mentions = load_mentions(spark, root, start, end)
    lag = F.floor((epoch_seconds(stamp_to_timestamp("mention_time"))
                   - epoch_seconds(stamp_to_timestamp("event_time"))) / F.lit(3600))
    return mentions.select(lag.cast("bigint").alias("lag_hours")) \
        .where(F.col("lag_hours").isNotNull()) \
        .groupBy("lag_hours").agg(F.count(F.lit(1)).alias("mentions"))


def stamp_sql(c: str) -> str:
    """SQL: fourteen digits forming a valid date-time."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') "
            f"THEN try_strptime({c}, '%Y%m%d%H%M%S') END")


MENTION_LAG_HISTOGRAM_SQL = f"""
WITH t AS (
  SELECT epoch({stamp_sql('mention_time')}) - epoch({stamp_sql('event_time')}) AS secs
  FROM event_mentions WHERE {MENTIONS_IN_RANGE}
)
SELECT CAST(floor(secs / 3600) AS BIGINT) AS lag_hours, count(*) AS mentions
FROM t WHERE secs IS NOT NULL GROUP BY ALL
"""


def first_mention_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per event: earliest readable mention time and whole minutes (floored) after coding.

    Reads every mention row; no date range applies.
    """
    mentions = read_feed_all(spark, root, MENTIONS)
    m_ts = stamp_to_timestamp("mention_time")
    e_ts = stamp_to_timestamp("event_time")
    per_event = mentions.groupBy("event_id").agg(
        F.min(F.when(m_ts.isNotNull(), F.col("mention_time"))).alias("first_mention_time"),
        F.min(e_ts).alias("first_event_ts"),
    ).where(F.col("first_mention_time").isNotNull())
    lag = F.floor((epoch_seconds(stamp_to_timestamp("first_mention_time"))
                   - epoch_seconds(F.col("first_event_ts"))) / F.lit(60)).cast("bigint")
    return per_event.select("event_id", "first_mention_time", lag.alias("lag_minutes"))


FIRST_MENTION_LAG_SQL = f"""
WITH e AS (
  SELECT event_id,
         min(CASE WHEN {stamp_sql('mention_time')} IS NOT NULL THEN mention_time END)
           AS first_mention_time,
         min({stamp_sql('event_time')}) AS first_event_ts
  FROM event_mentions GROUP BY event_id
)
SELECT event_id, first_mention_time,
       CAST(floor((epoch(try_strptime(first_mention_time, '%Y%m%d%H%M%S'))
                   - epoch(first_event_ts)) / 60) AS BIGINT) AS lag_minutes
FROM e WHERE first_mention_time IS NOT NULL
"""


def translated_share_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Per mention day: mentions, translated mentions and their share."""
    mentions = load_mentions(spark, root, start, end)
    agg = mentions.groupBy(day_key("mention_time").alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count("translation_info").alias("translated"))
    return agg.withColumn("share", F.col("translated") / F.col("mentions"))


TRANSLATED_SHARE_DAILY_SQL = f"""
SELECT substr(mention_time, 1, 8) AS day, count(*) AS mentions,
       count(translation_info) AS translated,
       count(translation_info) / count(*) AS share
FROM event_mentions WHERE {MENTIONS_IN_RANGE} GROUP BY ALL
"""


def dedup_mentions(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """In-range mentions with exact repeated rows removed (nulls equal to nulls)."""
    return load_mentions(spark, root, start, end).select(*MENTIONS.table_columns).dropDuplicates()


DEDUP_MENTIONS_SQL = f"""
SELECT DISTINCT * FROM event_mentions WHERE {MENTIONS_IN_RANGE}
"""


def mention_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that mentions refer to but the event table lacks, with mention counts.

    Both sides are reduced to one row per event id before the anti join.
    """
    counts = read_feed_all(spark, root, MENTIONS).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("mentions"))
    known = read_feed_all(spark, root, EVENTS).select("event_id").distinct()
    return counts.join(known, "event_id", "left_anti")


MENTION_ORPHANS_SQL = """
SELECT event_id, count(*) AS mentions FROM event_mentions
WHERE event_id NOT IN (SELECT event_id FROM news_events WHERE event_id IS NOT NULL)
GROUP BY event_id
"""


def article_mention_link(spark: SparkSession, root: str) -> DataFrame:
    """Per event: distinct article records of the documents mentioning it, and their mean tone.

    Mentions are first reduced to distinct (event, document) pairs and
    articles to distinct (document, record) rows, so repeats never widen the
    join; the join on the document URL is a shuffle join that adaptive
    execution splits if one document is mentioned by very many events.
    """
    links = read_feed_all(spark, root, MENTIONS).select(
        "event_id", F.col("mention_identifier").alias("document_id")).distinct()
    articles = read_feed_all(spark, root, ARTICLES).select(
        "document_id", "record_id",
        to_number(F.split_part(F.col("tone"), F.lit(","), F.lit(1))).alias("tone_value"),
    ).dropDuplicates(["document_id", "record_id"])
    linked = links.join(articles, "document_id").select("event_id", "record_id", "tone_value") \
        .dropDuplicates(["event_id", "record_id"])
    return linked.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("linked_articles"),
        exact_mean(F.col("tone_value")).alias("average_article_tone"),
    )


ARTICLE_MENTION_LINK_SQL = """
WITH links AS (
  SELECT DISTINCT event_id, mention_identifier AS document_id FROM event_mentions
), arts AS (
  SELECT DISTINCT document_id, record_id,
         TRY_CAST(trim(split_part(tone, ',', 1)) AS DECIMAL(30,12)) AS tone_value
  FROM article_records
), linked AS (
  SELECT DISTINCT l.event_id, a.record_id, a.tone_value
  FROM links l JOIN arts a USING (document_id)
)
SELECT event_id, count(*) AS linked_articles,
       CAST(sum(tone_value) AS DOUBLE) / nullif(count(tone_value), 0) AS average_article_tone
FROM linked GROUP BY event_id
"""


def confidence_by_mention_type_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                                     end: str = DEFAULT_END) -> DataFrame:
    """The confidence series split by mention type (web, broadcast, print and so on)."""
    mentions = load_mentions(spark, root, start, end)
    return mentions.groupBy(day_key("mention_time").alias("day"), "mention_type").agg(
        F.count(F.lit(1)).alias("mentions"),
        exact_mean(to_number("confidence")).alias("average_confidence"))


CONFIDENCE_BY_MENTION_TYPE_DAILY_SQL = f"""
SELECT substr(mention_time, 1, 8) AS day, mention_type, count(*) AS mentions,
       {mean_sql('confidence')} AS average_confidence
FROM event_mentions WHERE {MENTIONS_IN_RANGE} GROUP BY ALL
"""
