"""How events are covered over time: waves of mentions, and what was known when an article appeared.

Times come in batches, so both jobs first reduce the rows of a key to one for each stretch of
time. What has to be put in order is then bounded by the length of the range, also for an event
or a country that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsindex.functions.columns import epoch_seconds, exact_mean, primary_tone, stamp_to_timestamp, to_double, to_number
from newsindex.plans.articles import ARTICLES_IN_RANGE, load_articles, location_countries
from newsindex.plans.events import EVENTS_IN_RANGE, load_events
from newsindex.plans.mentions import MENTIONS_IN_RANGE, load_mentions, stamp_sql
from newsindex.plans.sqltext import mean_sql, number_sql
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START


def mention_sessions(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     pause_hours: float = 24.0) -> DataFrame:
    """Waves of coverage: mentions of an event that follow each other within ``pause_hours``.

    Mentions within one stretch as long as the pause are always in one wave, so only
    stretches are put in order, never single mentions. Rows without a readable time take no part.
    """
    pause = int(pause_hours * 3600)
    at = epoch_seconds(stamp_to_timestamp("mention_time"))
    rows = load_mentions(spark, root, start, end).select("event_id", "source_name", at.alias("at")).where("at IS NOT NULL")
    stretches = rows.groupBy("event_id", F.floor(F.col("at") / max(pause, 1)).alias("stretch"), "source_name").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("mentions"))
    in_time = Window.partitionBy("event_id").orderBy("stretch")
    waves = (stretches.groupBy("event_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("begins", F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True)).cast("int"))
             .select(F.col("event_id").alias("of"), F.col("stretch").alias("here"), F.sum("begins").over(in_time).cast("int").alias("wave")))
    return (stretches.join(waves, F.col("event_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("here")))
            .groupBy("event_id", "wave").agg(
                F.timestamp_seconds(F.min("first")).alias("first_mention"), F.timestamp_seconds(F.max("last")).alias("last_mention"),
                F.sum("mentions").alias("mentions"), F.count_distinct("source_name").alias("outlets")))


MENTION_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT event_id, source_name, {stamp_sql('mention_time')} AS seen FROM event_mentions WHERE {MENTIONS_IN_RANGE}
), marked AS (
  SELECT *, CASE WHEN seen - lag(seen) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
  FROM timed WHERE seen IS NOT NULL WINDOW w AS (PARTITION BY event_id ORDER BY seen)
), numbered AS (
  SELECT *, CAST(sum(begins) OVER (PARTITION BY event_id ORDER BY seen) AS INTEGER) AS wave FROM marked
)
SELECT event_id, wave, min(seen) AS first_mention, max(seen) AS last_mention, count(*) AS mentions,
       count(DISTINCT source_name) AS outlets
FROM numbered GROUP BY ALL
"""


def score_as_of_article(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Beside each article and country it names, the country's latest event score from before it appeared.

    Events of one country and batch give one score, and articles ask once for each country and
    time of publication. Scores and questions are put in order together, so no article is
    compared with a range of events. Events of the article's own batch don't count.
    """
    scores = load_events(spark, root, start, end).select(
        F.col("action_geo_country").alias("country"), F.col("date_added").alias("at"), to_number("goldstein").alias("number")).where(
        F.col("country").isNotNull() & F.col("number").isNotNull() & stamp_to_timestamp("at").isNotNull()).groupBy(
        "country", "at").agg(F.struct(F.col("at").alias("score_time"), exact_mean(F.col("number")).alias("score"),
                                      F.count(F.lit(1)).alias("events")).alias("known"))
    articles = load_articles(spark, root, start, end).dropDuplicates(["record_id"]).select(
        "record_id", "published", to_double(primary_tone("tone")).alias("tone"), F.explode(location_countries()).alias("country"))
    asked = articles.where(stamp_to_timestamp("published").isNotNull()).select("country", F.col("published").alias("at")).distinct()
    # At the same time, the question comes first.
    before = Window.partitionBy("country").orderBy("at", F.col("known").isNotNull())
    answers = (scores.unionByName(asked, allowMissingColumns=True)
               .withColumn("latest", F.last("known", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
               .where("known IS NULL").select("country", F.col("at").alias("published"), "latest"))
    return articles.join(answers, ["country", "published"], "left").select(
        "record_id", "country", "published", "tone", "latest.score_time", "latest.score",
        F.coalesce("latest.events", F.lit(0)).cast("bigint").alias("events"))


SCORE_AS_OF_ARTICLE_SQL = f"""
WITH scores AS (
  SELECT action_geo_country AS country, date_added AS score_time, {mean_sql('goldstein')} AS score, count(*) AS events
  FROM news_events
  WHERE {EVENTS_IN_RANGE} AND action_geo_country IS NOT NULL AND {number_sql('goldstein')} IS NOT NULL
    AND {stamp_sql('date_added')} IS NOT NULL
  GROUP BY ALL
), records AS (
  SELECT DISTINCT ON (record_id) * FROM article_records WHERE {ARTICLES_IN_RANGE}
), named AS (
  SELECT DISTINCT record_id, published, CAST({number_sql("split_part(tone, ',', 1)")} AS DOUBLE) AS tone,
         split_part(unnest(string_split(locations, ';')), '#', 3) AS country,
         CASE WHEN {stamp_sql('published')} IS NOT NULL THEN published END AS asked
  FROM records WHERE locations IS NOT NULL
)
SELECT n.record_id, n.country, n.published, n.tone, s.score_time, s.score, coalesce(s.events, 0) AS events
FROM named n ASOF LEFT JOIN scores s ON n.country = s.country AND n.asked > s.score_time
WHERE n.country <> ''
"""
