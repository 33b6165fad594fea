"""Jobs over the event feed.

Each job takes the Spark session and the root folder of the landed tables,
reads the in-range event rows and returns one declarative plan. Most are a
single scan with pushed-down filters and column pruning and one shuffle on
the grouping key, with partial aggregation before it; jobs that join reduce
each side to one row per join key before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    day_key,
    day_to_date,
    exact_mean,
    mean_of_text,
    month_key,
    to_double,
    to_number,
    to_whole,
    valid_day,
    web_domain,
)
from newsindex.operators.ranking import top_k
from newsindex.operators.selections import country_pair, pair_condition
from newsindex.operators.series import goldstein_series
from newsindex.plans.sqltext import in_range_sql, mean_sql, number_sql, valid_day_sql, whole_sql
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START, EVENTS, MENTIONS
from newsindex.sources.tables import folder_date, read_feed, read_feed_all

EVENTS_IN_RANGE = in_range_sql(EVENTS.suffix)


def load_events(spark: SparkSession, root: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    """In-range event rows."""
    return read_feed(spark, root, EVENTS, start, end)


def bilateral_series(events: DataFrame, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Daily mean Goldstein score of events between ``a`` and ``b``, both directions pooled.

    Both directions are selected in one OR predicate over one scan; the pooled
    mean is over rows, not a mean of the two directional means.
    """
    return goldstein_series(country_pair(events, a, b, both_ways=True))


def bilateral_index(spark: SparkSession, root: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Daily pooled Goldstein score between two countries: ``day, average_goldstein``."""
    return bilateral_series(load_events(spark, root, start, end), a, b)


BILATERAL_INDEX_SQL = f"""
SELECT event_day AS day, {mean_sql('goldstein')} AS average_goldstein
FROM news_events
WHERE {EVENTS_IN_RANGE}
  AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
    OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
GROUP BY event_day
"""


def country_pair_extract(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Events in which ``a`` acts on ``b`` (one direction), all columns unchanged."""
    events = load_events(spark, root, start, end)
    return country_pair(events, a, b).select(*EVENTS.table_columns)


COUNTRY_PAIR_EXTRACT_SQL = f"""
SELECT * FROM news_events
WHERE {EVENTS_IN_RANGE} AND actor1_country = 'CHN' AND actor2_country = 'USA'
"""


def daily_goldstein(spark: SparkSession, root: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END) -> DataFrame:
    """Daily mean Goldstein score over all in-range events, no country filter."""
    return goldstein_series(load_events(spark, root, start, end))


DAILY_GOLDSTEIN_SQL = f"""
SELECT event_day AS day, {mean_sql('goldstein')} AS average_goldstein
FROM news_events WHERE {EVENTS_IN_RANGE} GROUP BY event_day
"""


def bilateral_by_direction(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Per day: forward, reverse and pooled row counts and Goldstein means.

    One scan; each kept row is counted under its direction and under
    ``pooled`` before the partial aggregation, so there is one shuffle.
    """
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True)
    forward = pair_condition(a, b)
    direction = F.when(forward, F.lit("forward")).otherwise(F.lit("reverse"))
    tagged = events.select(
        F.col("event_day").alias("day"),
        F.explode(F.array(direction, F.lit("pooled"))).alias("direction"),
        to_number("goldstein").alias("score"),
    )
    return tagged.groupBy("day", "direction").agg(
        F.count(F.lit(1)).alias("events"), exact_mean(F.col("score")).alias("average_goldstein"))


BILATERAL_BY_DIRECTION_SQL = f"""
WITH kept AS (
  SELECT event_day AS day, goldstein,
         CASE WHEN actor1_country = 'CHN' AND actor2_country = 'USA' THEN 'forward'
              ELSE 'reverse' END AS direction
  FROM news_events
  WHERE {EVENTS_IN_RANGE}
    AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
      OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
), tagged AS (
  SELECT day, direction, goldstein FROM kept
  UNION ALL SELECT day, 'pooled', goldstein FROM kept
)
SELECT day, direction, count(*) AS events, {mean_sql('goldstein')} AS average_goldstein
FROM tagged GROUP BY day, direction
"""


def bilateral_matrix(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Daily pooled Goldstein mean for every unordered pair of different countries."""
    events = load_events(spark, root, start, end)
    c1, c2 = F.col("actor1_country"), F.col("actor2_country")
    kept = events.where(c1.isNotNull() & c2.isNotNull() & (c1 != c2))
    return kept.groupBy(
        F.col("event_day").alias("day"),
        F.least(c1, c2).alias("country_a"),
        F.greatest(c1, c2).alias("country_b"),
    ).agg(F.count(F.lit(1)).alias("events"), mean_of_text("goldstein").alias("average_goldstein"))


BILATERAL_MATRIX_SQL = f"""
SELECT event_day AS day, least(actor1_country, actor2_country) AS country_a,
       greatest(actor1_country, actor2_country) AS country_b,
       count(*) AS events, {mean_sql('goldstein')} AS average_goldstein
FROM news_events
WHERE {EVENTS_IN_RANGE} AND actor1_country IS NOT NULL AND actor2_country IS NOT NULL
  AND actor1_country <> actor2_country
GROUP BY ALL
"""


def top_country_pairs(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, k: int = 20) -> DataFrame:
    """Directed country pairs with the most events; ties at rank ``k`` all kept."""
    events = load_events(spark, root, start, end)
    pairs = events.where(F.col("actor1_country").isNotNull() & F.col("actor2_country").isNotNull()) \
        .groupBy("actor1_country", "actor2_country").agg(F.count(F.lit(1)).alias("events"))
    return top_k(pairs, "events", k)


TOP_COUNTRY_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT actor1_country, actor2_country, count(*) AS events,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM news_events
  WHERE {EVENTS_IN_RANGE} AND actor1_country IS NOT NULL AND actor2_country IS NOT NULL
  GROUP BY actor1_country, actor2_country
) WHERE rank <= 20
"""


def country_daily_tone(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Daily event count and mean event tone per acting country."""
    events = load_events(spark, root, start, end).where(F.col("actor1_country").isNotNull())
    return events.groupBy(F.col("event_day").alias("day"), "actor1_country").agg(
        F.count(F.lit(1)).alias("events"), mean_of_text("avg_tone").alias("average_tone"))


COUNTRY_DAILY_TONE_SQL = f"""
SELECT event_day AS day, actor1_country, count(*) AS events,
       {mean_sql('avg_tone')} AS average_tone
FROM news_events WHERE {EVENTS_IN_RANGE} AND actor1_country IS NOT NULL
GROUP BY ALL
"""


def quad_class_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Daily event count and mean Goldstein score per quad class."""
    events = load_events(spark, root, start, end)
    return events.groupBy(F.col("event_day").alias("day"), "quad_class").agg(
        F.count(F.lit(1)).alias("events"), mean_of_text("goldstein").alias("average_goldstein"))


QUAD_CLASS_DAILY_SQL = f"""
SELECT event_day AS day, quad_class, count(*) AS events,
       {mean_sql('goldstein')} AS average_goldstein
FROM news_events WHERE {EVENTS_IN_RANGE} GROUP BY ALL
"""


def event_count_rollup(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Event counts per root code at year, month and day level of valid event days.

    Each row is counted at its three levels in one pass; partial aggregation
    collapses them before the single shuffle.
    """
    events = load_events(spark, root, start, end).where(valid_day("event_day"))
    day = F.col("event_day")
    levels = F.array(
        F.struct(F.lit("year").alias("level"), F.substring(day, 1, 4).alias("period")),
        F.struct(F.lit("month").alias("level"), F.substring(day, 1, 6).alias("period")),
        F.struct(F.lit("day").alias("level"), day.alias("period")),
    )
    exploded = events.select(F.inline(levels), "event_root_code")
    return exploded.groupBy("level", "period", "event_root_code").agg(
        F.count(F.lit(1)).alias("events"))


EVENT_COUNT_ROLLUP_SQL = f"""
WITH v AS (
  SELECT event_day, event_root_code FROM news_events
  WHERE {EVENTS_IN_RANGE} AND {valid_day_sql('event_day')}
)
SELECT 'year' AS level, substr(event_day, 1, 4) AS period, event_root_code, count(*) AS events
FROM v GROUP BY ALL
UNION ALL
SELECT 'month', substr(event_day, 1, 6), event_root_code, count(*) FROM v GROUP BY ALL
UNION ALL
SELECT 'day', event_day, event_root_code, count(*) FROM v GROUP BY ALL
"""


def country_quad_cube(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Event counts over every combination of acting country and quad class, with totals."""
    events = load_events(spark, root, start, end)
    return events.cube("actor1_country", "quad_class").agg(
        (F.grouping("actor1_country") == 1).alias("all_countries"),
        (F.grouping("quad_class") == 1).alias("all_classes"),
        F.count(F.lit(1)).alias("events"),
    ).select("actor1_country", "quad_class", "all_countries", "all_classes", "events")


COUNTRY_QUAD_CUBE_SQL = f"""
SELECT actor1_country, quad_class,
       grouping(actor1_country) = 1 AS all_countries,
       grouping(quad_class) = 1 AS all_classes,
       count(*) AS events
FROM news_events WHERE {EVENTS_IN_RANGE}
GROUP BY CUBE (actor1_country, quad_class)
"""


def goldstein_mention_weighted(spark: SparkSession, root: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, a: str = "CHN",
                               b: str = "USA") -> DataFrame:
    """Daily pooled bilateral Goldstein score weighted by each event's mention count."""
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True)
    weighted = events.select(
        F.col("event_day").alias("day"),
        to_number("goldstein").alias("score"),
        to_whole("num_mentions").alias("weight"),
    ).where(F.col("score").isNotNull() & F.col("weight").isNotNull() & (F.col("weight") >= 1))
    return weighted.groupBy("day").agg(
        F.try_divide(F.sum(F.col("score") * F.col("weight")).cast("double"),
                     F.sum("weight")).alias("weighted_goldstein"),
        F.sum("weight").alias("mentions"),
    )


GOLDSTEIN_MENTION_WEIGHTED_SQL = f"""
WITH w AS (
  SELECT event_day AS day, {number_sql('goldstein')} AS score,
         {whole_sql('num_mentions')} AS weight
  FROM news_events
  WHERE {EVENTS_IN_RANGE}
    AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
      OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
)
SELECT day, CAST(sum(score * weight) AS DOUBLE) / sum(weight) AS weighted_goldstein,
       CAST(sum(weight) AS BIGINT) AS mentions
FROM w WHERE score IS NOT NULL AND weight IS NOT NULL AND weight >= 1
GROUP BY day
"""


def event_mention_counts(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Stated mention count of each in-range event against mentions found in the whole table.

    Both sides are reduced to one row per event id before the join, so a
    heavily mentioned event is one row on each side.
    """
    events = load_events(spark, root, start, end).groupBy("event_id").agg(
        to_whole(F.first("num_mentions")).alias("stated_mentions"))
    found = read_feed_all(spark, root, MENTIONS).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("found_mentions"))
    return events.join(found, "event_id", "left").select(
        "event_id", "stated_mentions",
        F.coalesce(F.col("found_mentions"), F.lit(0)).alias("found_mentions"))


EVENT_MENTION_COUNTS_SQL = f"""
WITH e AS (
  SELECT event_id, {whole_sql('first(num_mentions)')} AS stated_mentions
  FROM news_events WHERE {EVENTS_IN_RANGE} GROUP BY event_id
), m AS (
  SELECT event_id, count(*) AS found_mentions FROM event_mentions GROUP BY event_id
)
SELECT e.event_id, e.stated_mentions, coalesce(m.found_mentions, 0) AS found_mentions
FROM e LEFT JOIN m USING (event_id)
"""


def back_dated_events(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Distribution of days between an event's file folder and its event day."""
    events = load_events(spark, root, start, end)
    lag = F.datediff(folder_date("source_file"), day_to_date("event_day")).cast("int")
    return events.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("events"))


BACK_DATED_EVENTS_SQL = f"""
SELECT CAST(date_diff('day',
         CASE WHEN {valid_day_sql('event_day')} THEN try_strptime(event_day, '%Y%m%d')::DATE END,
         try_strptime(regexp_extract(source_file, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                  '%Y/%m/%d')::DATE) AS INTEGER) AS lag_days,
       count(*) AS events
FROM news_events WHERE {EVENTS_IN_RANGE}
GROUP BY ALL
"""


def event_width_profile(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Per delivered file: narrowest and widest event row and row count."""
    events = load_events(spark, root, start, end)
    extra = F.when(F.col("extra_fields").isNull(), F.lit(0)).otherwise(F.size("extra_fields"))
    width = (F.lit(EVENTS.width) + extra).cast("int")
    return events.groupBy("source_file").agg(
        F.min(width).alias("min_width"), F.max(width).alias("max_width"),
        F.count(F.lit(1)).alias("rows"))


EVENT_WIDTH_PROFILE_SQL = f"""
SELECT source_file,
       CAST(min(58 + coalesce(len(extra_fields), 0)) AS INTEGER) AS min_width,
       CAST(max(58 + coalesce(len(extra_fields), 0)) AS INTEGER) AS max_width,
       count(*) AS rows
FROM news_events WHERE {EVENTS_IN_RANGE} GROUP BY source_file
"""


def tone_goldstein_correlation(spark: SparkSession, root: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END) -> DataFrame:
    """Monthly Pearson correlation between event tone and Goldstein score."""
    events = load_events(spark, root, start, end)
    pairs = events.select(
        month_key("event_day").alias("month"),
        to_double("goldstein").alias("g"),
        to_double("avg_tone").alias("t"),
    ).where(F.col("g").isNotNull() & F.col("t").isNotNull())
    agg = pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.min("g") < F.max("g")).alias("g_varies"),
        (F.min("t") < F.max("t")).alias("t_varies"),
        F.covar_pop("g", "t").alias("covariance"),
        (F.stddev_pop("g") * F.stddev_pop("t")).alias("deviations"),
    )
    # The variance of equal values can come out above 0 by rounding; their range can't.
    r = F.try_divide("covariance", "deviations")
    return agg.select("month", "pairs", F.when(F.col("g_varies") & F.col("t_varies"), r).alias("correlation"))


TONE_GOLDSTEIN_CORRELATION_SQL = f"""
WITH p AS (
  SELECT substr(event_day, 1, 6) AS month,
         CAST({number_sql('goldstein')} AS DOUBLE) AS g, CAST({number_sql('avg_tone')} AS DOUBLE) AS t
  FROM news_events WHERE {EVENTS_IN_RANGE}
)
SELECT month, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(g) > 0 AND var_pop(t) > 0 THEN corr(g, t) END
         AS correlation
FROM p WHERE g IS NOT NULL AND t IS NOT NULL GROUP BY month
"""


def event_geo_grid(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Monthly event counts and mean Goldstein score on a one-degree grid of action places."""
    events = load_events(spark, root, start, end)
    lat, lon = to_number("action_geo_lat"), to_number("action_geo_lon")
    located = events.select(
        month_key("event_day").alias("month"),
        F.floor(lat).try_cast("int").alias("lat_cell"),
        F.floor(lon).try_cast("int").alias("lon_cell"),
        "goldstein",
    ).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
    return located.groupBy("month", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("events"), mean_of_text("goldstein").alias("average_goldstein"))


EVENT_GEO_GRID_SQL = f"""
SELECT substr(event_day, 1, 6) AS month,
       CAST(floor({number_sql('action_geo_lat')}) AS INTEGER) AS lat_cell,
       CAST(floor({number_sql('action_geo_lon')}) AS INTEGER) AS lon_cell,
       count(*) AS events, {mean_sql('goldstein')} AS average_goldstein
FROM news_events
WHERE {EVENTS_IN_RANGE} AND {number_sql('action_geo_lat')} IS NOT NULL
  AND {number_sql('action_geo_lon')} IS NOT NULL
GROUP BY ALL
"""


def domain_daily_counts(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Daily event rows and distinct events per web domain of the source article."""
    events = load_events(spark, root, start, end)
    keyed = events.select(
        day_key("date_added").alias("day"), web_domain("source_url").alias("domain"), "event_id",
    ).where(F.col("domain").isNotNull())
    return keyed.groupBy("day", "domain").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events"))


DOMAIN_DAILY_COUNTS_SQL = f"""
SELECT substr(date_added, 1, 8) AS day,
       regexp_replace(lower(regexp_extract(source_url, '://([^/?]*)', 1)), '^www\\.', '') AS domain,
       count(*) AS events, count(DISTINCT event_id) AS distinct_events
FROM news_events WHERE {EVENTS_IN_RANGE} AND contains(source_url, '://')
GROUP BY ALL
"""


def dedup_events(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """One row per distinct in-range event id, all columns.

    Rows sharing an id are copies, so any one stands for the event. The
    de-duplication is an aggregation on the id with map-side combining, so a
    heavily repeated event collapses before it is shuffled.
    """
    events = load_events(spark, root, start, end).select(*EVENTS.table_columns)
    return events.dropDuplicates(["event_id"])


DEDUP_EVENTS_SQL = f"""
SELECT DISTINCT ON (event_id) * FROM news_events WHERE {EVENTS_IN_RANGE}
"""


def duplicate_event_groups(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Events coded twice under different ids: same day, actors, action and place.

    Events are reduced to one row per id, grouped on the five fields (nulls
    equal) with partial aggregation, and groups of two or more are joined back
    to their events on a null-safe key. No group is ever gathered into one
    task: a large group is one aggregated row joined by a shuffle join that
    adaptive execution splits when skewed.
    """
    keys = ["event_day", "actor1_code", "actor2_code", "event_code", "action_geo_feature"]
    events = load_events(spark, root, start, end).groupBy("event_id").agg(
        *[F.first(k).alias(k) for k in keys])
    groups = events.groupBy(*keys).agg(
        F.min("event_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    cond = [events[k].eqNullSafe(groups[k]) for k in keys]
    return events.join(groups, cond, "inner").select(
        events["event_id"], groups["group_id"], groups["group_size"])


DUPLICATE_EVENT_GROUPS_SQL = f"""
WITH e AS (
  SELECT DISTINCT event_id, event_day, actor1_code, actor2_code, event_code, action_geo_feature
  FROM news_events WHERE {EVENTS_IN_RANGE}
), g AS (
  SELECT event_day, actor1_code, actor2_code, event_code, action_geo_feature,
         min(event_id) AS group_id, count(*) AS group_size
  FROM e GROUP BY ALL HAVING count(*) >= 2
)
SELECT e.event_id, g.group_id, g.group_size
FROM e JOIN g
  ON e.event_day IS NOT DISTINCT FROM g.event_day
 AND e.actor1_code IS NOT DISTINCT FROM g.actor1_code
 AND e.actor2_code IS NOT DISTINCT FROM g.actor2_code
 AND e.event_code IS NOT DISTINCT FROM g.event_code
 AND e.action_geo_feature IS NOT DISTINCT FROM g.action_geo_feature
"""


def bilateral_tone_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Daily pooled event count and mean event tone between two countries."""
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True)
    return events.groupBy(F.col("event_day").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), mean_of_text("avg_tone").alias("average_tone"))


BILATERAL_TONE_DAILY_SQL = f"""
SELECT event_day AS day, count(*) AS events, {mean_sql('avg_tone')} AS average_tone
FROM news_events
WHERE {EVENTS_IN_RANGE}
  AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
    OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
GROUP BY event_day
"""


def bilateral_quad_mix_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, a: str = "CHN",
                             b: str = "USA") -> DataFrame:
    """Per day, the pooled events between two countries in each quad class and its share.

    Quad classes are verbal and material cooperation (``1``, ``2``) and
    verbal and material conflict (``3``, ``4``); ``share`` is the class's
    part of the day's pooled events. The day total is a window over the
    aggregated rows, which hold at most one row per class and day.
    """
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True)
    per_class = events.groupBy(F.col("event_day").alias("day"), "quad_class").agg(
        F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("day"))
    return per_class.select("day", "quad_class", "events",
                            (F.col("events") / day_total).alias("share"))


BILATERAL_QUAD_MIX_DAILY_SQL = f"""
WITH kept AS (
  SELECT event_day AS day, quad_class FROM news_events
  WHERE {EVENTS_IN_RANGE}
    AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
      OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
)
SELECT day, quad_class, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM kept GROUP BY day, quad_class
"""


def confidence_weighted_goldstein(spark: SparkSession, root: str, start: str = DEFAULT_START,
                                  end: str = DEFAULT_END, a: str = "CHN",
                                  b: str = "USA") -> DataFrame:
    """Daily pooled bilateral Goldstein score weighted by each event's confidence mass.

    An event's confidence mass is the sum over all its mention rows of the
    numeric confidence divided by 100, so an event reported often and
    confidently weighs more. Events without a numeric confidence or score
    are left out. Mentions are first restricted to the pair's events (a
    semi join that adaptive execution broadcasts when the pair is small) and
    reduced to one row per event before the join.
    """
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True).select(
        "event_id", F.col("event_day").alias("day"), to_number("goldstein").alias("score"))
    ids = events.select("event_id").distinct()
    mass = read_feed_all(spark, root, MENTIONS).join(ids, "event_id", "left_semi") \
        .groupBy("event_id").agg((F.sum(to_number("confidence")) / 100).alias("weight"))
    weighted = events.join(mass, "event_id").where(
        F.col("score").isNotNull() & F.col("weight").isNotNull() & (F.col("weight") > 0))
    return weighted.groupBy("day").agg(
        F.try_divide(F.sum(F.col("score") * F.col("weight")).cast("double"),
                     F.sum("weight").cast("double")).alias("weighted_goldstein"),
        F.count(F.lit(1)).alias("events"),
        F.sum("weight").cast("double").alias("confidence_mass"))


CONFIDENCE_WEIGHTED_GOLDSTEIN_SQL = f"""
WITH e AS (
  SELECT event_id, event_day AS day, {number_sql('goldstein')} AS score FROM news_events
  WHERE {EVENTS_IN_RANGE}
    AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
      OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
), m AS (
  SELECT event_id, sum({number_sql('confidence')}) / 100 AS weight FROM event_mentions
  WHERE event_id IN (SELECT event_id FROM e) GROUP BY event_id
)
SELECT day, CAST(sum(score * weight) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) AS weighted_goldstein,
       count(*) AS events, CAST(sum(weight) AS DOUBLE) AS confidence_mass
FROM e JOIN m USING (event_id)
WHERE score IS NOT NULL AND weight IS NOT NULL AND weight > 0
GROUP BY day
"""


def bilateral_weekly(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Pooled bilateral Goldstein score per week (weeks start on Monday) of valid event days.

    A smoother companion of the daily score: the mean over the week's rows
    (not a mean of daily means), with the week's event count.
    """
    events = country_pair(load_events(spark, root, start, end), a, b, both_ways=True) \
        .where(valid_day("event_day"))
    week = F.date_trunc("week", day_to_date("event_day")).cast("date")
    return events.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("events"), mean_of_text("goldstein").alias("average_goldstein"))


BILATERAL_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', try_strptime(event_day, '%Y%m%d')) AS DATE) AS week,
       count(*) AS events, {mean_sql('goldstein')} AS average_goldstein
FROM news_events
WHERE {EVENTS_IN_RANGE} AND {valid_day_sql('event_day')}
  AND ((actor1_country = 'CHN' AND actor2_country = 'USA')
    OR (actor1_country = 'USA' AND actor2_country = 'CHN'))
GROUP BY 1
"""
