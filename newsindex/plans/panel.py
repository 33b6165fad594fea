"""Jobs over the four daily series: panel, refresh, upsert, inspection, derived statistics.

The four series are:

- bilateral: pooled Goldstein mean between two countries (events feed);
- confidence: mean mention confidence (mentions feed);
- theme tone: mean primary tone and report count of themed records (articles);
- volume: count of all article records (articles).

Theme tone and volume come from the same article rows, so jobs that need
both compute them in one aggregation over one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from newsindex.functions.columns import day_key, exact_mean, primary_tone, to_number
from newsindex.operators.selections import on_day, pair_condition
from newsindex.operators.series import confidence_series, day_bounds, distinct_days
from newsindex.operators.timeseries import dated, gather_trailing
from newsindex.plans.articles import load_articles, volume_index
from newsindex.plans.events import bilateral_index, bilateral_series, load_events
from newsindex.plans.mentions import load_mentions
from newsindex.session import cut_lineage
from newsindex.sources.feeds import ArchiveSource, TableSource
from newsindex.sources.layouts import ARTICLES, DEFAULT_END, DEFAULT_START, EVENTS, MENTIONS
from newsindex.sources.sinks import upsert_partitions, write_csv
from newsindex.sources.tables import range_condition, read_table

SERIES_SCHEMA = StructType([
    StructField("day", StringType()),
    StructField("average_goldstein", DoubleType()),
])


def article_day_stats(articles: DataFrame, t: str = "ENV") -> DataFrame:
    """Per record day, in one aggregation: volume and the theme-tone series for ``t``.

    ``themed_rows`` counts records whose themes contain ``t``; the theme
    columns are null on days with none, as the theme series lacks those days.
    """
    themed = F.col("themes").contains(t)
    component = F.when(themed, primary_tone("tone"))
    agg = articles.groupBy(day_key("record_id").alias("day")).agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count_if(themed).alias("themed_rows"),
        exact_mean(to_number(component)).alias("average_tone"),
        F.count(component).alias("theme_report_count"),
    )
    has_theme = F.col("themed_rows") > 0
    return agg.select(
        "day", "report_count", F.col("themed_rows"),
        F.when(has_theme, F.col("average_tone")).alias("average_tone"),
        F.when(has_theme, F.col("theme_report_count")).alias("theme_report_count"))


def daily_panel(spark: SparkSession, root: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END, a: str = "CHN", b: str = "USA",
                t: str = "ENV") -> DataFrame:
    """One row per non-null day of any series, with the theme's share of report volume.

    The series are stacked and collapsed per day in one aggregation (each
    series has at most one row per day) rather than chained outer joins.
    """
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    bilateral = bilateral_series(load_events(spark, root, start, end), a, b).select(
        "day", "average_goldstein", null_d.alias("average_confidence"),
        null_d.alias("average_tone"), null_l.alias("theme_report_count"),
        null_l.alias("report_count"))
    confidence = confidence_series(load_mentions(spark, root, start, end)).select(
        "day", null_d.alias("average_goldstein"), "average_confidence",
        null_d.alias("average_tone"), null_l.alias("theme_report_count"),
        null_l.alias("report_count"))
    articles = article_day_stats(load_articles(spark, root, start, end), t).select(
        "day", null_d.alias("average_goldstein"), null_d.alias("average_confidence"),
        "average_tone", "theme_report_count", "report_count")
    stacked = bilateral.unionByName(confidence).unionByName(articles).where(
        F.col("day").isNotNull())
    panel = stacked.groupBy("day").agg(
        *[F.max(c).alias(c) for c in ("average_goldstein", "average_confidence", "average_tone",
                                      "theme_report_count", "report_count")])
    share = F.when(F.col("report_count") > 0,
                   F.col("theme_report_count") / F.col("report_count"))
    return panel.withColumn("theme_share", share)


def daily_series_refresh(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, a: str = "CHN", b: str = "USA",
                         t: str = "ENV") -> DataFrame:
    """The four daily series in one long table: ``series, day, value, report_count``.

    Each feed is scanned once; theme tone and volume share one aggregation.
    """
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    bilateral = bilateral_series(load_events(spark, root, start, end), a, b).select(
        F.lit("bilateral").alias("series"), "day",
        F.col("average_goldstein").alias("value"), null_l.alias("report_count"))
    confidence = confidence_series(load_mentions(spark, root, start, end)).select(
        F.lit("confidence").alias("series"), "day",
        F.col("average_confidence").alias("value"), null_l.alias("report_count"))
    stats = article_day_stats(load_articles(spark, root, start, end), t)
    article_rows = F.array(
        F.struct(F.lit("theme_tone").alias("series"), F.col("average_tone").alias("value"),
                 F.col("theme_report_count").alias("report_count"),
                 (F.col("themed_rows") > 0).alias("present")),
        F.struct(F.lit("volume").alias("series"), null_d.alias("value"),
                 F.col("report_count").alias("report_count"), F.lit(True).alias("present")),
    )
    articles = stats.select("day", F.inline(article_rows)).where(F.col("present")).select(
        "series", "day", "value", "report_count")
    return bilateral.unionByName(confidence).unionByName(articles)


@dataclass(frozen=True)
class RefreshReport:
    """Loaded rows per feed and whether each series was written."""

    loaded_rows: dict[str, int]
    written: dict[str, bool]


def event_day_stats(events: DataFrame, a: str = "CHN", b: str = "USA") -> DataFrame:
    """Per event day, in one aggregation: all rows, and the pooled pair's score sums.

    ``pair_rows`` counts the rows between ``a`` and ``b``; the bilateral
    series is made of the days where it is positive.
    """
    pair = pair_condition(a, b, both_ways=True)
    score = F.when(pair, to_number("goldstein"))
    return events.groupBy(F.col("event_day").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pair).alias("pair_rows"),
        F.sum(score).alias("total"), F.count(score).alias("n"))


def mention_day_stats(mentions: DataFrame) -> DataFrame:
    """Per mention day: all rows and the confidence sums."""
    conf = to_number("confidence")
    return mentions.groupBy(day_key("mention_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(conf).alias("total"), F.count(conf).alias("n"))


def refresh_daily_series(spark: SparkSession, source: str | TableSource | ArchiveSource,
                         out_root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                         a: str = "CHN", b: str = "USA", t: str = "ENV") -> RefreshReport:
    """Build the four series for [start, end] and write each as headered CSV.

    ``source`` is a tables root or a feed source (landed tables or raw
    archives). Each series goes to ``out_root/<series>``, replacing earlier
    output. Each feed is scanned once, into a per-day aggregate (one small
    row per day key, cached) that holds both the feed's loaded row count and
    the sums its series need; the count is therefore exact even when tasks
    are retried. A feed with no in-range rows writes nothing, so the old
    output of its series stays.
    """
    if isinstance(source, str):
        source = TableSource(spark, source)
    out_root = out_root.rstrip("/")
    mean = F.try_divide(F.col("total").cast("double"), F.col("n"))
    feeds = [
        ("events", event_day_stats(source.read(EVENTS, start, end), a, b), {
            "bilateral": lambda st: st.where(F.col("pair_rows") > 0).select(
                "day", mean.alias("average_goldstein"))}),
        ("mentions", mention_day_stats(source.read(MENTIONS, start, end)), {
            "confidence": lambda st: st.select("day", mean.alias("average_confidence"))}),
        ("gkg", article_day_stats(source.read(ARTICLES, start, end), t)
         .withColumnRenamed("report_count", "rows"), {
            "theme_tone": lambda st: st.where(F.col("themed_rows") > 0).select(
                "day", "average_tone", F.col("theme_report_count").alias("report_count")),
            "volume": lambda st: st.select("day", F.col("rows").alias("report_count"))}),
    ]
    loaded: dict[str, int] = {}
    written: dict[str, bool] = {}
    for feed, stats, outputs in feeds:
        stats = stats.cache()
        loaded[feed] = int(stats.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
        for name, build in outputs.items():
            if loaded[feed] > 0:
                write_csv(build(stats), f"{out_root}/{name}")
            written[name] = loaded[feed] > 0
        stats.unpersist()
    return RefreshReport(loaded_rows=loaded, written=written)


def merge_series(stored: DataFrame, recomputed: DataFrame, value: str) -> DataFrame:
    """Stored daily series with recomputed days replaced and new days added.

    Days are matched as text, null day included. One aggregation: the row
    from the recomputation wins where both have the day.
    """
    tagged = stored.select("day", value, F.lit(0).alias("fresh")).unionByName(
        recomputed.select("day", value, F.lit(1).alias("fresh")))
    return tagged.groupBy("day").agg(F.max_by(value, "fresh").alias(value))


def series_upsert(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, s2: str = "2024-01-01", e2: str = "2024-06-30",
                  a: str = "CHN", b: str = "USA") -> DataFrame:
    """The bilateral series over [start, end] with the days recomputed over [s2, e2] replaced.

    Both series come from one scan: each kept row is tagged with the ranges
    its folder falls in, and one aggregation per day sums the stored and the
    recomputed scores side by side; a day takes the recomputed mean when the
    recomputation has the day.
    """
    rows = read_table(spark, root, EVENTS.table)
    stored = range_condition(rows, EVENTS, start, end)
    fresh = range_condition(rows, EVENTS, s2, e2)
    kept = rows.where(pair_condition(a, b, both_ways=True) & (stored | fresh)).select(
        F.col("event_day").alias("day"), stored.alias("stored"), fresh.alias("fresh"),
        to_number("goldstein").alias("score"))

    def part(flag: str) -> list:
        score = F.when(F.col(flag), F.col("score"))
        return [F.count_if(F.col(flag)).alias(f"{flag}_rows"), F.sum(score).alias(f"{flag}_total"),
                F.count(score).alias(f"{flag}_n")]

    days = kept.groupBy("day").agg(*part("stored"), *part("fresh"))

    def mean(flag: str):
        return F.try_divide(F.col(f"{flag}_total").cast("double"), F.col(f"{flag}_n"))

    return days.select("day", F.when(F.col("fresh_rows") > 0, mean("fresh"))
                       .otherwise(mean("stored")).alias("average_goldstein"))


def save_series_table(series: DataFrame, uri: str) -> None:
    """Replace the stored series at ``uri``, one partition (one file) per day."""
    series.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(uri)


def upsert_series_table(recomputed: DataFrame, uri: str) -> None:
    """Merge recomputed days into the stored series at ``uri`` in place.

    Only the partitions of recomputed days are rewritten; other days stay
    as they are, and repeating the merge gives the same table.
    """
    upsert_partitions(recomputed, uri, "day")


def read_series_table(spark: SparkSession, uri: str,
                      schema: StructType = SERIES_SCHEMA) -> DataFrame:
    """A stored series, with ``day`` read as text (never inferred as a number)."""
    return spark.read.schema(schema).parquet(uri).select(*schema.fieldNames())


def series_day_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day key of the default bilateral series."""
    return day_bounds(bilateral_index(spark, root))


def series_day_lookup(spark: SparkSession, root: str, d: str = "20240101") -> DataFrame:
    """The row of the default bilateral series for day ``d``."""
    return on_day(bilateral_index(spark, root), d)


def series_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct non-null days of the default bilateral series."""
    return distinct_days(bilateral_index(spark, root))


def goldstein_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean of the bilateral score over valid series days."""
    series = dated(bilateral_index(spark, root))
    window = gather_trailing(
        series, ["day", "average_goldstein"], F.col("average_goldstein"), 0, 6,
        F.sum("payload").alias("window_sum"), F.count("payload").alias("window_days"))
    days = F.col("window_days")
    return window.select(
        "own.day", "own.average_goldstein",
        F.when(days > 0, F.col("window_sum") / days).alias("rolling_7day"),
        days.cast("int").alias("days_in_window"))


def volume_anomaly_days(spark: SparkSession, root: str, z_min: float = 3.0,
                        baseline_days: int = 28) -> DataFrame:
    """Days whose report volume departs by ``z_min`` or more standard deviations
    from the preceding ``baseline_days`` days (absent days count as zero).

    Sums and sums of squares of the baseline are exact integers; the
    standard deviation is the sample one over all ``baseline_days`` days.
    """
    series = dated(volume_index(spark, root))
    n = baseline_days
    count = F.col("payload").cast("decimal(38,0)")
    window = gather_trailing(
        series, ["day", "report_count"], F.col("report_count"), 1, n,
        F.sum(count).alias("s"), F.sum(count * count).alias("q"))
    s = F.coalesce(F.col("s"), F.lit(0).cast("decimal(38,0)"))
    q = F.coalesce(F.col("q"), F.lit(0).cast("decimal(38,0)"))
    mean = s.cast("double") / F.lit(n)
    sd = F.sqrt((F.lit(n) * q - s * s).cast("double") / F.lit(n * (n - 1)))
    scored = window.select(
        "own.day", "own.report_count", mean.alias("baseline_mean"), sd.alias("baseline_sd"),
        F.when(sd > 0, (F.col("own.report_count") - mean) / sd).alias("z"))
    return scored.where(F.col("z").isNotNull() & (F.abs("z") >= F.lit(z_min)))


def series_lead_lag(spark: SparkSession, root: str, max_lag: int = 14) -> DataFrame:
    """Correlation of every two of the four series, the follower 0 to ``max_lag`` days behind.

    Each day of a leader is sent to the days up to ``max_lag`` ahead and joined with the
    followers there. Days that a series lacks are not filled.
    """
    measures = {"bilateral": "average_goldstein", "confidence": "average_confidence",
                "theme_tone": "average_tone", "volume": "report_count"}
    values = F.array(*[F.struct(F.lit(name).alias("series"), F.col(column).cast("double").alias("value"))
                       for name, column in measures.items()])
    series = cut_lineage(dated(daily_panel(spark, root)).select("date", F.inline(values))
                         .where("value IS NOT NULL"))
    lags = F.sequence(F.lit(0), F.lit(max_lag))
    sent = series.select(F.col("series").alias("leader"), F.col("value").alias("x"), "date",
                         F.explode(lags).alias("lag")).withColumn("date", F.date_add("date", F.col("lag")))
    followers = series.select(F.col("series").alias("follower"), F.col("value").alias("y"), "date")
    varies = (F.max("x") - F.min("x") > 1e-9) & (F.max("y") - F.min("y") > 1e-9)
    found = sent.join(followers, "date").where("leader != follower").groupBy("leader", "follower", "lag").agg(
        F.count(F.lit(1)).alias("days"), varies.alias("varies"), F.covar_pop("x", "y").alias("covariance"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("deviations"))
    pairs = [F.struct(F.lit(x).alias("leader"), F.lit(y).alias("follower"))
             for x in measures for y in measures if x != y]
    every = spark.range(1).select(F.inline(F.array(*pairs))).select("*", F.explode(lags).alias("lag"))
    return every.join(found, ["leader", "follower", "lag"], "left").select(
        "leader", "follower", "lag", F.coalesce("days", F.lit(0)).alias("days"),
        F.when(F.col("varies"), F.try_divide("covariance", "deviations")).alias("correlation"))


def _series_ctes() -> str:
    from newsindex.plans.articles import THEME_INDEX_SQL, VOLUME_INDEX_SQL
    from newsindex.plans.events import BILATERAL_INDEX_SQL
    from newsindex.plans.mentions import CONFIDENCE_INDEX_SQL
    return (f"bilateral AS ({BILATERAL_INDEX_SQL}), confidence AS ({CONFIDENCE_INDEX_SQL}), "
            f"theme AS ({THEME_INDEX_SQL}), volume AS ({VOLUME_INDEX_SQL})")


DAILY_PANEL_SQL = f"""
WITH {_series_ctes()},
days AS (
  SELECT day FROM bilateral UNION SELECT day FROM confidence
  UNION SELECT day FROM theme UNION SELECT day FROM volume
)
SELECT d.day, b.average_goldstein, c.average_confidence, t.average_tone,
       t.report_count AS theme_report_count, v.report_count,
       CASE WHEN v.report_count > 0 THEN t.report_count / v.report_count END AS theme_share
FROM days d
LEFT JOIN bilateral b ON b.day = d.day
LEFT JOIN confidence c ON c.day = d.day
LEFT JOIN theme t ON t.day = d.day
LEFT JOIN volume v ON v.day = d.day
WHERE d.day IS NOT NULL
"""

DAILY_SERIES_REFRESH_SQL = f"""
WITH {_series_ctes()}
SELECT 'bilateral' AS series, day, average_goldstein AS value, CAST(NULL AS BIGINT) AS report_count
FROM bilateral
UNION ALL SELECT 'confidence', day, average_confidence, NULL FROM confidence
UNION ALL SELECT 'theme_tone', day, average_tone, report_count FROM theme
UNION ALL SELECT 'volume', day, NULL, report_count FROM volume
"""


def _bilateral_sql(start: str, end: str) -> str:
    from newsindex.plans.events import BILATERAL_INDEX_SQL
    lo, hi = DEFAULT_START.replace("-", "/"), DEFAULT_END.replace("-", "/")
    return BILATERAL_INDEX_SQL.replace(f"'{lo}' AND '{hi}'",
                                       f"'{start.replace('-', '/')}' AND '{end.replace('-', '/')}'")


SERIES_LEAD_LAG_SQL = f"""
WITH panel AS ({DAILY_PANEL_SQL}),
dated AS (
  SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM panel
  WHERE regexp_full_match(day, '[0-9]{{8}}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
), s AS (
  SELECT 'bilateral' AS series, d, average_goldstein AS v FROM dated
  UNION ALL SELECT 'confidence', d, average_confidence FROM dated
  UNION ALL SELECT 'theme_tone', d, average_tone FROM dated
  UNION ALL SELECT 'volume', d, report_count FROM dated
), present AS (SELECT * FROM s WHERE v IS NOT NULL),
names AS (SELECT DISTINCT series FROM s),
every AS (
  SELECT a.series AS leader, b.series AS follower, CAST(k.k AS INTEGER) AS lag
  FROM names a JOIN names b ON a.series <> b.series CROSS JOIN range(0, 15) k(k)
)
SELECT e.leader, e.follower, e.lag, count(y.v) AS days,
       CASE WHEN max(x.v) FILTER (y.v IS NOT NULL) - min(x.v) FILTER (y.v IS NOT NULL) > 1e-9
             AND max(y.v) - min(y.v) > 1e-9 THEN corr(x.v, y.v) END AS correlation
FROM every e LEFT JOIN present x ON x.series = e.leader
LEFT JOIN present y ON y.series = e.follower AND y.d = x.d + e.lag
GROUP BY ALL
"""


SERIES_UPSERT_SQL = f"""
WITH stored AS ({_bilateral_sql(DEFAULT_START, DEFAULT_END)}),
fresh AS ({_bilateral_sql("2024-01-01", "2024-06-30")})
SELECT day, average_goldstein FROM fresh
UNION ALL
SELECT day, average_goldstein FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.day IS NOT DISTINCT FROM s.day)
"""

SERIES_DAY_BOUNDS_SQL = f"""
WITH s AS ({_bilateral_sql(DEFAULT_START, DEFAULT_END)})
SELECT min(day) AS min_day, max(day) AS max_day FROM s
"""

SERIES_DAY_LOOKUP_SQL = f"""
WITH s AS ({_bilateral_sql(DEFAULT_START, DEFAULT_END)})
SELECT day, average_goldstein FROM s WHERE day = '20240101'
"""

SERIES_DISTINCT_DAYS_SQL = f"""
WITH s AS ({_bilateral_sql(DEFAULT_START, DEFAULT_END)})
SELECT count(DISTINCT day) AS distinct_days FROM s
"""

GOLDSTEIN_ROLLING_MEAN_SQL = f"""
WITH s AS ({_bilateral_sql(DEFAULT_START, DEFAULT_END)}),
v AS (
  SELECT day, average_goldstein, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM s
  WHERE regexp_full_match(day, '[0-9]{{8}}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)
SELECT a.day, a.average_goldstein,
       sum(b.average_goldstein) / nullif(count(b.average_goldstein), 0) AS rolling_7day,
       CAST(count(b.average_goldstein) AS INTEGER) AS days_in_window
FROM v a LEFT JOIN v b ON b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d
GROUP BY a.day, a.average_goldstein
"""


def _volume_sql() -> str:
    from newsindex.plans.articles import VOLUME_INDEX_SQL
    return VOLUME_INDEX_SQL


VOLUME_ANOMALY_DAYS_SQL = f"""
WITH s AS ({_volume_sql()}),
v AS (
  SELECT day, report_count, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d FROM s
  WHERE regexp_full_match(day, '[0-9]{{8}}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
base AS (
  SELECT a.day, a.report_count, k.k, coalesce(b.report_count, 0) AS c
  FROM v a CROSS JOIN range(1, 29) k(k)
  LEFT JOIN v b ON b.d = a.d - CAST(k.k AS INTEGER)
),
stats AS (
  SELECT day, report_count, avg(c) AS baseline_mean, stddev_samp(c) AS baseline_sd
  FROM base GROUP BY day, report_count
)
SELECT day, report_count, baseline_mean, baseline_sd,
       (report_count - baseline_mean) / baseline_sd AS z
FROM stats WHERE baseline_sd > 0 AND abs((report_count - baseline_mean) / baseline_sd) >= 3
"""
