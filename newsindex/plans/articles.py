"""Jobs over the article record feed.

Theme, name and location lists are packed text. They are unpacked with
Spark's higher-order functions (``split``, ``filter``, ``transform``,
``array_distinct``) so the work stays in the JVM, and exploded only after the
per-record reduction, so each record contributes one row per distinct item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    day_key,
    day_to_date,
    document_key,
    exact_mean,
    month_key,
    primary_tone,
    prune_themes,
    to_double,
    to_number,
    tokens,
    tone_component,
    valid_day,
)
from newsindex.operators.ranking import top_k
from newsindex.operators.selections import project_articles, with_theme
from newsindex.operators.series import report_count_series, tone_series
from newsindex.plans.sqltext import in_range_sql, number_sql, valid_day_sql
from newsindex.sources.layouts import ARTICLES, DEFAULT_END, DEFAULT_START
from newsindex.sources.tables import folder_date, read_feed

ARTICLES_IN_RANGE = in_range_sql(ARTICLES.suffix)

# The seven comma-separated components of an article's tone, in order.
TONE_COMPONENTS = ("tone", "positive", "negative", "polarity", "activity",
                   "self_reference", "word_count")


def load_articles(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """In-range article records."""
    return read_feed(spark, root, ARTICLES, start, end)


def theme_index(spark: SparkSession, root: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END, t: str = "ENV") -> DataFrame:
    """Daily mean primary tone and report count of records whose themes contain ``t``."""
    return tone_series(with_theme(load_articles(spark, root, start, end), t))


THEME_INDEX_SQL = f"""
WITH kept AS (
  SELECT substr(record_id, 1, 8) AS day,
         nullif(trim(split_part(tone, ',', 1)), '') AS component
  FROM article_records WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV')
)
SELECT day,
       CAST(sum({number_sql('component')}) AS DOUBLE)
         / nullif(count({number_sql('component')}), 0) AS average_tone,
       count(component) AS report_count
FROM kept GROUP BY day
"""


def volume_index(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Daily count of all in-range article records."""
    return report_count_series(load_articles(spark, root, start, end))


VOLUME_INDEX_SQL = f"""
SELECT substr(record_id, 1, 8) AS day, count(*) AS report_count
FROM article_records WHERE {ARTICLES_IN_RANGE} GROUP BY ALL
"""


def theme_extract(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, t: str = "ENV") -> DataFrame:
    """Records on theme ``t`` with their theme list pruned to matching tokens and primary tone."""
    kept = project_articles(with_theme(load_articles(spark, root, start, end), t))
    return kept.select(
        "record_id", "tone", prune_themes("themes", t).alias("themes"),
        primary_tone("tone").alias("primary_tone"))


THEME_EXTRACT_SQL = f"""
SELECT record_id, tone,
       array_to_string(list_filter(string_split(nullif(themes, ''), ';'),
                                   lambda x: contains(x, 'ENV')), ';') AS themes,
       nullif(trim(split_part(tone, ',', 1)), '') AS primary_tone
FROM article_records WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV')
"""


def articles_landing(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """In-range article records exactly as delivered, plus the ``file_date`` of their folder."""
    rows = load_articles(spark, root, start, end).select(*ARTICLES.table_columns)
    return rows.withColumn("file_date", folder_date("source_file"))


ARTICLES_LANDING_SQL = f"""
SELECT *, try_strptime(regexp_extract(source_file, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1),
                   '%Y/%m/%d')::DATE AS file_date
FROM article_records WHERE {ARTICLES_IN_RANGE}
"""


def approx_tone_quantiles_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END, accuracy: int = 1000) -> DataFrame:
    """Per record day: number of numeric tones and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per day whose size depends
    on ``accuracy``, not on the day's count; its rank error is at most
    1/``accuracy`` of the count (0.1% by default, well inside a 1% bound).
    """
    articles = load_articles(spark, root, start, end)
    toned = articles.select(
        day_key("record_id").alias("day"),
        to_double(F.split_part(F.col("tone"), F.lit(","), F.lit(1))).alias("tone_value"),
    ).where(F.col("tone_value").isNotNull())
    agg = toned.groupBy("day").agg(
        F.count(F.lit(1)).alias("tones"),
        F.percentile_approx("tone_value", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("day", "tones", F.col("q")[0].alias("median_tone"),
                      F.col("q")[1].alias("p90_tone"))


def sampled_article_tone(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, t: str = "ENV", fraction: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Daily theme tone estimated from a reproducible sample of article records.

    A record is in the sample when a seeded hash of its record id falls below
    ``fraction``. The decision needs no shuffle and no state, is the same on
    every run and for every copy of a record, and samples every day at the
    same rate. ``estimated_report_count`` scales the sampled count back up.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.col("record_id"), F.lit(seed)), F.lit(scale))
    sampled = load_articles(spark, root, start, end).where(bucket < F.lit(int(fraction * scale)))
    series = tone_series(with_theme(sampled, t))
    return series.select(
        "day", F.col("report_count").alias("sampled_reports"), "average_tone",
        (F.col("report_count") / F.lit(fraction)).alias("estimated_report_count"))


def article_document_dedup(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """One row per normalised document URL: smallest record id and number of records."""
    articles = load_articles(spark, root, start, end)
    return articles.groupBy(document_key("document_id").alias("document_key")).agg(
        F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("records"))


ARTICLE_DOCUMENT_DEDUP_SQL = f"""
WITH k AS (
  SELECT record_id, regexp_replace(document_id, '[?#].*$', '') AS base
  FROM article_records WHERE {ARTICLES_IN_RANGE}
), h AS (
  SELECT record_id, base, regexp_extract(base, '^([^:/?#]+://[^/]*)', 1) AS scheme_host FROM k
)
SELECT regexp_replace(lower(scheme_host) || substr(base, length(scheme_host) + 1), '/$', '')
         AS document_key,
       min(record_id) AS record_id, count(*) AS records
FROM h GROUP BY 1
"""


def theme_tokens(themes: str | Column = "themes") -> Column:
    """Non-empty ``;`` tokens of a theme list, exact text, repeats kept."""
    return tokens(themes, ";")


def theme_counts_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Per record day and theme: records holding it and total occurrences."""
    articles = load_articles(spark, root, start, end)
    per_record = articles.select(day_key("record_id").alias("day"),
                                 theme_tokens().alias("tokens"))
    exploded = per_record.select(
        "day", F.explode(F.array_distinct("tokens")).alias("theme"), "tokens")
    occurrences = F.size(F.filter(F.col("tokens"), lambda x: x == F.col("theme")))
    return exploded.groupBy("day", "theme").agg(
        F.count(F.lit(1)).alias("records"), F.sum(occurrences).alias("occurrences"))


THEME_COUNTS_DAILY_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT substr(record_id, 1, 8) AS day, unnest(string_split(themes, ';')) AS theme, r
  FROM numbered WHERE themes IS NOT NULL
)
SELECT day, theme, count(DISTINCT r) AS records, count(*) AS occurrences
FROM t WHERE theme <> '' GROUP BY ALL
"""


def theme_cooccurrence(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """How many records hold both themes of each pair, pairs in byte order.

    A record with ``n`` distinct themes yields its ``n(n-1)/2`` pairs, which
    is the result itself; the pairs are produced from the sorted theme set of
    each record and summed with map-side combining.
    """
    articles = load_articles(spark, root, start, end)
    themes = articles.select(F.array_sort(F.array_distinct(theme_tokens())).alias("s"))
    firsts = themes.select("s", F.posexplode("s").alias("i", "theme_a"))
    pairs = firsts.select(
        "theme_a",
        F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("theme_b"))
    return pairs.groupBy("theme_a", "theme_b").agg(F.count(F.lit(1)).alias("records"))


THEME_COOCCURRENCE_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT DISTINCT r, unnest(string_split(themes, ';')) AS theme
  FROM numbered WHERE themes IS NOT NULL
), k AS (SELECT * FROM t WHERE theme <> '')
SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS records
FROM k a JOIN k b ON a.r = b.r AND a.theme < b.theme
GROUP BY ALL
"""


def top_themes_monthly(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    """The ``k`` themes held by the most records in each month, ties kept."""
    articles = load_articles(spark, root, start, end)
    exploded = articles.select(month_key("record_id").alias("month"),
                               F.explode(F.array_distinct(theme_tokens())).alias("theme"))
    monthly = exploded.groupBy("month", "theme").agg(F.count(F.lit(1)).alias("records"))
    return top_k(monthly, "records", k, groups=["month"])


TOP_THEMES_MONTHLY_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT DISTINCT r, substr(record_id, 1, 6) AS month,
         unnest(string_split(themes, ';')) AS theme
  FROM numbered WHERE themes IS NOT NULL
), m AS (
  SELECT month, theme, count(*) AS records FROM t WHERE theme <> '' GROUP BY ALL
)
SELECT * FROM (
  SELECT month, theme, records,
         CAST(rank() OVER (PARTITION BY month ORDER BY records DESC) AS INTEGER) AS rank
  FROM m
) WHERE rank <= 10
"""


def rising_themes(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Week-over-week change in records per theme (weeks start on Monday).

    Each record's theme counts for its own week and, as the previous week,
    for the week after; one aggregation per theme and week gives both
    counts, with no self-join and no second scan.
    """
    articles = load_articles(spark, root, start, end)
    day = day_key("record_id")
    dated = articles.where(valid_day(day)).select(
        F.date_trunc("week", day_to_date(day)).cast("date").alias("week"),
        F.explode(F.array_distinct(theme_tokens())).alias("theme"))
    both = dated.select("theme", F.inline(F.array(
        F.struct(F.col("week").alias("week"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).alias("now"),
                 F.lit(1).alias("before")))))
    weekly = both.groupBy("theme", "week").agg(
        F.sum("now").cast("bigint").alias("records"),
        F.sum("before").cast("bigint").alias("previous_records"))
    return weekly.where(F.col("records") > 0).select(
        "theme", "week", "records", "previous_records",
        F.when(F.col("previous_records") > 0,
               F.col("records") / F.col("previous_records")).alias("growth"))


RISING_THEMES_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT DISTINCT r,
         CAST(date_trunc('week', try_strptime(substr(record_id, 1, 8), '%Y%m%d')) AS DATE) AS week,
         unnest(string_split(themes, ';')) AS theme
  FROM numbered
  WHERE themes IS NOT NULL
    AND regexp_full_match(substr(record_id, 1, 8), '[0-9]{{8}}')
    AND try_strptime(substr(record_id, 1, 8), '%Y%m%d') IS NOT NULL
), w AS (
  SELECT theme, week, count(*) AS records FROM t WHERE theme <> '' GROUP BY ALL
)
SELECT a.theme, a.week, a.records, coalesce(b.records, 0) AS previous_records,
       CASE WHEN coalesce(b.records, 0) > 0 THEN a.records / b.records END AS growth
FROM w a LEFT JOIN w b ON a.theme = b.theme AND b.week = a.week - INTERVAL 7 DAY
"""


def location_countries() -> Column:
    """The different countries named in a record's locations."""
    blocks = tokens("locations", ";")
    countries = F.transform(blocks, lambda block: F.split_part(block, F.lit("#"), F.lit(3)))
    return F.array_distinct(F.filter(countries, lambda c: c != ""))


def location_country_volume(spark: SparkSession, root: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Per record day and country named in the record's locations: records naming it."""
    exploded = load_articles(spark, root, start, end).select(
        day_key("record_id").alias("day"), F.explode(location_countries()).alias("country"))
    return exploded.groupBy("day", "country").agg(F.count(F.lit(1)).alias("records"))


LOCATION_COUNTRY_VOLUME_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT DISTINCT r, substr(record_id, 1, 8) AS day,
         split_part(unnest(string_split(locations, ';')), '#', 3) AS country
  FROM numbered WHERE locations IS NOT NULL
)
SELECT day, country, count(*) AS records FROM t WHERE country <> '' GROUP BY ALL
"""


def _top_names(articles: DataFrame, column: str, k: int) -> DataFrame:
    names = F.array_distinct(tokens(column, ";", trim=True))
    exploded = articles.select(F.explode(names).alias("name"))
    counts = exploded.groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    return top_k(counts, "records", k)


def top_persons(spark: SparkSession, root: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END, k: int = 100) -> DataFrame:
    """The ``k`` persons named in the most records, ties kept."""
    return _top_names(load_articles(spark, root, start, end), "persons", k)


def top_organizations(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, k: int = 100) -> DataFrame:
    """The ``k`` organizations named in the most records, ties kept."""
    return _top_names(load_articles(spark, root, start, end), "organizations", k)


def _top_names_sql(column: str) -> str:
    return f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records WHERE {ARTICLES_IN_RANGE}
), t AS (
  SELECT DISTINCT r, trim(unnest(string_split({column}, ';'))) AS name
  FROM numbered WHERE {column} IS NOT NULL
), c AS (SELECT name, count(*) AS records FROM t WHERE name <> '' GROUP BY name)
SELECT * FROM (
  SELECT name, records, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank FROM c
) WHERE rank <= 100
"""


TOP_PERSONS_SQL = _top_names_sql("persons")
TOP_ORGANIZATIONS_SQL = _top_names_sql("organizations")


def gcam_dimension_means(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Per record day and content-analysis dimension: numeric entries and their mean."""
    articles = load_articles(spark, root, start, end)
    entries = articles.select(day_key("record_id").alias("day"),
                              F.explode(F.split("gcam", ",")).alias("entry"))
    parts = F.split(F.col("entry"), ":", 2)
    values = entries.select(
        "day", parts[0].alias("dimension"),
        to_number(F.try_element_at(parts, F.lit(2))).alias("value"),
    ).where(F.col("value").isNotNull())
    return values.groupBy("day", "dimension").agg(
        F.count(F.lit(1)).alias("entries"), exact_mean(F.col("value")).alias("average_value"))


GCAM_DIMENSION_MEANS_SQL = f"""
WITH e AS (
  SELECT substr(record_id, 1, 8) AS day, unnest(string_split(gcam, ',')) AS entry
  FROM article_records WHERE {ARTICLES_IN_RANGE}
), v AS (
  SELECT day, split_part(entry, ':', 1) AS dimension,
         CASE WHEN contains(entry, ':')
              THEN {number_sql("substr(entry, strpos(entry, ':') + 1)")} END AS value
  FROM e
)
SELECT day, dimension, count(*) AS entries,
       CAST(sum(value) AS DOUBLE) / count(*) AS average_value
FROM v WHERE value IS NOT NULL GROUP BY ALL
"""


def tone_components_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Per record day: all records and the mean of each of the seven tone components."""
    articles = load_articles(spark, root, start, end)
    means = [exact_mean(tone_component("tone", i + 1)).alias(f"mean_{name}")
             for i, name in enumerate(TONE_COMPONENTS)]
    return articles.groupBy(day_key("record_id").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), *means)


def _component_mean_sql(i: int, name: str) -> str:
    n = number_sql(f"split_part(tone, ',', {i})")
    return f"CAST(sum({n}) AS DOUBLE) / nullif(count({n}), 0) AS mean_{name}"


TONE_COMPONENTS_DAILY_SQL = f"""
SELECT substr(record_id, 1, 8) AS day, count(*) AS records,
       {', '.join(_component_mean_sql(i + 1, n) for i, n in enumerate(TONE_COMPONENTS))}
FROM article_records WHERE {ARTICLES_IN_RANGE} GROUP BY ALL
"""


def dedup_articles(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """One row per distinct in-range record id, all columns (copies share an id)."""
    articles = load_articles(spark, root, start, end).select(*ARTICLES.table_columns)
    return articles.dropDuplicates(["record_id"])


DEDUP_ARTICLES_SQL = f"""
SELECT DISTINCT ON (record_id) * FROM article_records WHERE {ARTICLES_IN_RANGE}
"""


def theme_breakdown_daily(spark: SparkSession, root: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, t: str = "ENV") -> DataFrame:
    """The theme index split by matching theme token (for ``ENV``: ``ENV_OIL``, ``ENV_SOLAR``...).

    Per record day and distinct token containing ``t``: records holding it,
    their count of present primary tones (as in the theme index) and the
    mean of the numeric ones.
    """
    kept = with_theme(load_articles(spark, root, start, end), t)
    component = primary_tone("tone")
    tokens_on_theme = F.array_distinct(F.filter(theme_tokens(), lambda x: x.contains(t)))
    exploded = kept.select(day_key("record_id").alias("day"),
                           F.explode(tokens_on_theme).alias("theme"),
                           component.alias("component"))
    return exploded.groupBy("day", "theme").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("component").alias("report_count"),
        exact_mean(to_number(F.col("component"))).alias("average_tone"))


THEME_BREAKDOWN_DAILY_SQL = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS r, * FROM article_records
  WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV')
), t AS (
  SELECT DISTINCT r, substr(record_id, 1, 8) AS day, unnest(string_split(themes, ';')) AS theme,
         nullif(trim(split_part(tone, ',', 1)), '') AS component
  FROM numbered
)
SELECT day, theme, count(*) AS records, count(component) AS report_count,
       CAST(sum({number_sql('component')}) AS DOUBLE)
         / nullif(count({number_sql('component')}), 0) AS average_tone
FROM t WHERE contains(theme, 'ENV') GROUP BY ALL
"""


def theme_tone_drivers(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                       t: str = "ENV") -> DataFrame:
    """Each month's move in the tone of theme ``t``, split by outlet into changed tone and a changed mix.

    An outlet moves the mean by its own tone at its average share, and by its share at
    the distance of its average tone from the mean. A month's effects add up to its move. Months
    are left out if the one before has no rows.
    """
    kept = with_theme(load_articles(spark, root, start, end), t).where(valid_day(day_key("record_id"))).select(
        month_key("record_id").alias("month"), "source_name", to_number(primary_tone("tone")).alias("number")).where("number IS NOT NULL")
    outlets = kept.groupBy("month", "source_name").agg(F.count(F.lit(1)).alias("n"), F.sum("number").cast("double").alias("total"))
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")
    # Every row counts in its own month and as the past of the next one, so no month is joined with another.
    now, past = F.struct("n", "total"), F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"))
    moves = outlets.select("source_name", F.explode(F.array(
        F.struct("month", now.alias("now"), past.alias("past")), F.struct(following.alias("month"), past.alias("now"), now.alias("past")))).alias("x"))

    def sums(*keys: str) -> DataFrame:
        return moves.groupBy("x.month", *keys).agg(*(F.sum(f"x.{when}.{what}").alias(f"{what}_{when}")
                                                     for when in ("now", "past") for what in ("n", "total")))
    # One row a month.
    months = sums().where("n_now > 0 AND n_past > 0").select(
        "month", F.col("n_now").alias("all_now"), F.col("n_past").alias("all_past"),
        ((F.col("total_now") / F.col("n_now") + F.col("total_past") / F.col("n_past")) / 2).alias("usual"))
    own_now, own_past = (F.try_divide(F.col(f"total_{when}"), F.col(f"n_{when}")) for when in ("now", "past"))
    tone_now, tone_past = F.coalesce(own_now, own_past), F.coalesce(own_past, own_now)
    share_now, share_past = F.col("n_now") / F.col("all_now"), F.col("n_past") / F.col("all_past")
    return sums("source_name").join(F.broadcast(months), "month").select(
        "month", "source_name", F.col("n_now").alias("records"), F.col("n_past").alias("previous_records"),
        ((share_past + share_now) / 2 * (tone_now - tone_past)).alias("tone_effect"),
        ((share_now - share_past) * ((tone_past + tone_now) / 2 - F.col("usual"))).alias("mix_effect"))


THEME_TONE_DRIVERS_SQL = f"""
WITH kept AS (
  SELECT substr(record_id, 1, 6) AS month, source_name, {number_sql("split_part(tone, ',', 1)")} AS x
  FROM article_records
  WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV') AND {valid_day_sql('substr(record_id, 1, 8)')}
), o AS (
  SELECT month, source_name, count(*) AS n, CAST(sum(x) AS DOUBLE) / count(*) AS tone FROM kept WHERE x IS NOT NULL GROUP BY ALL
), m AS (
  SELECT month, count(*) AS n, CAST(sum(x) AS DOUBLE) / count(*) AS tone FROM kept WHERE x IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT b.month, a.month AS before, b.n AS n1, a.n AS n0, b.tone AS t1, a.tone AS t0 FROM m a JOIN m b
    ON b.month = strftime(strptime(a.month || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m')
), named AS (
  SELECT DISTINCT p.*, o.source_name FROM pairs p JOIN o ON o.month IN (p.month, p.before)
), s AS (
  SELECT d.*, coalesce(y.n, 0) AS r1, coalesce(z.n, 0) AS r0, coalesce(y.tone, z.tone) AS x1, coalesce(z.tone, y.tone) AS x0
  FROM named d LEFT JOIN o y ON y.month = d.month AND y.source_name = d.source_name
               LEFT JOIN o z ON z.month = d.before AND z.source_name = d.source_name
)
SELECT month, source_name, r1 AS records, r0 AS previous_records, (r0 / n0 + r1 / n1) / 2 * (x1 - x0) AS tone_effect,
       (r1 / n1 - r0 / n0) * ((x0 + x1) / 2 - (t0 + t1) / 2) AS mix_effect
FROM s
"""
