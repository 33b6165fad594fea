"""Row validation of the three feeds, with clean and quarantine routes.

Each job returns every in-range row (repeats included) with ``valid`` and
``reason``; ``newsindex.operators.validation.split_valid`` splits that into
the clean table and the quarantine table, and ``write_validated`` writes both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import to_number, valid_day
from newsindex.operators.validation import split_valid, validate
from newsindex.plans.sqltext import in_range_sql, number_sql, valid_day_sql
from newsindex.sources.layouts import ARTICLES, DEFAULT_END, DEFAULT_START, EVENTS, MENTIONS
from newsindex.sources.tables import read_feed

_COUNTRY = r"^[A-Z]{3}\z"
_WHOLE = r"^[+-]?[0-9]+\z"


def event_rules():
    """Ordered checks of an event row: day key, Goldstein range, country codes."""
    score = to_number("goldstein")
    c1, c2 = F.col("actor1_country"), F.col("actor2_country")
    return [
        ("day", valid_day("event_day")),
        ("goldstein", F.col("goldstein").isNull() | score.between(-10, 10)),
        ("country", (c1.isNull() | c1.rlike(_COUNTRY)) & (c2.isNull() | c2.rlike(_COUNTRY))),
    ]


def mention_rules():
    """Ordered checks of a mention row: mention time, confidence range."""
    t = F.col("mention_time")
    conf = F.trim(F.col("confidence"))
    return [
        ("time", t.rlike(r"^[0-9]{14}\z") & valid_day(F.substring(t, 1, 8))),
        ("confidence", F.col("confidence").isNull()
         | (conf.rlike(_WHOLE) & conf.try_cast("bigint").between(0, 100))),
    ]


def article_rules():
    """Ordered checks of an article record: record id shape, primary tone."""
    rid = F.col("record_id")
    first = to_number(F.split_part(F.col("tone"), F.lit(","), F.lit(1)))
    return [
        ("record_id", rid.rlike(r"^[0-9]{14}-") & valid_day(F.substring(rid, 1, 8))),
        ("tone", F.col("tone").isNull() | first.isNotNull()),
    ]


def events_validation(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Every in-range event row with its validity and first failed rule."""
    return validate(read_feed(spark, root, EVENTS, start, end), event_rules(),
                    ["event_id", "source_file"])


EVENTS_VALIDATION_SQL = f"""
WITH c AS (
  SELECT event_id, source_file,
    CASE WHEN NOT {valid_day_sql('event_day')} THEN 'day'
         WHEN NOT coalesce(goldstein IS NULL OR {number_sql('goldstein')} BETWEEN -10 AND 10, false)
           THEN 'goldstein'
         WHEN NOT coalesce((actor1_country IS NULL OR regexp_full_match(actor1_country, '[A-Z]{{3}}'))
                  AND (actor2_country IS NULL OR regexp_full_match(actor2_country, '[A-Z]{{3}}')), false)
           THEN 'country'
    END AS reason
  FROM news_events WHERE {in_range_sql(EVENTS.suffix)}
)
SELECT event_id, source_file, reason IS NULL AS valid, reason FROM c
"""


def mentions_validation(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Every in-range mention row with its validity and first failed rule."""
    return validate(read_feed(spark, root, MENTIONS, start, end), mention_rules(),
                    ["event_id", "mention_identifier", "source_file"])


MENTIONS_VALIDATION_SQL = f"""
WITH c AS (
  SELECT event_id, mention_identifier, source_file,
    CASE WHEN NOT coalesce(regexp_full_match(mention_time, '[0-9]{{14}}')
                  AND {valid_day_sql('substr(mention_time, 1, 8)')}, false) THEN 'time'
         WHEN NOT coalesce(confidence IS NULL OR (regexp_full_match(trim(confidence), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(confidence) AS BIGINT) BETWEEN 0 AND 100), false)
           THEN 'confidence'
    END AS reason
  FROM event_mentions WHERE {in_range_sql(MENTIONS.suffix)}
)
SELECT event_id, mention_identifier, source_file, reason IS NULL AS valid, reason FROM c
"""


def articles_validation(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Every in-range article record with its validity and first failed rule."""
    return validate(read_feed(spark, root, ARTICLES, start, end), article_rules(),
                    ["record_id", "source_file"])


ARTICLES_VALIDATION_SQL = f"""
WITH c AS (
  SELECT record_id, source_file,
    CASE WHEN NOT coalesce(regexp_matches(record_id, '^[0-9]{{14}}-')
                  AND {valid_day_sql('substr(record_id, 1, 8)')}, false) THEN 'record_id'
         WHEN NOT coalesce(tone IS NULL OR {number_sql("split_part(tone, ',', 1)")} IS NOT NULL, false)
           THEN 'tone'
    END AS reason
  FROM article_records WHERE {in_range_sql(ARTICLES.suffix)}
)
SELECT record_id, source_file, reason IS NULL AS valid, reason FROM c
"""


def write_validated(checked: DataFrame, clean_uri: str, quarantine_uri: str) -> None:
    """Write the valid rows to the clean table and the failing rows, with reason, to quarantine.

    ``checked`` is the output of ``validate`` over whole rows (no ``keep``),
    so both Parquet tables hold the rows as delivered; each replaces any
    earlier table at its location.
    """
    checked = checked.persist()  # so that the feed is read once for both tables
    clean, quarantine = split_valid(checked)
    clean.write.mode("overwrite").parquet(clean_uri)
    quarantine.write.mode("overwrite").parquet(quarantine_uri)
    checked.unpersist()
