"""Event rows per hour of batch time, kept current as event files arrive.

Per hour window the job keeps the row count and the number of distinct
event ids. Distinct counts do not compose across micro-batches, so each
micro-batch stores how often it saw every (hour, event id) pair, under its own
number and by day. Then it computes the hourly output of the days it touched
again, from the pairs of all micro-batches. A stop at any moment loses nothing: the
micro-batch is run again, replaces its own pairs and writes the same days. No row is
dropped for lateness: there is no watermark, nor any state besides the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from newsindex.functions.columns import stamp_to_timestamp
from newsindex.session import scratch_path
from newsindex.sources.layouts import EVENTS
from newsindex.sources.sinks import upsert_partitions
from newsindex.sources.tables import table_path
from newsindex.streaming.series_stream import feed_stream, table_stream

PAIRS_SCHEMA = "window_start timestamp, event_id long, rows long, batch long, day_no long"

HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("events", LongType()),
    StructField("distinct_events", LongType()),
    StructField("day_no", LongType()),
])


def hourly_pairs(rows: DataFrame) -> DataFrame:
    """Row count per (hour window of ``date_added``, event id), with the number of the window's day."""
    ts = stamp_to_timestamp("date_added")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * 3600)
    return rows.where(ts.isNotNull()).groupBy(hour.alias("window_start"), "event_id").agg(
        F.count(F.lit(1)).alias("rows")).withColumn(
        "day_no", F.floor(F.unix_seconds("window_start") / F.lit(86400)).cast("bigint"))


def absorb_rows(rows: DataFrame, batch_id: int, pairs_uri: str, out_uri: str) -> None:
    """Store the pairs of a micro-batch and write the days it touched again.

    The day numbers (at most one per calendar day) become a partition filter on the pairs.
    """
    spark, own = rows.sparkSession, f"{pairs_uri.rstrip('/')}/batch={batch_id}"
    hourly_pairs(rows).hint("rebalance", "day_no").write.mode("overwrite").partitionBy("day_no").parquet(own)
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(pairs_uri)
    days = [r[0] for r in pairs.where(F.col("batch") == batch_id).select("day_no").distinct().collect()]
    if days:
        hourly = pairs.where(F.col("day_no").isin(days)).groupBy("day_no", "window_start", "event_id").agg(
            F.sum("rows").alias("rows")).groupBy("day_no", "window_start").agg(
            F.sum("rows").alias("events"), F.count(F.lit(1)).alias("distinct_events"))
        upsert_partitions(hourly, out_uri, "day_no")


def start_hourly_stream(spark: SparkSession, archive_root: str, out_uri: str, pairs_uri: str,
                        checkpoint_uri: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping hourly event windows over every file arriving below ``archive_root``."""
    return keep_hourly(feed_stream(spark, archive_root, EVENTS, None, None, max_files_per_trigger),
                       out_uri, pairs_uri, checkpoint_uri, available_now)


def keep_hourly(rows: DataFrame, out_uri: str, pairs_uri: str, checkpoint_uri: str,
                available_now: bool = True) -> StreamingQuery:
    """Start keeping hourly event windows over a stream of event ``rows``."""
    def absorb(batch: DataFrame, batch_id: int) -> None:
        absorb_rows(batch, batch_id, pairs_uri, out_uri)

    writer = rows.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(absorb)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_output(spark: SparkSession, out_uri: str) -> DataFrame:
    """The kept hourly windows: ``window_start, events, distinct_events``."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_uri).select(
        "window_start", "events", "distinct_events")


def hourly_event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows after every file of the landed events has arrived, whatever its folder."""
    base = scratch_path(spark, "stream-hourly")
    keep_hourly(table_stream(spark, table_path(root, EVENTS.table)), f"{base}/hourly", f"{base}/pairs",
                f"{base}/checkpoint").awaitTermination()
    return read_hourly_output(spark, f"{base}/hourly")


HOURLY_EVENT_WINDOWS_SQL = """
WITH t AS (
  SELECT event_id, CASE WHEN regexp_full_match(date_added, '[0-9]{14}')
                        THEN try_strptime(date_added, '%Y%m%d%H%M%S') END AS ts
  FROM news_events
)
SELECT date_trunc('hour', ts) AT TIME ZONE 'UTC' AS window_start, count(*) AS events,
       count(DISTINCT event_id) AS distinct_events
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""
