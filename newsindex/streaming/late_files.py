"""Alerts for expected files that are overdue, kept current as the listing of deliveries grows.

Every feed owes a file each quarter of an hour. The stream keeps, in Spark's checkpointed
state store, when each of these files was first listed, and as a clock the latest time at
which any file was listed. So an alert is raised by whatever arrives next, from any feed, once
the deadline has passed, and it is taken back if a delivery turns up that was listed in time but
read late. The state has one small row for each file owed, whatever the number of
deliveries; running a micro-batch again after a stop writes the same alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsindex.functions.columns import stamp_to_timestamp
from newsindex.session import scratch_path
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START, FEED_FILES_TABLE, FEEDS
from newsindex.sources.tables import as_date, table_path
from newsindex.streaming.series_stream import table_stream

_QUARTER = 900
_SCHEMA = "feed string, batch_time timestamp, arrived_at timestamp"


def first_listings(files: DataFrame) -> DataFrame:
    """When the file of each feed and batch was first listed: ``feed, batch_time, first, latest``.

    One more row, without feed and batch, has the times of all rows; its ``latest`` is the clock.
    """
    own_suffix = F.lit(False)
    for feed, layout in FEEDS.items():
        own_suffix = own_suffix | ((F.col("feed") == feed) & F.col("file_path").endswith(layout.suffix))
    batch = F.struct("feed", stamp_to_timestamp("file_stamp").alias("batch_time"))
    nothing = F.struct(F.lit(None).cast("string").alias("feed"), F.lit(None).cast("timestamp").alias("batch_time"))
    counted = own_suffix & stamp_to_timestamp("file_stamp").isNotNull()
    return files.select("listed_at", F.explode(F.when(counted, F.array(batch, nothing)).otherwise(F.array(nothing))).alias("x")).groupBy(
        "x.feed", "x.batch_time").agg(F.min("listed_at").alias("first"), F.max("listed_at").alias("latest"))


def overdue_files(listings: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END,
                  allowance_hours: float = 24.0) -> DataFrame:
    """Files owed from ``start`` to ``end`` that had not been listed by their deadline: ``feed, batch_time, arrived_at``.

    ``arrived_at`` is null for those that never came.
    """
    first = as_date(start)
    quarters = max((as_date(end) - first).days + 1, 0) * 86400 // _QUARTER
    begin = int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp())
    owed = listings.sparkSession.range(quarters).select(
        F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"), F.timestamp_seconds(F.col("id") * _QUARTER + begin).alias("batch_time"))
    clock = listings.where("feed IS NULL AND batch_time IS NULL").select("latest").scalar()
    deadline = F.col("batch_time") + F.make_dt_interval(secs=F.lit(allowance_hours * 3600))
    arrived = listings.select("feed", "batch_time", F.col("first").alias("arrived_at"))
    return owed.where(deadline < clock).join(arrived, ["feed", "batch_time"], "left").where(
        F.col("arrived_at").isNull() | (F.col("arrived_at") > deadline)).select("feed", "batch_time", "arrived_at")


def keep_late_file_alerts(files: DataFrame, out_uri: str, checkpoint_uri: str, start: str | dt.date = DEFAULT_START,
                          end: str | dt.date = DEFAULT_END, allowance_hours: float = 24.0,
                          available_now: bool = True) -> StreamingQuery:
    """Start keeping the alerts in the table ``out_uri`` over a stream of the file listing."""
    def write(listings: DataFrame, batch_id: int) -> None:
        overdue_files(listings, start, end, allowance_hours).write.mode("overwrite").parquet(out_uri)

    writer = first_listings(files).writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint_uri).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, out_uri: str) -> DataFrame:
    """The kept alerts: ``feed, batch_time, arrived_at``."""
    return spark.read.schema(_SCHEMA).parquet(out_uri)


def late_file_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts after the whole listing has been read."""
    base = scratch_path(spark, "late-files")
    keep_late_file_alerts(table_stream(spark, table_path(root, FEED_FILES_TABLE)), f"{base}/alerts",
                          f"{base}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


LATE_FILE_ALERTS_SQL = f"""
WITH owed AS (
  SELECT feed, suffix, t AS batch_time
  FROM (VALUES {', '.join(f"('{feed}', '{layout.suffix}')" for feed, layout in FEEDS.items())}) f(feed, suffix),
       generate_series(TIMESTAMP '{DEFAULT_START} 00:00:00', TIMESTAMP '{DEFAULT_END} 23:45:00', INTERVAL 15 MINUTE) g(t)
), arrived AS (
  SELECT o.feed, o.batch_time, min(f.listed_at) AS arrived_at
  FROM owed o JOIN feed_files f
    ON f.feed = o.feed AND f.file_stamp = strftime(o.batch_time, '%Y%m%d%H%M%S') AND ends_with(f.file_path, o.suffix)
  GROUP BY ALL
)
SELECT feed, batch_time AT TIME ZONE 'UTC' AS batch_time, arrived_at
FROM owed LEFT JOIN arrived USING (feed, batch_time)
WHERE (batch_time + INTERVAL 24 HOUR) AT TIME ZONE 'UTC' < (SELECT max(listed_at) FROM feed_files)
  AND (arrived_at IS NULL OR arrived_at > (batch_time + INTERVAL 24 HOUR) AT TIME ZONE 'UTC')
"""
