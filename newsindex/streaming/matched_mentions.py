"""Each mention beside its event while both feeds still arrive, whichever comes first.

Spark joins the two streams and keeps both sides in its checkpointed state store, partitioned by
event, so a micro-batch costs as much as what it brings, not as much as all that came before.
Every mention is written when it arrives, and again with its event once both are there. A reader
leaves out the first form where the second exists. Nothing expires, so nothing is ever too late.
Rows are stored under the number of their micro-batch: one that is run again replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsindex.plans.events import EVENTS_IN_RANGE
from newsindex.plans.mentions import MENTIONS_IN_RANGE
from newsindex.session import scratch_path
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START, EVENTS, MENTIONS
from newsindex.sources.tables import select_in_range, table_path
from newsindex.streaming.series_stream import table_stream

_MENTION = ["event_id", "mention_time", "source_name", "mention_identifier", "confidence"]
_EVENT = ["event_day", "actor1_country", "actor2_country", "goldstein"]
_SCHEMA = ("event_id long, mention_time string, source_name string, mention_identifier string, confidence string, "
           "matched boolean, event_day string, actor1_country string, actor2_country string, goldstein string, batch long")


def keep_matched_mentions(events: DataFrame, mentions: DataFrame, out_uri: str, checkpoint_uri: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, available_now: bool = True) -> StreamingQuery:
    """Start matching a stream of ``mentions`` with a stream of ``events`` in the table ``out_uri``.

    A query started again with the same ``checkpoint_uri`` (shared storage) goes on where it stopped.
    """
    arrived = select_in_range(mentions, MENTIONS, start, end).select(*_MENTION)
    known = select_in_range(events, EVENTS, start, end).select("event_id", *_EVENT).dropDuplicates(["event_id"])
    matched = arrived.join(known, "event_id").withColumn("matched", F.lit(True))
    rows = arrived.withColumn("matched", F.lit(False)).unionByName(matched, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_uri.rstrip('/')}/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_matched_mentions(spark: SparkSession, out_uri: str) -> DataFrame:
    """One row for each mention so far, with its event if that has arrived."""
    rows = spark.read.schema(_SCHEMA).parquet(out_uri).drop("batch")
    matched = rows.where("matched")
    return matched.unionByName(rows.where("NOT matched").join(matched.select("event_id").distinct(), "event_id", "left_anti")).select(
        *_MENTION, "matched", *_EVENT)


def matched_mentions_stream(spark: SparkSession, root: str) -> DataFrame:
    """All mentions with their events after both landed feeds have been read."""
    base = scratch_path(spark, "matched-mentions")
    keep_matched_mentions(*(table_stream(spark, table_path(root, feed.table)) for feed in (EVENTS, MENTIONS)),
                          f"{base}/mentions", f"{base}/checkpoint").awaitTermination()
    return read_matched_mentions(spark, f"{base}/mentions")


MATCHED_MENTIONS_STREAM_SQL = f"""
WITH events AS (
  SELECT DISTINCT ON (event_id) event_id, event_day, actor1_country, actor2_country, goldstein
  FROM news_events WHERE {EVENTS_IN_RANGE}
)
SELECT m.event_id, mention_time, source_name, mention_identifier, confidence, e.event_id IS NOT NULL AS matched,
       event_day, actor1_country, actor2_country, goldstein
FROM event_mentions m LEFT JOIN events e ON m.event_id = e.event_id WHERE {MENTIONS_IN_RANGE}
"""
