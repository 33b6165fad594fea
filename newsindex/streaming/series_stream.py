"""Keep the daily series current as feed files arrive.

The archive is read as a Structured Streaming file source: every new file
below the archive root whose name ends in the feed's suffix is picked up
once, by path, so a re-delivered file (same path) is never counted twice,
and a late file in an old day folder is picked up like any other.

Per day, the stream keeps exact partial aggregates (decimal sums and counts)
in Spark's checkpointed state store. There is no watermark, so no row is
ever dropped for lateness; the state holds one small row per day key. Each
micro-batch hands ``foreachBatch`` the series (all days, or only the days it
changed) and the output table is rewritten from it. Replaying a micro-batch
after a failure writes the same values again, so the output is exactly the
batch series whatever the order or batching of arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from newsindex.functions.columns import day_key, primary_tone, to_number
from newsindex.operators.selections import pair_condition
from newsindex.session import scratch_path
from newsindex.sources.archive import bind_fields, date_globs, qualify, relative_source_file
from newsindex.sources.layouts import (
    ARTICLES,
    DEFAULT_END,
    DEFAULT_START,
    EVENTS,
    MENTIONS,
    FeedLayout,
)
from newsindex.sources.sinks import upsert_partitions
from newsindex.sources.tables import select_in_range, table_path


def feed_stream(spark: SparkSession, root: str, layout: FeedLayout,
                start: str | dt.date | None = DEFAULT_START,
                end: str | dt.date | None = DEFAULT_END,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of the feed files arriving below an archive root.

    With ``start`` and ``end``, only files with the feed's suffix in the day
    folders of [start, end] count, and each trigger lists just those folders
    (the same compact glob as the batch reader); with both ``None`` every
    arriving file counts, whatever its folder or name.
    """
    root = root.rstrip("/")
    # Files are remembered and accepted whatever their age: by default Spark forgets paths
    # after a week, counts them again when they are re-delivered, and skips late old files.
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    ranged = start is not None and end is not None
    globs = date_globs(start, end) if ranged else []
    if ranged and not globs:
        raise ValueError(f"empty date range: {start} to {end}")
    if ranged:
        reader = reader.option("pathGlobFilter", f"*{layout.suffix}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(f"{root}/{{{','.join(globs)}}}" if ranged else root)
    return bind_fields(lines, layout, relative_source_file(root, qualify(spark, root)))


def table_stream(spark: SparkSession, uri: str, schema: StructType | str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of a Parquet table, a folder or a single file, as its files arrive.

    Each file is read once, by path and whatever its age, so the table must grow by new files.
    Without ``schema`` the files that are there tell the columns.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(uri).schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, since Spark takes a plain path for a folder and fails on a single file.
    folder, name = uri.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")


@dataclass(frozen=True)
class StreamedSeries:
    """How one daily series is kept: its feed, per-day partials and final columns."""

    layout: FeedLayout
    partials: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    schema: StructType


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def bilateral_stream(a: str = "CHN", b: str = "USA") -> StreamedSeries:
    """Pooled bilateral Goldstein series between ``a`` and ``b``."""
    def partials(rows: DataFrame) -> DataFrame:
        score = to_number("goldstein")
        return rows.where(pair_condition(a, b, both_ways=True)).groupBy(
            F.col("event_day").alias("day")).agg(F.sum(score).alias("total"),
                                                 F.count(score).alias("n"))

    return StreamedSeries(
        EVENTS, partials,
        lambda p: p.select("day", _mean("total", "n").alias("average_goldstein")),
        StructType([StructField("day", StringType()),
                    StructField("average_goldstein", DoubleType())]))


def confidence_stream() -> StreamedSeries:
    """Mean mention confidence series."""
    def partials(rows: DataFrame) -> DataFrame:
        conf = to_number("confidence")
        return rows.groupBy(day_key("mention_time").alias("day")).agg(
            F.sum(conf).alias("total"), F.count(conf).alias("n"))

    return StreamedSeries(
        MENTIONS, partials,
        lambda p: p.select("day", _mean("total", "n").alias("average_confidence")),
        StructType([StructField("day", StringType()),
                    StructField("average_confidence", DoubleType())]))


def theme_stream(t: str = "ENV") -> StreamedSeries:
    """Theme tone series: mean primary tone and report count of records on ``t``."""
    def partials(rows: DataFrame) -> DataFrame:
        component = primary_tone("tone")
        value = to_number(component)
        return rows.where(F.col("themes").contains(t)).groupBy(
            day_key("record_id").alias("day")).agg(
            F.sum(value).alias("total"), F.count(value).alias("n"),
            F.count(component).alias("report_count"))

    return StreamedSeries(
        ARTICLES, partials,
        lambda p: p.select("day", _mean("total", "n").alias("average_tone"), "report_count"),
        StructType([StructField("day", StringType()), StructField("average_tone", DoubleType()),
                    StructField("report_count", LongType())]))


def volume_stream() -> StreamedSeries:
    """Report volume series: all article records per day."""
    def partials(rows: DataFrame) -> DataFrame:
        return rows.groupBy(day_key("record_id").alias("day")).agg(
            F.count(F.lit(1)).alias("report_count"))

    return StreamedSeries(
        ARTICLES, partials, lambda p: p.select("day", "report_count"),
        StructType([StructField("day", StringType()), StructField("report_count", LongType())]))


def start_series_stream(spark: SparkSession, series: StreamedSeries, archive_root: str,
                        out_uri: str, checkpoint_uri: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        changed_days_only: bool = False) -> StreamingQuery:
    """Start keeping ``series`` over the archive at ``archive_root`` in the table ``out_uri``.

    The files of [start, end] count; see ``keep_series`` for the rest.
    """
    return keep_series(feed_stream(spark, archive_root, series.layout, start, end, max_files_per_trigger),
                       series, out_uri, checkpoint_uri, available_now, changed_days_only)


def keep_series(rows: DataFrame, series: StreamedSeries, out_uri: str, checkpoint_uri: str,
                available_now: bool = True, changed_days_only: bool = False) -> StreamingQuery:
    """Start keeping ``series`` over a stream of feed ``rows`` in the table ``out_uri``.

    Progress and state live in ``checkpoint_uri`` (shared storage): a
    restarted query resumes after the last committed micro-batch. With
    ``available_now`` the query processes every file present and stops,
    which suits scheduled refreshes; otherwise it runs continuously.

    By default every trigger rewrites the whole series, one small file: the
    state holds one row per day key, so this costs the same whatever the
    data volume. With ``changed_days_only`` a trigger rewrites just the days
    it changed, in a table partitioned by day.
    """
    def write_all_days(result: DataFrame, batch_id: int) -> None:
        series.finish(result).repartition(1).write.mode("overwrite").parquet(out_uri)

    def write_changed_days(changed: DataFrame, batch_id: int) -> None:
        upsert_partitions(series.finish(changed), out_uri, "day")

    writer = (series.partials(rows).writeStream
              .outputMode("update" if changed_days_only else "complete")
              .option("checkpointLocation", checkpoint_uri)
              .foreachBatch(write_changed_days if changed_days_only else write_all_days))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_series_output(spark: SparkSession, series: StreamedSeries, out_uri: str) -> DataFrame:
    """The kept series, with ``day`` read as text."""
    return spark.read.schema(series.schema).parquet(out_uri).select(*series.schema.fieldNames())


def _kept_over_table(spark: SparkSession, root: str, series: StreamedSeries) -> DataFrame:
    base = scratch_path(spark, f"stream-{series.layout.feed}")
    rows = select_in_range(table_stream(spark, table_path(root, series.layout.table)), series.layout)
    keep_series(rows, series, f"{base}/series", f"{base}/checkpoint").awaitTermination()
    return read_series_output(spark, series, f"{base}/series")


def bilateral_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bilateral score series after every file of the landed events has arrived."""
    return _kept_over_table(spark, root, bilateral_stream())


def confidence_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The mention confidence series after every file of the landed mentions has arrived."""
    return _kept_over_table(spark, root, confidence_stream())


def theme_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The theme tone series after every file of the landed article records has arrived."""
    return _kept_over_table(spark, root, theme_stream())


def volume_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The report volume series after every file of the landed article records has arrived."""
    return _kept_over_table(spark, root, volume_stream())
