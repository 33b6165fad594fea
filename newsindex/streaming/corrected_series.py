"""Keep the four daily series current over raw lines whose files are delivered again with corrections.

Each micro-batch adds up what every delivery of a file contributes to each day
and stores these small sums under the number of the batch, so a batch that is
run again replaces its own sums. The series follow from the sums of each file's
newest delivery, whatever the order of arrival. Only the months that the files
of a batch ever touched are computed and written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsindex.plans.intake import delivery_parts, lines_in_range, series_value
from newsindex.session import scratch_path
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START
from newsindex.sources.sinks import upsert_partitions
from newsindex.sources.tables import table_path
from newsindex.streaming.series_stream import table_stream

LINES_SCHEMA = "line_id long, delivery_id long, file_path string, line_number long, line string"
_PARTS_SCHEMA = ("file_path string, delivery_id long, series string, day string, total decimal(38,12), "
                 "n long, reports long, batch long")
_OUTPUT_SCHEMA = "series string, day string, value double, report_count long, month string"


def _month() -> Column:
    return F.coalesce(F.nullif(F.substring("day", 1, 6), F.lit("")), F.lit("none")).alias("month")


def _refresh_months(parts: DataFrame, batch_id: int, out_uri: str) -> None:
    """Write the months again that the files of a batch contribute to, or did before."""
    files = parts.where(F.col("batch") == batch_id).select("file_path")
    months = parts.where("series IS NOT NULL").join(files, "file_path", "left_semi").select(_month()).distinct()
    newest = parts.withColumn("newest", F.max("delivery_id").over(Window.partitionBy("file_path"))).where(
        "series IS NOT NULL AND delivery_id = newest")
    value, reports = series_value()
    days = newest.withColumn("month", _month()).join(months, "month", "left_semi").groupBy(
        "month", "series", "day").agg(value.alias("value"), reports.alias("report_count"))
    # A row without a series stands for each month, so that one which lost all its days is written too.
    upsert_partitions(days.unionByName(months, allowMissingColumns=True).select(
        "series", "day", "value", "report_count", "month"), out_uri, "month")


def start_corrected_series(lines: DataFrame, out_uri: str, checkpoint_uri: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, a: str = "CHN", b: str = "USA", t: str = "ENV",
                           available_now: bool = True) -> StreamingQuery:
    """Start keeping the series in the table ``out_uri`` over a stream of raw ``lines``.

    ``checkpoint_uri`` (shared storage) holds the progress and the sums of the deliveries;
    a query started again with it goes on where it stopped. There is no watermark: no line
    is late, and a ``line_id`` that is read twice counts once.
    """
    spark, checkpoint_uri = lines.sparkSession, checkpoint_uri.rstrip("/")
    store = f"{checkpoint_uri}/deliveries"

    def absorb(batch: DataFrame, batch_id: int) -> None:
        delivery_parts(batch, a, b, t).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        _refresh_months(spark.read.schema(_PARTS_SCHEMA).parquet(store), batch_id, out_uri)

    writer = (lines_in_range(lines, start, end).dropDuplicates(["line_id"]).writeStream
              .option("checkpointLocation", f"{checkpoint_uri}/progress").foreachBatch(absorb))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raw_line_stream(spark: SparkSession, uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines as their Parquet files arrive at ``uri``, a folder or a single file, of any age."""
    return table_stream(spark, uri, LINES_SCHEMA, max_files_per_trigger)


def read_corrected_series(spark: SparkSession, out_uri: str) -> DataFrame:
    """The kept series: ``series, day, value, report_count``."""
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(out_uri).where("series IS NOT NULL").drop("month")


def corrected_series_stream(spark: SparkSession, root: str) -> DataFrame:
    """The four daily series after every raw line has arrived."""
    base = scratch_path(spark, "corrected-series")
    start_corrected_series(raw_line_stream(spark, table_path(root, "raw_lines")), f"{base}/series",
                           f"{base}/checkpoint").awaitTermination()
    return read_corrected_series(spark, f"{base}/series")
