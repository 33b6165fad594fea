"""Streaming upkeep of the series over an archive that grows in two deliveries.

The second delivery holds late files in old day folders and one re-delivered
file (same path, same content); the stream restarts from its checkpoint in
between. The kept series must equal the batch series over the same rows.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsindex.functions.columns import day_key
from newsindex.plans import articles, events, mentions
from newsindex.plans.articles import theme_index, volume_index
from newsindex.plans.events import bilateral_index
from newsindex.sources.layouts import ARTICLES, EVENTS
from newsindex.sources.sinks import upsert_partitions
from newsindex.streaming import hourly_windows
from newsindex.streaming.hourly_windows import (
    HOURLY_EVENT_WINDOWS_SQL,
    hourly_event_windows,
    keep_hourly,
    read_hourly_output,
    start_hourly_stream,
)
from newsindex.streaming.late_files import (
    LATE_FILE_ALERTS_SQL,
    keep_late_file_alerts,
    late_file_alerts,
    read_alerts,
)
from newsindex.streaming.series_stream import (
    bilateral_index_stream,
    bilateral_stream,
    confidence_index_stream,
    keep_series,
    read_series_output,
    start_series_stream,
    table_stream,
    theme_index_stream,
    theme_stream,
    volume_index_stream,
    volume_stream,
)
from tests.archive_fixture import write_archive
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck


def _published(spark, layout):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{layout.table}.parquet").toPandas()
    return rows[~rows["source_file"].str.contains("/_")]


def _deliver_twice(rows: pd.DataFrame, base: str, layout, run) -> None:
    files = sorted(rows["source_file"].unique())
    early = set(files[::2])
    first = rows[rows["source_file"].isin(early)]
    write_archive(first, base, layout)
    run()
    later = rows[~rows["source_file"].isin(early)]
    write_archive(later, base, layout)
    redelivered = first[first["source_file"] == files[0]]
    os.remove(os.path.join(base, files[0]))
    write_archive(redelivered, base, layout)
    run()


def _batch_over(spark, rows: pd.DataFrame, layout, scratch, job):
    """The batch job over a table of exactly the published rows."""
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables, exist_ok=True)
    table = spark.read.parquet(f"{data_dir('sf0.001')}/{layout.table}.parquet")
    table.where(~F.col("source_file").contains("/_")).write.parquet(
        os.path.join(tables, f"{layout.table}.parquet"))
    return job(spark, tables)


def test_bilateral_stream_equals_batch(spark, scratch_dir):
    rows = _published(spark, EVENTS)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    archive = os.path.join(scratch_dir, EVENTS.feed)
    series = bilateral_stream()

    def run():
        start_series_stream(spark, series, archive, out, cp).awaitTermination()

    _deliver_twice(rows, scratch_dir, EVENTS, run)
    want = _batch_over(spark, rows, EVENTS, scratch_dir, bilateral_index)
    assert_same_rows(read_series_output(spark, series, out).toPandas(), want.toPandas())


def test_changed_days_mode_equals_batch(spark, scratch_dir):
    rows = _published(spark, EVENTS)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    archive = os.path.join(scratch_dir, EVENTS.feed)
    series = bilateral_stream()

    def run():
        start_series_stream(spark, series, archive, out, cp,
                            changed_days_only=True).awaitTermination()

    _deliver_twice(rows, scratch_dir, EVENTS, run)
    want = _batch_over(spark, rows, EVENTS, scratch_dir, bilateral_index)
    assert_same_rows(read_series_output(spark, series, out).toPandas(), want.toPandas())


def test_article_streams_equal_batch(spark, scratch_dir):
    rows = _published(spark, ARTICLES)
    archive = os.path.join(scratch_dir, ARTICLES.feed)
    kept = {"theme": theme_stream(), "volume": volume_stream()}

    def run():
        for name, series in kept.items():
            start_series_stream(spark, series, archive, os.path.join(scratch_dir, name),
                                os.path.join(scratch_dir, f"cp-{name}")).awaitTermination()

    _deliver_twice(rows, scratch_dir, ARTICLES, run)
    for name, job in (("theme", theme_index), ("volume", volume_index)):
        want = _batch_over(spark, rows, ARTICLES, os.path.join(scratch_dir, name + "-b"), job)
        got = read_series_output(spark, kept[name], os.path.join(scratch_dir, name))
        assert_same_rows(got.toPandas(), want.toPandas())


def test_hourly_windows_equal_batch_counts(spark, scratch_dir):
    rows = _published(spark, EVENTS)
    out = os.path.join(scratch_dir, "hourly")

    def run():
        start_hourly_stream(spark, os.path.join(scratch_dir, EVENTS.feed), out,
                            os.path.join(scratch_dir, "pairs"),
                            os.path.join(scratch_dir, "cp")).awaitTermination()

    _deliver_twice(rows, scratch_dir, EVENTS, run)
    stamps = pd.to_datetime(rows["date_added"], format="%Y%m%d%H%M%S", errors="coerce", utc=True)
    frame = pd.DataFrame({"hour": stamps.dt.floor("h"), "event_id": rows["event_id"]}).dropna()
    want = frame.groupby("hour").agg(events=("event_id", "size"),
                                     distinct_events=("event_id", "nunique")).reset_index()
    got = read_hourly_output(spark, out).toPandas()
    got["window_start"] = pd.to_datetime(got["window_start"]).dt.tz_localize(None)
    want["hour"] = want["hour"].dt.tz_localize(None)
    want = want.rename(columns={"hour": "window_start"})
    assert_same_rows(got, want)


def test_hourly_windows_survive_a_stop_during_the_write(spark, scratch_dir, monkeypatch):
    """The first attempt at the second delivery ends before its output is complete."""
    table, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "hourly")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{EVENTS.table}.parquet")
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0

    def run():
        keep_hourly(table_stream(spark, table), out, os.path.join(scratch_dir, "pairs"), os.path.join(scratch_dir, "cp")).awaitTermination()

    def stopped(df, uri, partition_by):
        upsert_partitions(df.limit(1), uri, partition_by)  # only some of what was to be written
        raise RuntimeError("stopped")

    rows.where(~late).write.mode("append").parquet(table)
    run()
    rows.where(late).unionByName(rows.where(~late).limit(50)).write.mode("append").parquet(table)
    with monkeypatch.context() as patch:
        patch.setattr(hourly_windows, "upsert_partitions", stopped)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    want = hourly_windows.hourly_pairs(spark.read.parquet(table)).groupBy("window_start").agg(
        F.sum("rows").alias("events"), F.count("*").alias("distinct_events"))
    assert_same_rows(read_hourly_output(spark, out).toPandas(), want.toPandas())


LANDED = {bilateral_index_stream: events.BILATERAL_INDEX_SQL, confidence_index_stream: mentions.CONFIDENCE_INDEX_SQL,
          theme_index_stream: articles.THEME_INDEX_SQL, volume_index_stream: articles.VOLUME_INDEX_SQL,
          hourly_event_windows: HOURLY_EVENT_WINDOWS_SQL, late_file_alerts: LATE_FILE_ALERTS_SQL}


@pytest.mark.parametrize("job", LANDED, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_streams_over_landed_tables_equal_their_sql(spark, job, tables):
    root = data_dir(tables)
    assert_same_rows(job(spark, root).toPandas(), duck(root).execute(LANDED[job]).df())


def test_landed_table_grows_while_the_stream_is_stopped(spark, scratch_dir):
    table, out = os.path.join(scratch_dir, "articles"), os.path.join(scratch_dir, "out")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{ARTICLES.table}.parquet")
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    for part in (~late, late):
        rows.where(part).write.mode("append").parquet(table)
        keep_series(table_stream(spark, table), volume_stream(), out, os.path.join(scratch_dir, "cp")).awaitTermination()
    want = rows.groupBy(day_key("record_id").alias("day")).agg(F.count("*").alias("report_count"))
    assert_same_rows(read_series_output(spark, volume_stream(), out).toPandas(), want.toPandas())


def test_alerts_are_raised_and_taken_back_as_listings_arrive(spark, scratch_dir):
    # Listings made up for this test: a day with four files owed each hour, by each feed.
    table, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "alerts")

    def arrive(*files):
        rows = [(feed, f"{feed}/2021/05/04/{stamp}.{suffix}", stamp, listed) for feed, suffix, stamp, listed in files]
        spark.createDataFrame(rows, "feed string, file_path string, file_stamp string, listed_at string").withColumn(
            "listed_at", F.col("listed_at").cast("timestamp")).write.mode("append").parquet(table)
        keep_late_file_alerts(table_stream(spark, table), out, os.path.join(scratch_dir, "cp"), "2021-05-04", "2021-05-04",
                              allowance_hours=1).awaitTermination()
        return {(r[0], r[1]): r[2] for r in read_alerts(spark, out).select(
            "feed", F.date_format("batch_time", "HHmm"), F.date_format("arrived_at", "HHmm")).collect()}

    events, gkg = ("events", "export.CSV"), ("gkg", "gkg.csv")
    assert arrive((*events, "20210504000000", "2021-05-04 01:00:00")) == {}
    # Another feed's file moves the clock on.
    got = arrive((*gkg, "20210504001500", "2021-05-04 01:15:01"))
    assert got == {("events", "0015"): None, ("mentions", "0000"): None, ("mentions", "0015"): None, ("gkg", "0000"): None,
                   ("gkg", "0015"): "0115"}  # a second late
    got = arrive((*events, "20210504001500", "2021-05-04 01:15:00"), (*gkg, "20210504000000", "2021-05-04 01:20:00"),
                 ("gkg", "export.CSV", "20210504001500", "2021-05-04 01:20:00"))
    assert got == {("mentions", "0000"): None, ("mentions", "0015"): None, ("gkg", "0000"): "0120", ("gkg", "0015"): "0115"}
