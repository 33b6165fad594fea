"""Stored series: in-place upsert of recomputed days and the four-series refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from newsindex.plans.events import bilateral_index
from newsindex.plans.panel import (
    merge_series,
    read_series_table,
    refresh_daily_series,
    save_series_table,
    upsert_series_table,
)
from newsindex.sources.archive import read_csv
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_merge_replaces_only_recomputed_days(spark):
    stored = spark.createDataFrame([("20240101", 1.0), ("20240102", 2.0), (None, 3.0)],
                                   "day string, average_goldstein double")
    fresh = spark.createDataFrame([("20240102", None), ("20240103", 5.0), (None, 4.0)],
                                  "day string, average_goldstein double")
    got = {r["day"]: r["average_goldstein"]
           for r in merge_series(stored, fresh, "average_goldstein").collect()}
    assert got == {"20240101": 1.0, "20240102": None, "20240103": 5.0, None: 4.0}


def test_upsert_in_place_is_idempotent(spark, scratch_dir):
    root = data_dir("sf0.01")
    uri = os.path.join(scratch_dir, "bilateral")
    save_series_table(bilateral_index(spark, root), uri)
    recomputed = bilateral_index(spark, root, "2024-01-01", "2024-06-30")
    upsert_series_table(recomputed, uri)
    once = read_series_table(spark, uri).toPandas()
    upsert_series_table(recomputed, uri)
    twice = read_series_table(spark, uri).toPandas()
    expected = merge_series(bilateral_index(spark, root), recomputed, "average_goldstein")
    assert_same_rows(once, expected.toPandas())
    assert_same_rows(twice, once)


def test_refresh_writes_each_series_and_keeps_old_output_of_empty_feeds(spark, scratch_dir):
    root = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "series")
    report = refresh_daily_series(spark, root, out)
    assert set(report.written) == {"bilateral", "confidence", "theme_tone", "volume"}
    assert all(report.written.values())
    assert report.loaded_rows["events"] == bilateral_index.__globals__["load_events"](
        spark, root).count()
    volume = read_csv(spark, f"{out}/volume")
    assert volume.agg(F.sum(F.col("report_count").cast("long"))).first()[0] \
        == report.loaded_rows["gkg"]
    again = refresh_daily_series(spark, root, out, "2030-01-01", "2030-01-31")
    assert not any(again.written.values()) and set(again.loaded_rows.values()) == {0}
    assert read_csv(spark, f"{out}/volume").count() == volume.count()


def test_refresh_from_raw_archives_matches_tables(spark, scratch_dir):
    """The same refresh over archives written from the tables gives the same series."""
    from pyspark.sql import functions as F

    from newsindex.sources.feeds import ArchiveSource
    from newsindex.sources.layouts import ARTICLES, EVENTS, MENTIONS
    from tests.archive_fixture import write_archive

    root = data_dir("sf0.001")
    tables = os.path.join(scratch_dir, "tables")
    base = os.path.join(scratch_dir, "archive")
    for layout in (EVENTS, MENTIONS, ARTICLES):
        table = spark.read.parquet(f"{root}/{layout.table}.parquet").where(
            ~F.col("source_file").contains("/_"))
        table.write.parquet(os.path.join(tables, f"{layout.table}.parquet"))
        write_archive(table.toPandas(), base, layout)
    from_tables = refresh_daily_series(spark, tables, os.path.join(scratch_dir, "a"))
    from_archive = refresh_daily_series(spark, ArchiveSource(spark, base),
                                        os.path.join(scratch_dir, "b"))
    assert from_tables.loaded_rows == from_archive.loaded_rows
    for name in ("bilateral", "confidence", "theme_tone", "volume"):
        assert_same_rows(read_csv(spark, os.path.join(scratch_dir, "b", name)).toPandas(),
                         read_csv(spark, os.path.join(scratch_dir, "a", name)).toPandas())


def test_refreshed_series_equal_the_jobs(spark, scratch_dir):
    from newsindex.plans.articles import theme_index, volume_index
    from newsindex.plans.mentions import confidence_index

    root = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "series")
    refresh_daily_series(spark, root, out)
    typed = {"average_goldstein": "double", "average_confidence": "double",
             "average_tone": "double", "report_count": "bigint"}
    for name, job in (("bilateral", bilateral_index), ("confidence", confidence_index),
                      ("theme_tone", theme_index), ("volume", volume_index)):
        back = read_csv(spark, f"{out}/{name}")
        back = back.select(*[F.col(c).cast(typed.get(c, "string")).alias(c) for c in back.columns])
        assert_same_rows(back.toPandas(), job(spark, root).toPandas())
