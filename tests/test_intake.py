"""Raw lines: corrected deliveries, odd lines, extracts, and the series kept over them."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsindex.plans.intake import CORRECTED_SERIES_SQL, archive_records, take_in_archive
from newsindex.sources.archive import read_csv
from newsindex.sources.tables import read_table
from newsindex.streaming.corrected_series import (
    LINES_SCHEMA,
    corrected_series_stream,
    raw_line_stream,
    read_corrected_series,
    start_corrected_series,
)
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

MENTIONS_FILE = "mentions/2021/05/04/_tmp_20210504000000.mentions.CSV"


def test_newest_delivery_replaces_a_file_and_fields_are_filled_or_cut(spark):
    # Lines made up for this test.
    rows = [(1, 1, MENTIONS_FILE, 1, "1\told"), (2, 2, MENTIONS_FILE, 1, '2\t"open\t a '),
            (3, 2, MENTIONS_FILE, 2, " \t "), (4, 2, MENTIONS_FILE, 3, "\t".join("x" * 17)),
            (5, 1, "gkg/2021/05/04/1.gkg.CSV", 1, "wrong suffix"),
            (6, 1, "gkg/2018/05/04/1.gkg.csv", 1, "too early"),
            (7, 1, "events/2021/05/04/a/1.export.CSV", 1, "9"), (8, 2, "events/2021/05/04/a/1.export.CSV", 1, "")]
    got = {r["line_id"]: r for r in archive_records(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert set(got) == {2, 4}
    assert got[2]["fields"] == ["2", '"open', " a "] + [None] * 13
    assert got[4]["fields"] == ["x"] * 16


def test_intake_writes_tables_and_extracts(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.01"), "raw_lines").where("file_path NOT LIKE 'gkg/%'")
    reports = take_in_archive(lines, scratch_dir)
    expected = {r["feed"]: r["count"] for r in archive_records(lines).groupBy("feed").count().collect()}
    assert {feed: r.rows for feed, r in reports.items()} == {**expected, "gkg": 0}
    events = spark.read.parquet(f"{scratch_dir}/news_events.parquet")
    for a, b in (("CHN", "USA"), ("USA", "CHN")):
        wanted = events.where((F.col("actor1_country") == a) & (F.col("actor2_country") == b)).count()
        assert wanted == 0 or read_csv(spark, f"{scratch_dir}/extracts/events_{a}_{b}").count() == wanted
    assert read_csv(spark, f"{scratch_dir}/extracts/mentions").count() == expected["mentions"]


def test_corrected_series_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        assert_same_rows(corrected_series_stream(spark, root).toPandas(),
                         duck(root).execute(CORRECTED_SERIES_SQL).df())


def test_corrected_series_in_any_order_with_stops_and_repeated_lines(spark, scratch_dir):
    """Newer deliveries arrive before older ones, deliveries come in pieces, and lines twice."""
    root = data_dir("sf0.01")
    lines = read_table(spark, root, "raw_lines")
    piece = F.pmod(F.xxhash64("line_id"), F.lit(3))
    inbox, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("inbox", "series", "checkpoint"))
    for part in (2, 0, 1):
        again = lines.where((piece == 2) & (F.col("line_id") % 5 == 0))
        lines.where(piece == part).unionByName(again).coalesce(2).write.mode("append").parquet(inbox)
        start_corrected_series(raw_line_stream(spark, inbox, max_files_per_trigger=1), out,
                               checkpoint).awaitTermination()
    assert_same_rows(read_corrected_series(spark, out).toPandas(),
                     duck(root).execute(CORRECTED_SERIES_SQL).df())


def test_a_day_that_loses_its_last_row_leaves_the_series(spark, scratch_dir):
    # Mentions made up for this test.
    def deliver(line_id, delivery, line):
        spark.createDataFrame([(line_id, delivery, MENTIONS_FILE, 1, line)], LINES_SCHEMA).write.mode(
            "append").parquet(f"{scratch_dir}/inbox")
        start_corrected_series(raw_line_stream(spark, f"{scratch_dir}/inbox"), f"{scratch_dir}/series",
                               f"{scratch_dir}/checkpoint").awaitTermination()
        return read_corrected_series(spark, f"{scratch_dir}/series").collect()

    fields = ["1", "20210504000000", "20210504000000"] + ["1"] * 8 + ["40"] + ["1"] * 4
    assert [(r["day"], r["value"]) for r in deliver(1, 1, "\t".join(fields))] == [("20210504", 40.0)]
    assert deliver(2, 2, "") == []
    assert deliver(3, 1, "\t".join(fields)) == []
