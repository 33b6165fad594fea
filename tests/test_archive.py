"""Reading raw dated archives, and the CSV and landing sinks.

Every file written here is made up for the test, in a fresh folder.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from newsindex.plans.articles import articles_landing
from newsindex.plans.mentions import mentions_landing
from newsindex.sources.archive import date_globs, read_archive, read_csv
from newsindex.sources.layouts import ARTICLES, EVENTS, MENTIONS
from newsindex.sources.sinks import land, write_csv, write_csv_audited
from newsindex.sources.tables import read_feed
from tests.archive_fixture import write_archive
from tests.conftest import data_dir


def put(root: str, rel: str, lines: list[list[str]]) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        for fields in lines:
            out.write("\t".join(fields) + "\n")


def event_line(event_id: int, day: str, width: int = 58) -> list[str]:
    fields = [str(event_id), day] + [f"f{i}" for i in range(2, width)]
    return fields[:width]


def ids(df) -> list[int]:
    return sorted(r[0] for r in df.select("event_id").collect())


def test_date_globs_cover_the_range_exactly():
    assert date_globs("2024-02-27", "2024-03-01") == [
        "2024/02/27", "2024/02/28", "2024/02/29", "2024/03/01"]
    assert date_globs("2019-06-30", "2024-06-30")[:3] == [
        "2019/06/30", "2019/07/[0-9][0-9]", "2019/08/[0-9][0-9]"]
    assert "2020/[0-9][0-9]/[0-9][0-9]" in date_globs("2019-06-30", "2024-06-30")
    assert date_globs("2024-03-02", "2024-03-01") == []


def test_day_folders_in_range_only(spark, scratch_dir):
    root = os.path.join(scratch_dir, "events")
    put(root, "2024/02/26/a.export.CSV", [event_line(1, "20240226")])
    put(root, "2024/02/27/a.export.CSV", [event_line(2, "20240227")])
    put(root, "2024/02/29/a.export.CSV", [event_line(3, "20240229")])
    put(root, "2024/03/01/a.export.CSV", [event_line(4, "20240301")])
    put(root, "2024/03/02/a.export.CSV", [event_line(5, "20240302")])
    put(root, "2024/02/27/sub/b.export.CSV", [event_line(6, "20240227")])
    put(root, "2024/02/27/c.export.csv", [event_line(7, "20240227")])
    put(root, "2024/02/27/d.export.CSV.zip", [event_line(8, "20240227")])
    put(root, "2024/02/27/e.mentions.CSV", [event_line(9, "20240227")])
    put(root, "2024/xx/01/a.export.CSV", [event_line(10, "20240101")])
    put(root, "2024/03/a.export.CSV", [event_line(11, "20240301")])
    df = read_archive(spark, root, EVENTS, "2024-02-27", "2024-03-01")
    assert ids(df) == [2, 3, 4, 6]
    whole_year = read_archive(spark, root, EVENTS, "2024-01-01", "2024-12-31")
    assert ids(whole_year) == [1, 2, 3, 4, 5, 6]
    files = {r[0] for r in df.select("source_file").collect()}
    assert "events/2024/02/27/sub/b.export.CSV" in files


def test_empty_ranges_give_typed_empty_frames(spark, scratch_dir):
    root = os.path.join(scratch_dir, "events")
    put(root, "2024/01/05/a.export.CSV", [event_line(1, "20240105")])
    for start, end in [("2024-02-27", "2024-03-01"), ("2024-01-06", "2024-01-05")]:
        df = read_archive(spark, root, EVENTS, start, end)
        assert df.count() == 0
        assert df.columns[:2] == ["event_id", "event_day"]
    put(root, "2024/02/28/a.mentions.CSV", [["1"] * 16])
    assert read_archive(spark, root, EVENTS, "2024-02-27", "2024-03-01").count() == 0


def test_missing_root_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, os.path.join(scratch_dir, "nowhere"), EVENTS, "2024-01-01", "2024-01-02")


@pytest.mark.parametrize("width,last", [(57, "source_url"), (58, "source_url"),
                                        (59, "extra_fields"), (61, "extra_fields")])
def test_event_widths(spark, scratch_dir, width, last):
    root = os.path.join(scratch_dir, "events")
    put(root, "2024/01/01/a.export.CSV", [event_line(1, "20240101", width)])
    row = read_archive(spark, root, EVENTS, "2024-01-01", "2024-01-01").first().asDict()
    extras = row["extra_fields"]
    if width <= 58:
        assert extras is None
        assert (row["source_url"] is None) == (width < 58)
    else:
        assert extras == [f"f{i}" for i in range(58, width)]


def test_short_and_long_event_rows_are_padded_and_kept(spark, scratch_dir):
    root = os.path.join(scratch_dir, "events")
    put(root, "2024/01/01/a.export.CSV",
        [event_line(1, "20240101"), event_line(2, "20240101", 30), event_line(3, "20240101", 60)])
    rows = {r["event_id"]: r for r in
            read_archive(spark, root, EVENTS, "2024-01-01", "2024-01-01").collect()}
    assert rows[2]["goldstein"] is None and rows[2]["event_code"] == "f26"
    assert rows[3]["extra_fields"] == ["f58", "f59"]


def test_unclosed_quote_does_not_swallow_fields(spark, scratch_dir):
    root = os.path.join(scratch_dir, "events")
    line = event_line(1, "20240101")
    line[6] = '"UNCLOSED NAME'
    put(root, "2024/01/01/a.export.CSV", [line, event_line(2, "20240101")])
    rows = {r["event_id"]: r for r in
            read_archive(spark, root, EVENTS, "2024-01-01", "2024-01-01").collect()}
    assert rows[1]["actor1_name"] == '"UNCLOSED NAME' and rows[1]["actor1_country"] == "f7"
    assert len(rows) == 2


def test_fixed_layout_rejects_other_widths(spark, scratch_dir):
    root = os.path.join(scratch_dir, "mentions")
    put(root, "2024/01/01/a.mentions.CSV", [["1"] * 15])
    with pytest.raises((CapturedException, PySparkException)):
        read_archive(spark, root, MENTIONS, "2024-01-01", "2024-01-01").collect()


def test_archive_round_trip_of_the_tables(spark, scratch_dir):
    """Tables written out as archives read back as the same rows, also those of files with hidden names."""
    root_tables, hidden = data_dir("sf0.001"), 0
    for layout in (EVENTS, MENTIONS, ARTICLES):
        rows = spark.read.parquet(f"{root_tables}/{layout.table}.parquet").toPandas()
        root = write_archive(rows, scratch_dir, layout)
        got = read_archive(spark, root, layout, "2019-06-30", "2024-06-30")
        want = read_feed(spark, root_tables, layout)
        hidden += want.where(F.col("source_file").contains("/_")).count()
        want = want.select(*[F.nullif(F.col(c), F.lit("")).alias(c)
                             if dict(want.dtypes)[c] == "string" else F.col(c)
                             for c in want.columns])
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert hidden > 0


def test_csv_sink_replaces_output_and_keeps_commas(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    write_csv(spark.createDataFrame([("a", "1.0,2,3")], "k string, tone string"), out)
    write_csv(spark.createDataFrame([("b", "4.0,5,6")], "k string, tone string"), out)
    back = read_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [("b", "4.0,5,6")]
    typed = read_csv(spark, out, infer=True)
    assert dict(typed.dtypes)["k"] == "string"


def test_audited_csv_write_skips_empty_input(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    report = write_csv_audited(spark.createDataFrame([("a",), ("b",)], "k string"), out)
    assert (report.rows, report.written) == (2, True)
    empty = write_csv_audited(spark.createDataFrame([], "k string"), out)
    assert (empty.rows, empty.written) == (0, False)
    assert read_csv(spark, out).count() == 2


def test_landing_partitions_by_file_date_and_counts(spark, scratch_dir):
    out = os.path.join(scratch_dir, "landed")
    rows = mentions_landing(spark, data_dir("sf0.001"))
    report = land(rows, out)
    assert report.written and report.rows == rows.count()
    back = spark.read.parquet(out)
    assert back.count() == report.rows
    folders = [n for n in os.listdir(out) if not n.startswith((".", "_"))]
    assert folders and all(n.startswith("file_date=") for n in folders)
    empty = land(mentions_landing(spark, data_dir("sf0.001"), "2030-01-01", "2030-01-02"), out)
    assert not empty.written and spark.read.parquet(out).count() == report.rows


def test_landed_table_reads_back_with_partition_pruning(spark, scratch_dir):
    out = os.path.join(scratch_dir, "articles")
    land(articles_landing(spark, data_dir("sf0.001")), os.path.join(out, "article_records.parquet"))
    got = read_feed(spark, out, ARTICLES, "2021-01-01", "2021-12-31")
    want = read_feed(spark, data_dir("sf0.001"), ARTICLES, "2021-01-01", "2021-12-31")
    assert got.count() == want.count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_date" in plan


def test_jobs_over_landed_tables_equal_jobs_over_given_tables(spark, scratch_dir):
    """Landed tables take the partition-filter path; results must not change."""
    from newsindex.plans import articles, events, mentions
    from newsindex.plans.landing import land_feed
    from newsindex.sources.feeds import TableSource
    from tests.helpers import assert_same_rows

    root = data_dir("sf0.01")
    source = TableSource(spark, root)
    landed = os.path.join(scratch_dir, "landed")
    for layout in (EVENTS, MENTIONS, ARTICLES):
        land_feed(source, layout, os.path.join(landed, f"{layout.table}.parquet"),
                  "2019-06-01", "2024-07-31")
    for job, kwargs in ((events.bilateral_index, {}),
                        (mentions.confidence_index, {"start": "2020-01-01", "end": "2022-12-31"}),
                        (articles.theme_index, {}), (articles.volume_index, {"end": "2021-06-30"}),
                        (events.dedup_events, {})):
        assert_same_rows(job(spark, landed, **kwargs).toPandas(),
                         job(spark, root, **kwargs).toPandas())


def test_named_extras_follow_the_file_width(spark, scratch_dir):
    from newsindex.sources.archive import with_named_extras

    root = os.path.join(scratch_dir, "events")
    put(root, "2024/01/01/a.export.CSV", [event_line(1, "20240101", 61),
                                          event_line(2, "20240101", 59)])
    rows = read_archive(spark, root, EVENTS, "2024-01-01", "2024-01-01")
    named = {r["event_id"]: r for r in with_named_extras(rows, 61).collect()}
    assert named[1]["themes"] == "f58" and named[1]["col_60"] == "f59" and named[1]["col_61"] == "f60"
    assert named[2]["themes"] == "f58" and named[2]["col_61"] is None
    assert with_named_extras(rows, 58).columns == rows.columns


def test_csv_round_trip_keeps_spaces(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    rows = [("USA ", " x", "a,b"), ("CHN", None, "c")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), out)
    back = sorted(tuple(r) for r in read_csv(spark, out).collect())
    assert back == sorted(rows, key=lambda r: r[0])
