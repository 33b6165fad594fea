"""The command line runs jobs, refreshes and streams end to end."""

from __future__ import annotations

import os

from newsindex.__main__ import main
from newsindex.sources.archive import read_csv
from newsindex.sources.layouts import EVENTS
from tests.archive_fixture import write_archive
from tests.conftest import data_dir


def test_run_refresh_and_stream(spark, scratch_dir):
    root = data_dir("sf0.001")
    assert main(["run", "top_country_pairs", "--tables", root,
                 "--out", os.path.join(scratch_dir, "pairs")]) == 0
    assert read_csv(spark, os.path.join(scratch_dir, "pairs")).count() > 0
    assert main(["refresh", "--tables", root, "--out", os.path.join(scratch_dir, "series")]) == 0
    assert sorted(os.listdir(os.path.join(scratch_dir, "series"))) == [
        "bilateral", "confidence", "theme_tone", "volume"]
    rows = spark.read.parquet(f"{root}/{EVENTS.table}.parquet").toPandas()
    write_archive(rows, os.path.join(scratch_dir, "raw"), EVENTS)
    archive = os.path.join(scratch_dir, "raw", EVENTS.feed)
    assert main(["stream", "hourly", "--archive", archive, "--out",
                 os.path.join(scratch_dir, "hourly"), "--pairs", os.path.join(scratch_dir, "p"),
                 "--checkpoint", os.path.join(scratch_dir, "cp")]) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "hourly")).count() > 0


def test_upsert_and_validate(spark, scratch_dir):
    from pyspark.sql import functions as F

    from newsindex.plans.events import bilateral_index
    from newsindex.plans.panel import merge_series, read_series_table, save_series_table
    from tests.helpers import assert_same_rows

    root = data_dir("sf0.01")
    table = os.path.join(scratch_dir, "bilateral")
    save_series_table(bilateral_index(spark, root), table)
    args = ["upsert", "--tables", root, "--start", "2024-01-01", "--end", "2024-06-30",
            "--table", table]
    assert main(args) == 0 and main(args) == 0
    want = merge_series(bilateral_index(spark, root),
                        bilateral_index(spark, root, "2024-01-01", "2024-06-30"),
                        "average_goldstein")
    assert_same_rows(read_series_table(spark, table).toPandas(), want.toPandas())

    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    assert main(["validate", "--tables", root, "--feed", "events", "--clean", clean,
                 "--quarantine", quarantine]) == 0
    good, bad = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert "reason" in bad.columns and "reason" not in good.columns
    assert "goldstein" in good.columns and "extra_fields" in good.columns
    assert bad.where(F.col("reason").isNull()).count() == 0
    from newsindex.plans.quality import events_validation
    checked = events_validation(spark, root)
    assert good.count() == checked.where("valid").count()
    assert bad.count() == checked.where("not valid").count()


def test_extract_both_directions_from_raw_files(spark, scratch_dir):
    from newsindex.plans.events import country_pair_extract

    root = data_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/{EVENTS.table}.parquet").where(
        "actor1_country IN ('CHN', 'USA') AND actor2_country IN ('CHN', 'USA')").toPandas()
    write_archive(rows, scratch_dir, EVENTS)
    for a, b in (("CHN", "USA"), ("USA", "CHN")):
        out = os.path.join(scratch_dir, a + b)
        assert main(["run", "country_pair_extract", "--archive", scratch_dir, "--start", "2020-01-01",
                     "--end", "2023-12-31", "--a", a, "--b", b, "--out", out]) == 0
        want = country_pair_extract(spark, root, "2020-01-01", "2023-12-31", a, b)
        got = read_csv(spark, out)
        assert got.count() == want.count() > 0
        assert got.select("event_id").exceptAll(want.selectExpr("string(event_id)")).isEmpty()


def test_files_with_hidden_names_are_landed(scratch_dir, capsys):
    # Event lines made up for this test.
    for name in ("20210504000000", "_tmp_20210504001500", "sub/_tmp_20210504003000", "a/b/.20210504004500", "_late/c/20210504010000"):
        path = os.path.join(scratch_dir, "events/2021/05/04", f"{name}.export.CSV")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\t".join(["1"] * 58) + "\n")
    assert main(["land", "--archive", scratch_dir, "--feed", "events", "--out", f"{scratch_dir}/out"]) == 0
    assert '"rows": 5, "written": true' in capsys.readouterr().out
