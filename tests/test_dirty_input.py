"""Rows that deliveries get wrong, made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsindex.functions.columns import stamp_to_timestamp
from newsindex.plans.events import tone_goldstein_correlation
from newsindex.sources.archive import bind_fields, read_csv
from newsindex.sources.layouts import MENTIONS
from newsindex.sources.sinks import write_csv


def test_stamps_that_are_no_time_are_null(spark):
    stamps = ["20240229120059", "20240229120060", "00000101000000", "20230229000000"]
    got = spark.createDataFrame([(s,) for s in stamps], "s string").select(
        F.unix_seconds(stamp_to_timestamp("s")).alias("t")).collect()
    known = int(dt.datetime(2024, 2, 29, 12, 0, 59, tzinfo=dt.UTC).timestamp())
    assert [r["t"] for r in got] == [known, None, None, None]


def test_blank_lines_are_no_rows(spark):
    line = "\t".join(["1"] * MENTIONS.width)
    lines = spark.createDataFrame([(line,), ("",), ("  ",)], "value string")
    assert bind_fields(lines, MENTIONS, F.lit("f")).count() == 1


def test_arrays_survive_csv(spark, scratch_dir):
    df = spark.createDataFrame([(1, ["a", 'b,"c'], "x"), (2, None, "y")], "id int, extra array<string>, t string")
    write_csv(df, f"{scratch_dir}/out")
    back = spark.read.option("header", "true").option("escape", "\\").csv(f"{scratch_dir}/out").select(
        F.col("id").cast("int"), F.from_json("extra", "array<string>").alias("extra"), "t")
    assert sorted(back.collect()) == sorted(df.collect())
    assert read_csv(spark, f"{scratch_dir}/out").count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_months_of_equal_scores_have_no_correlation(spark, tables, scratch_dir, ansi):
    spark.read.parquet(f"{tables}/news_events.parquet").withColumn("goldstein", F.lit("0.1")).repartition(5).write.parquet(
        f"{scratch_dir}/news_events.parquet")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert tone_goldstein_correlation(spark, scratch_dir).where("correlation IS NOT NULL").count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
