"""Joins that keep frequent keys spread over all tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsindex.operators.skew import frequent_keys, join_spread


def test_rows_of_a_frequent_key_are_joined_where_they_are(spark):
    rows = spark.range(40000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, F.lit(-1)).when(F.col("id") % 7 > 0, F.col("id")).alias("key"),
        F.col("id").alias("row"))
    table = rows.where("key IS NOT NULL").select("key").distinct().withColumn("value", F.col("key") * 3)
    assert [r["key"] for r in frequent_keys(rows, "key").collect()] == [-1]
    joined = join_spread(rows, table, "key")
    assert joined.where("value != key * 3").isEmpty()
    assert joined.count() == rows.where("key IS NOT NULL").count()
    tasks = joined.where("key = -1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) <= 2500


def test_no_rows(spark):
    rows = spark.createDataFrame([], "key long, row long")
    assert join_spread(rows, rows.select("key").withColumn("value", F.lit(1)), "key").isEmpty()
