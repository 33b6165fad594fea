"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from newsindex.session import cut_lineage, scratch_path, work_dir


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")


def test_scratch_paths_are_fresh_and_below_the_work_dir(spark):
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(work_dir(spark) + "/x-")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    cut = cut_lineage(df)
    assert sorted(r.n for r in cut.collect()) == list(range(10))
    assert "LogicalRDD" in cut._jdf.queryExecution().logical().toString()
