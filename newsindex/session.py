"""Session settings and the shared work folder.

Jobs never depend on the session's ANSI or time-zone settings. What they do
depend on is a shared folder for checkpoints and intermediate tables: it is
read from ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is tuned for: adaptive execution re-plans shuffles at
# run time, coalescing small partitions and splitting skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "newsindex",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder). On
    a cluster it must be set, pointing at storage every executor can reach;
    only a local-mode session without it gets a private temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsindex-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared work folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared work folder; return that folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = work_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared work folder.

    Iterative jobs call this every few rounds so plans stay small and a lost
    executor never forces a recomputation from the first round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
