"""From raw documents to a training corpus, stage by stage.

Each stage reads what the one before it wrote, so a lost executor or a stopped run
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsindex.llm.decontamination import without_contamination
from newsindex.llm.mixing import mixed_documents
from newsindex.llm.near_duplicates import keep_one_of_each
from newsindex.llm.quality import without_poor_documents
from newsindex.llm.secrets import without_secrets
from newsindex.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops poor documents, and lines that many documents of a host share."""
    return without_poor_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets."""
    return without_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses how many copies of each document make up the target mixture."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
]


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from ``documents``, with the copies of each document.

    What a stage wrote is removed once the next one has used it; the last one's stays.
    """
    docs, used = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if used:
            _remove(spark, used)
        used = path
    return docs
