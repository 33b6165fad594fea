"""Sinks: headered CSV output and landed (partitioned Parquet) tables.

Writes are multi-part, one file per task, to any Hadoop-compatible URI.
Row counts are observed during the write itself (``DataFrame.observe``), so
auditing a load costs no second pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


@dataclass(frozen=True)
class WriteReport:
    """Outcome of a write: rows written and whether anything was written at all."""

    rows: int
    written: bool


def write_csv(df: DataFrame, uri: str) -> None:
    """Replace the folder at ``uri`` with headered, multi-part CSV of ``df``.

    Text is written as it is: leading and trailing spaces are kept (a code
    such as ``'USA '`` differs from ``'USA'``). An empty text is written
    quoted, a null as nothing; Spark's CSV reader reads both back as null.
    Arrays are written as JSON text, which ``from_json`` reads back.
    """
    arrays = {f.name: F.to_json(F.col(f.name)) for f in df.schema if isinstance(f.dataType, ArrayType)}
    (df.withColumns(arrays).write.mode("overwrite")
       .option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(uri))


def _observed_write(df: DataFrame, write) -> WriteReport:
    obs = Observation("rows_written")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return WriteReport(rows=int(obs.get["rows"]), written=True)


def write_csv_audited(df: DataFrame, uri: str) -> WriteReport:
    """Like ``write_csv``, but write nothing when ``df`` is empty; report the row count."""
    if df.isEmpty():
        return WriteReport(rows=0, written=False)
    return _observed_write(df, lambda d: write_csv(d, uri))


def land(df: DataFrame, uri: str, partition_by: str = "file_date") -> WriteReport:
    """Replace the Parquet table at ``uri`` with ``df`` partitioned by ``partition_by``.

    Rows are rebalanced by the partition column first, so adaptive execution
    gathers each day into tasks of the advisory size (splitting a large day,
    packing small ones together): each day gets a few well-sized files
    instead of one small file from every task that held some of its rows.
    An empty ``df`` writes nothing, so an earlier landed table stays as it
    was. The reported row count is observed while writing.
    """
    if df.isEmpty():
        return WriteReport(rows=0, written=False)
    return _observed_write(
        df.hint("rebalance", partition_by),
        lambda d: d.write.mode("overwrite").partitionBy(partition_by).parquet(uri))


def upsert_partitions(df: DataFrame, uri: str, partition_by: str) -> None:
    """Replace only the partitions of the table at ``uri`` that ``df`` has rows for.

    Uses dynamic partition overwrite: partitions absent from ``df`` are left
    untouched, so writing the same rows twice gives the same table. Rows are
    rebalanced by the partition column first, so each partition gets a few
    well-sized files.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by)
       .parquet(uri))
