"""Feed tables: the landed form of the three feeds and of the file listing.

A landed feed table holds every delivered row with its fields as text plus
``source_file``, the archive-relative path ``FEED/YYYY/MM/DD/[sub/]name``.
A read over a date range keeps the rows whose day folder lies in the range
and whose file name ends in the feed's suffix; this is the same selection a
read of the raw archive makes by folder and file name.

When a table is partitioned by ``file_date`` (as ``land_feed`` writes it),
the range also becomes a partition filter, so Spark skips whole folders of
the table instead of reading and discarding their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.sources.layouts import (
    DEFAULT_END,
    DEFAULT_START,
    FEED_FILES_TABLE,
    FeedLayout,
)

_FOLDER_PATTERN = r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def as_date(value: str | dt.date) -> dt.date:
    """A ``YYYY-MM-DD`` text or a date, as a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def folder_of(path: str | Column) -> Column:
    """The ``YYYY/MM/DD`` day folder of an archive-relative path ('' when there is none)."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, _FOLDER_PATTERN, 1)


def folder_date(path: str | Column) -> Column:
    """The date of the day folder of an archive-relative path; null when not a date."""
    return F.try_to_date(F.nullif(folder_of(path), F.lit("")), "yyyy/MM/dd")


def in_range(path: str | Column, suffix: str, start: str | dt.date, end: str | dt.date) -> Column:
    """Path lies in a day folder within [start, end] and its name ends in ``suffix``.

    Folders compare as zero-padded ``YYYY/MM/DD`` text, which orders like dates.
    The suffix test is case-sensitive.
    """
    col = F.col(path) if isinstance(path, str) else path
    lo = as_date(start).strftime("%Y/%m/%d")
    hi = as_date(end).strftime("%Y/%m/%d")
    folder = folder_of(col)
    return col.endswith(suffix) & (folder >= F.lit(lo)) & (folder <= F.lit(hi))


def table_path(root: str, table: str) -> str:
    """Location of a table below a tables root."""
    if not isinstance(root, str):
        raise ValueError(f"{table} can only be read whole from a folder of landed tables")
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A whole table below ``root``."""
    return spark.read.parquet(table_path(root, table))


def range_condition(df: DataFrame, layout: FeedLayout, start: str | dt.date = DEFAULT_START,
                    end: str | dt.date = DEFAULT_END) -> Column:
    """Condition for the rows of ``df`` that a read of [start, end] picks up.

    On a landed table (one with ``file_date``, the folder date of each row's
    ``source_file``, as ``land`` writes it) this is a partition filter plus
    the suffix test: whole folders are skipped and no row's path is parsed.
    Otherwise every row's path is checked, after plain bounds on it that let
    Parquet skip row groups of other days. An empty range selects nothing.
    """
    if as_date(start) > as_date(end):
        return F.lit(False)
    if "file_date" in df.columns:
        lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
        return F.col("file_date").between(lo, hi) & F.col("source_file").endswith(layout.suffix)
    after = (as_date(end) + dt.timedelta(days=1)).strftime("%Y/%m/%d")
    path = F.col("source_file")
    return ((path >= f"{layout.feed}/{as_date(start):%Y/%m/%d}/") & (path < f"{layout.feed}/{after}")
            & in_range(path, layout.suffix, start, end))


def select_in_range(df: DataFrame, layout: FeedLayout, start: str | dt.date = DEFAULT_START,
                    end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Rows of a feed DataFrame that a read of [start, end] picks up."""
    return df.where(range_condition(df, layout, start, end))


def read_feed(spark: SparkSession, root, layout: FeedLayout,
              start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """In-range rows of a feed, all columns as stored.

    ``root`` is the folder of the landed tables, or a feed source that reads them itself.
    """
    if not isinstance(root, str):
        return root.read(layout, start, end)
    return select_in_range(read_table(spark, root, layout.table), layout, start, end)


def read_feed_all(spark: SparkSession, root: str, layout: FeedLayout) -> DataFrame:
    """Every row of a landed feed table, whatever its folder or suffix."""
    return read_table(spark, root, layout.table)


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of delivered files."""
    return read_table(spark, root, FEED_FILES_TABLE)
