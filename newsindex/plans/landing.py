"""Landing: a feed's raw rows of a date range as one table partitioned by file day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsindex.sources.feeds import ArchiveSource, TableSource
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START, FeedLayout
from newsindex.sources.sinks import WriteReport, land
from newsindex.sources.tables import folder_date


def landed_rows(source: TableSource | ArchiveSource, layout: FeedLayout,
                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """In-range rows exactly as delivered, plus ``file_date``, the date of their day folder."""
    rows = source.read(layout, start, end).select(*layout.table_columns)
    return rows.withColumn("file_date", folder_date("source_file"))


def land_feed(source: TableSource | ArchiveSource, layout: FeedLayout, out_uri: str,
              start: str = DEFAULT_START, end: str = DEFAULT_END) -> WriteReport:
    """Replace the landed table at ``out_uri`` with the feed's rows of [start, end].

    Reports the loaded row count, observed during the write. An empty range
    writes nothing and leaves an existing landed table as it was.
    """
    return land(landed_rows(source, layout, start, end), out_uri)
