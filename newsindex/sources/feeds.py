"""Where feed rows come from: landed tables or raw dated archives.

Jobs that run end to end (the series refresh, landing) take a feed source,
so the same code reads either a folder of landed tables or the raw archives
of the three feeds. Both give the same columns for the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsindex.sources.archive import read_archive
from newsindex.sources.layouts import FeedLayout
from newsindex.sources.tables import read_feed


@dataclass(frozen=True)
class TableSource:
    """Feeds landed as tables below one folder (``news_events.parquet`` and so on)."""

    spark: SparkSession
    root: str

    def read(self, layout: FeedLayout, start: str | dt.date, end: str | dt.date) -> DataFrame:
        return read_feed(self.spark, self.root, layout, start, end)


@dataclass(frozen=True)
class ArchiveSource:
    """Raw dated archives, one root folder per feed, below ``base`` by default.

    The root of a feed is ``base/<feed>`` (``events``, ``mentions``, ``gkg``)
    unless ``roots`` names it.
    """

    spark: SparkSession
    base: str
    roots: tuple[tuple[str, str], ...] = ()

    def root_of(self, layout: FeedLayout) -> str:
        return dict(self.roots).get(layout.feed, f"{self.base.rstrip('/')}/{layout.feed}")

    def read(self, layout: FeedLayout, start: str | dt.date, end: str | dt.date) -> DataFrame:
        return read_archive(self.spark, self.root_of(layout), layout, start, end)
