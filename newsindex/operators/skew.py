"""Joins whose frequent keys stay spread over all tasks.

Fewer than ``PARTS`` keys can each hold more than one ``PARTS``-th of the rows.
Their matches are therefore a small table, whatever the size of the data, and
are broadcast; only the rows of all other keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that each hold more than one ``PARTS``-th of the rows: fewer than ``PARTS``."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > rows.count() / PARTS).select(key)


def join_spread(rows: DataFrame, table: DataFrame, key: str, frequent: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` in which ``key`` is unique.

    ``rows`` are read up to four times, so they should be a stored table or a
    checkpoint. ``frequent`` saves counting the keys again.
    """
    few = F.broadcast(frequent_keys(rows, key) if frequent is None else frequent)
    # ``table`` has one row for each key, so this part of it is as small as ``few``.
    matches = F.broadcast(table.join(few, key, "left_semi"))
    return rows.join(matches, key).unionByName(rows.join(few, key, "left_anti").join(table, key))
