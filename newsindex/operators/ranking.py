"""Top-k with ties.

``rank`` is 1 plus the number of rows (of the same group) with a larger
measure, so every row tied at the boundary is kept. The filter on the rank
lets Spark insert a group limit before the shuffle: each task forwards only
its own top-k rows (plus ties) per group, so a hot group never moves whole.
Without groups, the ``k``-th largest measure is found first, and only rows
that reach it are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, groups: Sequence[str] = ()) -> DataFrame:
    """Rows whose rank by descending ``measure`` within ``groups`` is at most ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if groups:
        spec = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    else:
        spec = Window.orderBy(F.col(measure).desc())
        least = df.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure).alias("least"))
        # One row, looked up as a scalar.
        df = df.where(F.col(measure) >= least.scalar())
    ranked = df.withColumn("rank", F.rank().over(spec).cast("int"))
    return ranked.where(F.col("rank") <= k)
