"""Calendar-window statistics over daily series.

A trailing window over calendar days is computed without an ordered window
function (which would move the whole series into one task) and without
joining the series to itself. Each day sends its payload to every day whose
window contains it (a fixed number of rows per day) and also sends itself;
one aggregation per target day then combines the window and the day's own
row. Days absent from the series simply contribute nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsindex.functions.columns import day_to_date, valid_day


def dated(series: DataFrame) -> DataFrame:
    """Rows of a daily series whose ``day`` is a valid date, with that date as ``date``."""
    return series.where(valid_day("day")).withColumn("date", day_to_date("day"))


def gather_trailing(series: DataFrame, own: Sequence[str], payload: Column, first_offset: int,
                    last_offset: int, *aggs: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Each row of a dated series with aggregates over the payloads of its trailing window.

    A row's window holds the rows (of the same ``keys``) dated ``first_offset``
    to ``last_offset`` days before it. ``aggs`` aggregate the columns
    ``payload`` (the sent value) and ``k`` (how many days back it was sent
    from); the row's ``own`` columns come back as they were.
    """
    own_struct = F.struct(*own)
    own_type = series.select(own_struct).schema[0].dataType
    payload_type = series.select(payload).schema[0].dataType
    itself = F.struct(F.col("date").alias("target"), own_struct.alias("own"),
                      F.lit(None).cast(payload_type).alias("payload"),
                      F.lit(None).cast("int").alias("k"))
    sent = F.transform(
        F.sequence(F.lit(first_offset), F.lit(last_offset)),
        lambda k: F.struct(F.date_add(F.col("date"), k).alias("target"),
                           F.lit(None).cast(own_type).alias("own"),
                           payload.alias("payload"), k.alias("k")))
    rows = series.select(*keys, F.inline(F.concat(F.array(itself), sent)))
    gathered = rows.groupBy(*keys, "target").agg(F.max("own").alias("own"), *aggs)
    return gathered.where(F.col("own").isNotNull())
