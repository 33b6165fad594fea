"""Rule-based row validation with a quarantine route.

Rules are ordered (name, condition) pairs. A row's ``reason`` is the name of
the first rule it fails, null when it passes all; ``valid`` says whether the
reason is null. The check is one projection, so the routing of clean and
quarantined rows is two filters over the same lazily computed result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule whose condition is not true (null or false both fail)."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(rules):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validate(df: DataFrame, rules: Sequence[Rule],
             keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns (all columns when ``None``) plus ``valid`` and ``reason`` for every row."""
    keep = list(df.columns) if keep is None else list(keep)
    checked = df.select(*keep, first_failure(rules).alias("reason"))
    return checked.select(*keep, F.col("reason").isNull().alias("valid"), "reason")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (without the check columns) and quarantined rows (with their reason)."""
    clean = checked.where(F.col("valid")).drop("valid", "reason")
    quarantine = checked.where(~F.col("valid")).drop("valid")
    return clean, quarantine
