"""Building blocks for the DuckDB statements that state what a job returns.

Each job module keeps, beside its code, a SQL statement over the landed
tables (registered as views under their table names) that computes the same
result with the default parameters. Tests run both and compare.
"""

from __future__ import annotations

from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START


def in_range_sql(suffix: str, column: str = "source_file", start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> str:
    """SQL predicate: the path's day folder lies in [start, end] and its name ends in suffix."""
    lo, hi = start.replace("-", "/"), end.replace("-", "/")
    folder = f"regexp_extract({column}, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1)"
    return f"(ends_with({column}, '{suffix}') AND {folder} BETWEEN '{lo}' AND '{hi}')"


def number_sql(expr: str) -> str:
    """SQL: text read as a decimal number after trimming, null otherwise."""
    return f"TRY_CAST(trim({expr}) AS DECIMAL(30,12))"


def mean_sql(expr: str) -> str:
    """SQL: exact mean of numeric text, null when there is none."""
    n = number_sql(expr)
    return f"(CAST(sum({n}) AS DOUBLE) / nullif(count({n}), 0))"


def valid_day_sql(expr: str) -> str:
    """SQL: eight digits forming a valid date."""
    return (f"(coalesce(regexp_full_match({expr}, '[0-9]{{8}}'), false) "
            f"AND try_strptime({expr}, '%Y%m%d') IS NOT NULL)")


def whole_sql(expr: str) -> str:
    """SQL: text read as a whole number (BIGINT) after trimming, null otherwise."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END)")
