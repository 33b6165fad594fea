"""Column functions over the raw text fields of the feeds.

Every feed field arrives as text. These helpers turn that text into day keys,
numbers and timestamps with Spark's built-in expressions only, so they stay
inside whole-stage code generation and never leave the JVM. None of them
raises on dirty input: text that does not parse becomes null, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal type used to read numeric text exactly. Twelve decimals hold every
# tone and score the feeds deliver; eighteen integer digits leave room for sums.
NUMBER_SCALE = 12
NUMBER_TYPE = DecimalType(30, NUMBER_SCALE)

_DIGITS8 = r"^[0-9]{8}$"
_DIGITS14 = r"^[0-9]{14}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(c: str | Column) -> Column:
    """First eight characters of a stamp or record id, unvalidated (null stays null)."""
    return F.substring(_col(c).cast("string"), 1, 8)


def month_key(c: str | Column) -> Column:
    """First six characters of a stamp or day key."""
    return F.substring(_col(c).cast("string"), 1, 6)


def to_number(c: str | Column) -> Column:
    """Text read as a decimal number after trimming spaces; other text gives null."""
    return F.trim(_col(c)).try_cast(NUMBER_TYPE)


def to_double(c: str | Column) -> Column:
    """``to_number`` as a double."""
    return to_number(c).cast("double")


def to_whole(c: str | Column) -> Column:
    """Text read as a whole number (BIGINT) after trimming spaces; other text gives null."""
    return F.trim(_col(c)).try_cast("bigint")


def exact_mean(number: Column) -> Column:
    """Mean of a decimal column, null when it has no value.

    The sum is exact, so the result does not depend on partitioning or on the
    order rows arrive in; it is rounded once to double and divided once.
    """
    return F.try_divide(F.sum(number).cast("double"), F.count(number))


def mean_of_text(c: str | Column) -> Column:
    """Exact mean of numeric text, skipping nulls and non-numeric text."""
    return exact_mean(to_number(c))


def primary_tone(c: str | Column) -> Column:
    """Tone text before its first comma, trimmed; empty becomes null."""
    return F.nullif(F.trim(F.split_part(_col(c), F.lit(","), F.lit(1))), F.lit(""))


def tone_component(c: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) comma-separated tone component as a decimal."""
    return to_number(F.split_part(_col(c), F.lit(","), F.lit(index)))


def prune_themes(c: str | Column, text: str) -> Column:
    """Keep the ``;`` tokens of a theme list that contain ``text``, in order, repeats kept.

    Null or empty input gives null; a list with no matching token gives ''.
    """
    tokens = F.split(F.nullif(_col(c), F.lit("")), ";")
    return F.array_join(F.filter(tokens, lambda t: t.contains(text)), ";")


def tokens(c: str | Column, sep: str = ";", trim: bool = False) -> Column:
    """Non-empty tokens of a delimited list (null list gives an empty array)."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), _regex_literal(sep))
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return F.filter(parts, lambda t: t != "")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def valid_day(c: str | Column) -> Column:
    """True when text is eight digits forming a valid Gregorian date (false on null)."""
    col = _col(c)
    return F.coalesce(
        col.rlike(_DIGITS8) & F.try_to_date(col, "yyyyMMdd").isNotNull(), F.lit(False))


def day_to_date(c: str | Column) -> Column:
    """Eight-digit day key as a DATE; null unless ``valid_day``."""
    col = _col(c)
    return F.when(col.rlike(_DIGITS8), F.try_to_date(col, "yyyyMMdd"))


def stamp_to_timestamp(c: str | Column) -> Column:
    """Fourteen-digit ``yyyyMMddHHmmss`` text read as a UTC instant; null if not valid.

    The session time zone plays no part.
    """
    col = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).cast("int")

    return F.when(
        col.rlike(_DIGITS14) & valid_day(F.substring(col, 1, 8)) & (part(1, 4) > 0) & (part(13, 2) < 60),
        F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                             part(13, 2), F.lit("UTC")),
    )


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a timestamp."""
    return F.unix_seconds(ts)


def url_host(c: str | Column) -> Column:
    """Host of a URL: text after ``://`` up to the next ``/``, ``?`` or end; null without ``://``."""
    col = _col(c)
    return F.when(col.contains("://"), F.regexp_extract(col, r"://([^/?]*)", 1))


def web_domain(c: str | Column) -> Column:
    """Lower-cased host with one leading ``www.`` removed."""
    return F.regexp_replace(F.lower(url_host(c)), r"^www\.", "")


def document_key(c: str | Column) -> Column:
    """Normalised document URL.

    Text from the first ``?`` or ``#`` is removed, scheme and host are
    lower-cased and one trailing ``/`` is removed.
    """
    base = F.regexp_replace(_col(c), r"[?#].*$", "")
    scheme_host = F.regexp_extract(base, r"^([^:/?#]+://[^/]*)", 1)
    rest = F.substring(base, F.length(scheme_host) + 1, 1 << 30)
    keyed = F.concat(F.lower(scheme_host), rest)
    return F.regexp_replace(keyed, "/$", "")
