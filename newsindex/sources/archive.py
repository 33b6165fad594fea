"""Reader of the raw dated archive of a feed.

An archive root holds ``YYYY/MM/DD/`` day folders with headerless,
tab-separated files, possibly in subfolders. A read over [start, end]:

- lists only the day folders of the range, through one brace glob built from
  whole years, whole months and single days, so a five-year range is a
  handful of patterns, missing days are simply not matched, and no row's
  path needs checking afterwards;
- keeps files whose name ends in the feed's suffix (case-sensitive), at any
  depth below a day folder;
- reads lines with Spark's text source and splits them on tabs, with no
  quoting, so a stray ``"`` never swallows later fields and rows of any width
  are read in the same pass (no sampling pass to learn the width);
- binds names by position: fixed layouts must have exactly their number of
  fields (a row of another width fails the job), adaptive layouts keep
  fields beyond their names in ``extra_fields``;
- adds ``source_file``, the path relative to the archive's parent folder,
  which is the form the landed tables store.

Empty fields read as null. Spark's file listing leaves out names starting with
``_`` or ``.`` (uploads in progress, as a rule). Their rows belong to the feed all
the same, so these files are read under other names, which a view file system of
Hadoop gives them for the length of the read.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from newsindex.sources.layouts import BIGINT_COLUMNS, EVENTS, FeedLayout
from newsindex.sources.tables import as_date


EVENTS_WIDTH = EVENTS.width


def date_globs(start: str | dt.date, end: str | dt.date) -> list[str]:
    """Compact ``YYYY/MM/DD`` patterns covering exactly the day folders of [start, end].

    Whole years and whole months use two-digit classes, so only
    digit-named folders match and no row needs its path checked again.
    """
    first, last = as_date(start), as_date(end)
    out: list[str] = []
    day = first
    while day <= last:
        year_end = dt.date(day.year, 12, 31)
        if day.month == 1 and day.day == 1 and year_end <= last:
            out.append(f"{day.year:04d}/[0-9][0-9]/[0-9][0-9]")
            day = year_end + dt.timedelta(days=1)
            continue
        next_month = dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)
        month_end = next_month - dt.timedelta(days=1)
        if day.day == 1 and month_end <= last:
            out.append(f"{day.year:04d}/{day.month:02d}/[0-9][0-9]")
            day = next_month
            continue
        out.append(day.strftime("%Y/%m/%d"))
        day += dt.timedelta(days=1)
    return out


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def table_schema(layout: FeedLayout) -> StructType:
    """Schema of a feed's rows as read: text fields, integer ids, extras, source file."""
    fields = [StructField(c, LongType() if c in BIGINT_COLUMNS else StringType())
              for c in layout.columns]
    if layout.adaptive:
        fields.append(StructField("extra_fields", ArrayType(StringType())))
    fields.append(StructField("source_file", StringType()))
    return StructType(fields)


def empty_feed(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """A typed empty DataFrame of a feed's rows."""
    return spark.createDataFrame([], table_schema(layout))


def relative_source_file(root: str, qualified_root: str | None = None) -> Column:
    """Path of the file a row came from, relative to the archive root's parent folder.

    For root ``.../events`` this is ``events/YYYY/MM/DD/[sub/]name``. With the
    root's qualified URI the path is cut from the file's URI by position;
    otherwise (or for a URI that does not start with it) a pattern finds it.
    """
    base = root.rstrip("/").rsplit("/", 1)[-1]
    path = F.col("_metadata.file_path")
    pattern = F.regexp_extract(
        path, rf".*/({re.escape(base)}/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/.+)$", 1)
    if not qualified_root:
        return pattern
    parent = qualified_root.rstrip("/")[: -len(base)]
    return F.when(path.startswith(parent + base + "/"),
                  F.substring(path, len(parent) + 1, 1 << 30)).otherwise(pattern)


def qualify(spark: SparkSession, uri: str) -> str:
    """The fully qualified form of a URI, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString())


def bind_fields(lines: DataFrame, layout: FeedLayout, source_file: Column) -> DataFrame:
    """Bind the tab-separated fields of ``value`` lines to the layout's names; blank lines are no rows."""
    lines = lines.where(F.col("value").rlike(r"\S"))
    fields = F.split(F.col("value"), "\t", -1)
    width = F.size(fields)
    n = layout.width

    def field(i: int, name: str) -> Column:
        text = F.nullif(F.get(fields, i), F.lit(""))
        return (text.try_cast("bigint") if name in BIGINT_COLUMNS else text).alias(name)

    if layout.adaptive:
        checked = lines
        extras = [F.when(width > n, F.slice(fields, n + 1, width - n)).alias("extra_fields")]
    else:
        message = F.concat(F.lit(f"{layout.feed} row has "), width.cast("string"),
                           F.lit(f" fields, expected {n}: "), source_file)
        checked = lines.where(F.when(width == n, F.lit(True)).otherwise(F.raise_error(message)))
        extras = []
    return checked.select(*[field(i, c) for i, c in enumerate(layout.columns)], *extras,
                          source_file.alias("source_file"))


def with_named_extras(events: DataFrame, width: int) -> DataFrame:
    """Event rows with the fields beyond the 58th as named columns, for files ``width`` wide.

    Field 59 is the event's theme list, named ``themes``; fields 60 onwards
    are ``col_60``, ``col_61`` and so on. A row with fewer extra fields gets
    nulls. ``extra_fields`` stays as it is.
    """
    base = EVENTS_WIDTH
    named = [F.try_element_at(F.col("extra_fields"), F.lit(i - base))
             .alias("themes" if i == base + 1 else f"col_{i}")
             for i in range(base + 1, width + 1)]
    return events.select("*", *named)


def read_archive(spark: SparkSession, root: str, layout: FeedLayout,
                 start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows of the feed files in the day folders of [start, end] below ``root``.

    A missing root raises; an empty range, or one with no matching folder or
    file, gives a typed empty DataFrame.
    """
    root = root.rstrip("/")
    if not path_exists(spark, root):
        raise FileNotFoundError(f"archive root does not exist: {root}")
    if as_date(start) > as_date(end):
        return empty_feed(spark, layout)
    pattern = f"{root}/{{{','.join(date_globs(start, end))}}}"
    try:
        lines = (spark.read.option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", f"*{layout.suffix}")
                 .text(pattern))
        rows = bind_fields(lines, layout, relative_source_file(root, qualify(spark, root)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        rows = empty_feed(spark, layout)
    hidden = hidden_files(spark, root, layout, start, end)
    return rows.unionByName(bind_fields(_hidden_lines(spark, hidden), layout, F.col("source_file"))) if hidden else rows


def hidden_files(spark: SparkSession, root: str, layout: FeedLayout,
                 start: str | dt.date, end: str | dt.date) -> dict[str, str]:
    """Files of the feed in [start, end] that Spark's listing leaves out.

    Gives their ``source_file`` by URI. These are files in the day folders, at any depth,
    that have a name starting with ``_`` or ``.`` or lie in a folder with such a name.
    """
    if as_date(start) > as_date(end):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = qualify(spark, root).rstrip("/").rpartition("/")[0]
    found, folder = {}, f"{root.rstrip('/')}/{{{','.join(date_globs(start, end))}}}"
    while True:
        for status in fs.globStatus(path(f"{folder}/[_.]*")) or []:
            files = fs.listFiles(status.getPath(), True)  # of a file, the file itself
            while files.hasNext():
                uri = files.next().getPath().toString()
                if uri.endswith(layout.suffix):
                    found[uri] = uri[len(parent) + 1:]
        folder += "/*"
        if not fs.globStatus(path(f"{folder}/*")):  # nothing lies deeper
            return found


def _hidden_lines(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``value, source_file`` of files that Spark's listing leaves out.

    Each gets a number for a name in a view file system that exists for this read only, so
    tasks read the files where they are.
    """
    view = f"hidden-{uuid.uuid4().hex}"
    reader = spark.read
    for number, uri in enumerate(files):
        reader = reader.option(f"fs.viewfs.mounttable.{view}.link./{number}", uri)
    names = spark.createDataFrame([(f"viewfs://{view}/{n}", name) for n, name in enumerate(files.values())],
                                  "file string, source_file string")
    lines = reader.text([f"viewfs://{view}/{n}" for n in range(len(files))]).select(
        "value", F.col("_metadata.file_path").alias("file"))
    return lines.join(F.broadcast(names), "file").select("value", "source_file")


def read_csv(spark: SparkSession, uri: str, schema: StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a headered CSV folder: all text, a given schema (checked against the header),
    or types inferred from the data (an extra pass)."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(uri)
