"""Quality rules on the text of a document and on the lines it shares with others.

Lines that many different documents of a host carry (menus, notices, footers) are
taken out, and a document that has little left is rejected. Copies and near copies of
one text count as one document here: a text that was copied a thousand times has
the same lines a thousand times, and they don't become boilerplate by that.

Near copies are found by sketches, the smallest hashes of a text's five-word
windows. Texts that share a short run of such hashes meet in a bucket, and each is
compared with the first text of its buckets by the whole sketch. So texts that have
nothing but a long menu in common meet, but stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsindex.llm.texts import GAP_PATTERN, let, words
from newsindex.operators.skew import join_spread
from newsindex.session import cut_lineage

_RUN = 5
#: Hashes of a sketch, and the similarity of near copies. Texts that are boilerplate by
#: four fifths have a similarity of two thirds.
_SKETCH, _ALIKE = 64, 0.75
#: One in so many hashes of a sketch begins a run by which texts meet.
_ANCHORS = 8


def window_hashes(tokens: Column) -> Column:
    """A hash of every five consecutive words."""
    last = F.size(tokens) - _RUN
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(_RUN))))
    ).otherwise(F.array().cast("array<long>"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window of five words that the text has twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]),
            F.get(s, i - 1)["h"] == x["h"], F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(_RUN), F.coalesce(F.get(s, i + 1) - p, F.lit(_RUN)))),
            F.lit(0), lambda total, n: total + n))

    return let(windows, lambda h: F.when(F.size(h) == F.size(F.array_distinct(h)), 0).otherwise(covered(h)))


def _plain(line: Column) -> Column:
    """A line without regard to case and to the kind and amount of white space."""
    return F.trim(F.regexp_replace(F.lower(line), GAP_PATTERN, " "))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def _sketch(windows: Column) -> Column:
    """The smallest different hashes, by their upper halves."""
    return F.transform(F.slice(F.sort_array(F.array_distinct(windows)), 1, _SKETCH), lambda h: F.shiftright(h, 32).cast("int"))


def _similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two texts, estimated by the smallest hashes of both together."""
    return let(F.slice(F.sort_array(F.array_union(a, b)), 1, _SKETCH), lambda both: F.size(
        F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def near_copies(texts: DataFrame) -> DataFrame:
    """Texts that nearly copy another, with the one that stands for both: ``whole, family``.

    ``texts`` has a ``sketch`` for each ``whole``, the hash of a text. Only texts that were
    compared share a family; a chain of likenesses doesn't make one.
    """
    texts = cut_lineage(texts.where(F.size("sketch") > 0))
    at = F.filter(F.sequence(F.lit(0), F.size("sketch") - 1), lambda i: (i == 0) | (F.get("sketch", i) % _ANCHORS == 0))
    runs = cut_lineage(texts.select("whole", F.explode(F.transform(
        at, lambda i: F.xxhash64(*(F.get("sketch", i + k) for k in range(3))))).alias("run")))
    first = cut_lineage(runs.groupBy("run").agg(F.min("whole").alias("family"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    pairs = cut_lineage(join_spread(runs, first, "run").where("whole != family").select("whole", "family").distinct())
    families = texts.select(F.col("whole").alias("family"), F.col("sketch").alias("other"))
    return join_spread(pairs, families, "family").join(texts, "whole").where(
        _similarity(F.col("sketch"), F.col("other")) >= _ALIKE).groupBy("whole").agg(F.min("family").alias("family"))


def measure_documents(documents: DataFrame, host: str = "source", max_documents: int = 20,
                      least_share: float = 0.3, least_words: int = 10) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters out of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier one; ``n_repeat_words``, words in five-word windows
    that come twice or more; ``base_failed``, true with fewer than ``least_words``
    words or over a fifth of them repeated; ``n_shared_words``, words in lines that
    over ``max_documents`` different documents of the host carry, where near copies
    count as one; ``shared_lines``, the hashes of these lines; and ``kept``, false if ``base_failed`` or if without
    the shared lines fewer than ``least_words`` words or less than ``least_share`` of
    them are left.

    There is one output row for each input row, also for repeated rows and rows
    without ``doc_id``. A null text has no words, and documents with a null host
    share one host. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", F.col(host).alias("host"), text.alias("text"),
                             words(F.col("text")).alias("words"),
                             F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit("[^\\x20\\x09-\\x0D]"))).alias("lines")
                             ).withColumn("windows", window_hashes(F.col("words")))
    size = F.size("words").cast("long")
    measured = cut_lineage(split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", size.alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        _sketch(F.col("windows")).alias("sketch"), F.xxhash64("text").alias("whole"),
        F.transform("lines", lambda x: let(_plain(x), lambda p: F.struct(
            F.xxhash64(p).alias("line"), (F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))) + 1).alias("words")))).alias("lines")))

    lines = measured.select("row", "whole", "host", F.explode("lines").alias("x")).select(
        "row", "whole", "x.line", "x.words", F.xxhash64("host", F.col("host").isNull(), "x.line").alias("place"))
    # Few lines are in many texts at all; only for these it matters which texts are near copies.
    often = cut_lineage(lines.select("place", "whole").distinct().groupBy("place").agg(F.count("*").alias("n"))
                        .where(F.col("n") > max_documents).select("place"))
    found = cut_lineage(lines.join(often, "place"))
    carriers = cut_lineage(found.select("place", "whole").distinct())
    copies = near_copies(measured.select("whole", "sketch").dropDuplicates(["whole"]).join(
        carriers.select("whole").distinct(), "whole"))
    shared = cut_lineage(carriers.join(copies, "whole", "left").select("place", F.coalesce("family", "whole").alias("family"))
                         .distinct().groupBy("place").agg(F.count("*").alias("n"))
                         .where(F.col("n") > max_documents).select("place"))
    lost = found.join(shared, "place").groupBy("row").agg(
        F.sum("words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines"))
    left = F.col("n_words") - F.col("n_shared_words")
    return (measured.drop("lines", "sketch", "whole", "host").join(lost, "row", "left")
            .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < least_words)
                        | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20))
            .withColumn("kept", ~F.col("base_failed") & (left >= least_words) & (left >= F.col("n_words") * least_share))
            .drop("row"))


def without_poor_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that are kept, without the lines they share with many others.

    All columns are returned; ``n_chars`` follows the new text where there is such a
    column. Rows without ``doc_id`` can't be told apart and stay as they are.
    """
    verdict = measure_documents(documents.where("doc_id IS NOT NULL"), **options).groupBy("doc_id").agg(
        F.min("kept").alias("_kept"), F.flatten(F.collect_list("shared_lines")).alias("_shared"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_shared", _line_hash(x)))
    text = F.when(F.size("_shared") > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    joined = documents.join(verdict, "doc_id", "left").where(F.coalesce("_kept", F.lit(True))).withColumn("text", text)
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(F.size("_shared") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(documents.columns)


def document_quality(spark, tables_root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_documents(spark.read.parquet(f"{tables_root}/documents.parquet")).drop("shared_lines")
