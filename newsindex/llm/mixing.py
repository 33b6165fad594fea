"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies such that the words taken
from each source meet its target, while the rates of documents stay as close as they
can, in relative entropy, to the rate of the mixture as a whole. The solution tilts
the common odds of a copy exponentially by the document's size times a multiplier of
its source. So few documents change their rate much: where a source has to shrink,
long ones go first, and where it has to grow, they are the first to be repeated.

The multipliers solve the convex dual. One pass over the documents adds up the words of
each source by size, rounded down to steps of 4%; Newton iterations on these sums find the
multipliers of all sources side by side. Rates are then rounded to whole copies so that the
documents that get one more add up to what the source still lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsindex.llm.texts import let, words
from newsindex.session import cut_lineage

#: Buckets of turns for each doubling. However far the edge lies, its bucket has few documents.
_BUCKETS = 256
#: Steps of the size for each doubling.
_STEPS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source from ``source, source_size``.

    Sources in the order of their names, null last, have the ``weights`` in turn. They
    share ``share`` times all words by weight; none gets over ``most`` times its own,
    and what exceeds that goes to the others by weight. One small row a source.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(order - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    full = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    # With the sources that fill up first left out, the others share the rest by weight.
    rest = F.sum("source_size").over(everything) * share - F.sum(limit).over(full) + limit
    level = rest / (F.sum("weight").over(everything) - F.sum("weight").over(full) + F.col("weight"))
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def _multiplier(bins: Column, wanted: Column, odds: float, steps: int = 60) -> Column:
    """The multiplier at which a source's tilted words are ``wanted``, by Newton's method.

    ``bins`` has the words and the rounded size of documents of like size. A step that
    leaves the interval known to hold the solution is replaced by its middle.
    """
    def step(state: Column) -> Column:
        at = state["at"]
        sums = F.aggregate(bins, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), lambda sums, x: let(
            _tilted(at, x["near"], odds), lambda p: F.struct(
                (sums["words"] + x["words"] * p).alias("words"),
                (sums["slope"] + x["words"] * x["near"] * p * (1 - p)).alias("slope"))))

        def moved(s: Column) -> Column:
            low = F.when(s["words"] < wanted, at).otherwise(state["low"])
            high = F.when(s["words"] < wanted, state["high"]).otherwise(at)
            newton = at - F.try_divide(s["words"] - wanted, s["slope"])
            return F.struct(F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("at"),
                            low.alias("low"), high.alias("high"))
        return let(sums, moved)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, lambda state, _: let(state, step))["at"]


def _tilted(multiplier: Column, size: Column, odds: float) -> Column:
    """Share of the most copies that a document gets."""
    return 1 / (1 + F.exp(-multiplier * size) / odds)


def _document_rates(sized: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Copies wanted of documents by source and size: ``of, near_bin, source_size, target, words, rate``."""
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("words")).withColumn(
        "near", F.pow(F.lit(2.0), F.col("bin") / _STEPS))
    # A few hundred bins a source, whatever its number of documents.
    sources = bins.groupBy("source").agg(F.sum("words").alias("source_size"), F.collect_list(
        F.struct("bin", "words", "near")).alias("bins"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    part = min(share / most, 1 - 1e-9)
    odds = part / (1 - part)
    solved = cut_lineage(sources.drop("source_size").withColumnRenamed("source", "of").join(
        targets, F.col("source").eqNullSafe(F.col("of"))).drop("source").withColumn(
        "multiplier", _multiplier(F.col("bins"), F.col("target") / most, odds)))
    rate = F.when(F.col("x.bin") < 0, 0.0).when(F.col("target") >= F.col("source_size") * most, float(most)).otherwise(
        most * _tilted(F.col("multiplier"), F.col("x.near"), odds))
    return cut_lineage(solved.withColumn("x", F.explode("bins")).select(
        "of", F.col("x.bin").alias("near_bin"), "source_size", "target", "x.words", rate.alias("rate")))


def _mixture(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Copies of each ``row``; see ``mix_sources``."""
    sized = cut_lineage(documents.select(
        "row", "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
        .withColumn("bin", F.when(F.col("size") > 0, F.floor(F.log2("size") * _STEPS)).otherwise(-1)))
    rates = _document_rates(sized, weights, share, most)
    whole = F.floor(F.col("rate") + 1e-9)
    part = F.col("rate") - F.col("whole")
    draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    here = F.col("source").eqNullSafe(F.col("of"))
    placed = cut_lineage(sized.join(rates.drop("words"), here & (F.col("bin") == F.col("near_bin"))).drop("of", "bin", "near_bin")
                         .withColumn("whole", whole).withColumn("turn", F.when(part > 1e-9, draw / part)))
    lacks = rates.groupBy("of").agg((F.first("target") - F.sum(F.col("words") * whole)).alias("lacks"))

    # One more copy for the documents whose turn comes first; a random number over the part
    # of a copy that is wanted gives each its chance. Whole buckets of turns are taken by
    # their sums, then single documents in the bucket where the sum is met.
    bucket = F.floor(F.log2("turn") * _BUCKETS)
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    sums = placed.where("turn IS NOT NULL").groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    edge = cut_lineage(sums.withColumn("upto", F.sum("words").over(by_bucket)).join(lacks, here)
                       .where(F.col("upto") > F.col("lacks")).groupBy("of").agg(
        F.first("lacks").alias("lacks"), F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("edge")))
    turns = placed.join(edge, here, "left").drop("of")
    within = Window.partitionBy("source").orderBy("turn", "doc_id", "row")
    edge_rows = turns.where(bucket == F.col("edge.bucket")).withColumn(
        "upto", F.col("edge.before") + F.sum("size").over(within)).select("row", (F.col("upto") <= F.col("lacks")).alias("in_edge"))
    more = F.coalesce("in_edge", F.col("turn").isNotNull() & (F.col("edge").isNull() | (bucket < F.col("edge.bucket"))))
    chosen = cut_lineage(turns.join(edge_rows, "row", "left").withColumn("copies", F.col("whole") + more.cast("long"))
                         .drop("edge", "in_edge", "turn", "whole", "lacks"))
    for _ in range(2):  # the document that comes closest to what is still missing
        gaps = chosen.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        gaps = gaps.withColumnRenamed("source", "of")
        best = chosen.where((F.col("copies") < most) & (F.col("size") > 0)).join(gaps, here).where("size < 2 * gap").groupBy(
            "source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "doc_id", "row")).alias("best"))
        chosen = cut_lineage(chosen.join(best.select(F.col("best.row").alias("row"), F.lit(1).alias("add")), "row", "left")
                             .withColumn("copies", F.col("copies") + F.coalesce("add", F.lit(0))).drop("add"))
    return chosen.withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2) -> DataFrame:
    """Copies of each document in the mixture.

    Returns ``doc_id, size, source, source_size, target, rate, copies, taken``, where
    ``size`` is the number of words and ``taken`` is ``size`` times ``copies``.

    There is one output row for each input row; rows with the same id and size are
    copied or left together only by chance of their order. Null and empty texts have
    size 0 and no copies. Documents without a source form one of their own, the last.
    The choice depends on the rows alone, so reruns agree, but for equal rows, which
    are alike anyway. Other columns are ignored.
    """
    return _mixture(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), weights, share, most).select(
        "doc_id", "size", "source", "source_size", "target", "rate", "copies", "taken")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mixture, all columns, with the number of their ``copies``.

    ``copies`` stands last, or replaces a column of that name. Every row has copies of its own,
    also repeated ones and those without ``doc_id``; rows with none, such as empty texts, are left out.
    """
    stored = cut_lineage(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    copies = _mixture(stored.select("row", "document.doc_id", "document.source", "document.text"), **options).where(
        "copies > 0").select("row", "copies")
    others = [c for c in documents.columns if c.lower() != "copies"]
    mixed = stored.join(copies, "row").select(*(F.col(f"document.`{c}`") for c in others), "copies")
    return mixed.select(*documents.columns) if len(others) < len(documents.columns) else mixed


def document_mixture(spark, tables_root: str) -> DataFrame:
    """Words the mixture takes of every document."""
    return mix_sources(spark.read.parquet(f"{tables_root}/documents.parquet")).drop("source")
