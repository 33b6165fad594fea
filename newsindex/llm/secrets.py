"""Secrets in texts: sure finds by pattern, weak ones by what stands near them.

Some strings are secrets by their form alone: assigned passwords and tokens, access
keys and long hexadecimal strings. Others, such as a random-looking string of letters
and digits, mean something only next to the other parts of a credential. Account
names, endpoints and access keys are located too, and a weak candidate is reported
only if one of these stands within ``scope`` characters of it: an interval join of
the candidates with the other parts of the same text.

All matches of a pattern come from two built-in functions: one splits the text at
the matches, the other lists them, and running sums of the lengths give positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsindex.session import cut_lineage

#: What is a secret by itself: kind, pattern, group with the secret, its least length, and
#: a quick test that any text with such a secret passes.
SURE = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 8, r"[:=]"),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA"),
    ("hex", r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
]
#: Random-looking strings of 20 or more characters with a digit, a capital and a small letter. The test is for
#: the other parts of a credential, without which they aren't reported.
WEAK = [("weak", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}",
         0, 20, r"[:=]|AKIA")]
#: Parts that complete a credential.
PARTS = [
    ("account", r"""(?i)\b(user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([^\s"',;]+)""",
     0, 1, r"[:=]"),
    ("endpoint", r"""\b[a-z][a-z0-9+.-]{0,31}://[^\s"'<>]+""", 0, 1, r"://"),
]
#: Code points of a piece in which masks are set.
_PIECE = 4096
_ORDER = [kind for kind, *_ in SURE + WEAK]


def _pieces(text: Column, kind: str, pattern: str, group: int, least: int, test: str) -> Column:
    """For each match: its number, the length before it since the last one, its own, and if it counts.

    Few texts have a match, so only these are split.
    """
    lists = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")]
    if group:
        lists.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    found = F.transform(F.arrays_zip(*lists), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        (F.length(x["value" if group else "match"]) >= least).alias("counts")))
    found = F.filter(found, lambda x: x["length"].isNotNull())  # the text after the last match
    return F.coalesce(F.when(F.regexp_like(text, F.lit(test)) & F.regexp_like(text, F.lit(pattern)), found),
                      F.array().cast("array<struct<kind:string,number:int,gap:int,length:int,counts:boolean>>"))


def _secrets(texts: DataFrame, key: str, scope: int) -> DataFrame:
    """The secrets of each row of ``texts``, beside its ``key``; see ``find_secrets``."""
    text = F.coalesce("text", F.lit(""))
    located = cut_lineage(texts.select(
        F.monotonically_increasing_id().alias("row"), key,
        F.concat(*(_pieces(text, *spec) for spec in SURE + WEAK + PARTS)).alias("pieces")))
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    spans = (located.select("row", F.explode("pieces").alias("p")).select("row", "p.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
             .withColumn("start", F.col("end") - F.col("length")).where("counts")
             .select("row", "kind", "start", "end"))
    spans = cut_lineage(spans)

    sure = spans.where(F.col("kind").isin([k for k, *_ in SURE]))
    weak = spans.where("kind = 'weak'").withColumn("place", F.explode(F.sequence(
        F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    # A long part reaches over several places of the text.
    placed = spans.select(
        F.col("row").alias("in_row"), F.col("kind").alias("part"), F.col("start").alias("from"), F.col("end").alias("to"),
        F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("at"))
    same = (F.col("row") == F.col("in_row")) & (F.col("place") == F.col("at"))
    near = (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
    over = (F.col("from") < F.col("end")) & (F.col("to") > F.col("start"))
    parts = placed.where(F.col("part").isin("account", "endpoint", "access"))
    linked = (weak.join(parts, same & near & ~over, "left_semi").select("row", "kind", "start", "end").distinct()
              .withColumn("place", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
              .join(placed.where(F.col("part").isin([k for k, *_ in SURE])), same & over, "left_anti")
              .groupBy("row", "kind", "start", "end").agg(F.count("*").alias("places"))
              # Free of sure finds at every place that it covers.
              .where(F.col("places") == F.floor(F.col("end") / scope) - F.floor(F.col("start") / scope) + 1).drop("places"))
    rank = F.array_position(F.array(*map(F.lit, _ORDER)), F.col("kind"))
    secrets = sure.unionByName(linked).groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind"))).alias("secrets"))
    listed = F.transform("secrets", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return located.select("row", key).join(secrets, "row", "left").select(
        key, F.coalesce(listed, F.array().cast("array<struct<start:int,end:int,kind:string>>")).alias("secrets"))


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """Secrets of every document: ``doc_id, secrets``.

    ``secrets`` is an array of ``start, end, kind`` in code points from 0, ``end``
    exclusive, sorted by start and then by kind in the order assign, access, hex, weak.
    Spans of different kinds may overlap; a weak one is left out where it overlaps a
    sure one.

    There is one output row for each input row, with an empty array where there is
    nothing to report, as in null and empty texts; repeated rows and rows without
    ``doc_id`` are treated like all others. Other columns are ignored.
    """
    return _secrets(documents, "doc_id", scope)


def _masked(texts: DataFrame, secrets: DataFrame, mask: str) -> DataFrame:
    """``whole, masked`` for the ``texts`` that have secrets; ``whole`` is unique in both.

    Texts are cut into pieces of equal length, so that a position is found without going
    through a long text again for each of its secrets.
    """
    spans = secrets.select("whole", F.explode("secrets").alias("s")).select("whole", "s.start", "s.end")
    so_far = Window.partitionBy("whole").orderBy("start", "end")
    reach = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    # Overlapping secrets become one span.
    spans = (spans.withColumn("new", (F.coalesce(reach, F.lit(-1)) < F.col("start")).cast("int"))
             .withColumn("number", F.sum("new").over(so_far)).groupBy("whole", "number").agg(
                 F.min("start").alias("start"), F.max("end").alias("end")))
    piece = F.explode(F.sequence(F.floor(F.col("start") / _PIECE), F.floor((F.col("end") - 1) / _PIECE))).alias("piece")
    at = F.col("piece") * _PIECE
    gone = spans.select("whole", "start", "end", piece).groupBy("whole", "piece").agg(F.sort_array(F.collect_list(F.struct(
        F.greatest(F.col("start") - at, F.lit(0)).cast("int").alias("from"), F.least(F.col("end") - at, F.lit(_PIECE)).cast("int").alias("to"),
        (F.col("start") >= at).alias("first")))).alias("gone"))
    pieces = texts.join(secrets.select("whole"), "whole", "left_semi").select("whole", F.posexplode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))).alias("piece", "text"))
    kept = F.transform("gone", lambda x, i: F.concat(
        F.substring(F.col("text"), F.coalesce(F.get("gone", i - 1)["to"], F.lit(0)) + 1, x["from"] - F.coalesce(F.get("gone", i - 1)["to"], F.lit(0))),
        F.when(x["first"], mask).otherwise("")))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.concat(
        F.array_join(kept, ""), F.substring(F.col("text"), F.element_at("gone", -1)["to"] + 1, F.lit(_PIECE))))
    return pieces.join(gone, ["whole", "piece"], "left").groupBy("whole").agg(
        F.sort_array(F.collect_list(F.struct("piece", text.alias("text")))).alias("pieces")).select(
        "whole", F.array_join(F.col("pieces.text"), "").alias("masked"))


def without_secrets(documents: DataFrame, mask: str = "[secret]", scope: int = 200) -> DataFrame:
    """The documents with ``mask`` in place of each secret, all columns.

    Overlapping and adjoining secrets give one mask. ``n_chars`` follows the new text where
    there is such a column. What is masked depends on the text alone, so repeated rows and rows
    without ``doc_id`` are masked like all others. Null texts stay null.
    """
    # A text is known by its digest, whatever else its rows hold.
    whole = F.sha2("text", 256)
    texts = cut_lineage(documents.where(F.regexp_like("text", F.lit("|".join(test for *_, test in SURE + WEAK)))).select(
        whole.alias("whole"), "text").dropDuplicates(["whole"]))
    found = cut_lineage(_secrets(texts, "whole", scope).where(F.size("secrets") > 0))
    masked = _masked(texts, found, mask).select(F.col("whole").alias("_whole"), F.col("masked").alias("_masked"))
    own = {"text": F.coalesce("_masked", "text").alias("text"),
           "n_chars": F.when(F.col("_masked").isNotNull(), F.length("_masked").cast("long")).otherwise(F.col("n_chars")).alias("n_chars")
           if "n_chars" in documents.columns else None}
    return documents.join(masked, whole == F.col("_whole"), "left").select(*(own.get(c, F.col(f"`{c}`")) for c in documents.columns))


def document_secrets(spark, tables_root: str) -> DataFrame:
    """Number of sure finds by kind, a digest of them, and all spans of every document."""
    found = find_secrets(spark.read.parquet(f"{tables_root}/documents.parquet"))
    sure = F.filter("secrets", lambda x: x["kind"] != "weak")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in SURE),
        F.sha2(joined(sure), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
