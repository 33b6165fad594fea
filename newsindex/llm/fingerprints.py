"""Near duplicates by SimHash: fingerprints that differ in two bits or fewer.

A fingerprint of 64 bits is cut into two segments. Of two fingerprints that differ in at
most two bits, one segment differs in at most one. So every segment is indexed as it is,
and looked up by its variants: the segment itself, and with a wildcard at each of its
bits in turn. An equality join of variants and segments brings each such pair together,
and the pair is verified on all 64 bits within the join.

A segment that very many fingerprints share would make them all meet. These lookups are
cut once more by the same rule: of the other segment's halves, one differs in at most one
bit. What still meets then agrees in 46 bits.

Equal fingerprints are one from the start, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsindex.llm.texts import byte_texts
from newsindex.operators.graph import connected_components
from newsindex.operators.skew import join_spread
from newsindex.session import cut_lineage

#: Bits by which linked fingerprints may differ; two segments serve up to three.
DISTANCE = 2
#: Fingerprints that may share a segment before lookups of it are cut once more.
CROWD = 1000
#: Shingles hashed at once; bounds the memory for very long texts.
_STRETCH = 1 << 16
_SEED = 42


def fingerprint(text: bytes, n: int = 3) -> int:
    """SimHash of the ``n``-word shingles of a text, A-Z taken as a-z; 0 without words.

    A bit is set if it is set in over half the XXH64 hashes of the shingles, repeats
    included. A text of fewer words is a single shingle.
    """
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    n = min(n, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][:len(words) - n + 1].tolist()
    ends = ends[n - 1:].tolist()
    total = np.zeros(64, np.int64)
    for at in range(0, len(starts), _STRETCH):
        hashes = np.array([xxh64_intdigest(line[a:b], _SEED) for a, b in zip(
            starts[at:at + _STRETCH], ends[at:at + _STRETCH])], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, n) for t in byte_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])
    return run


def _part(value: Column, number: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, number * bits).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def _variants(part: Column, bits: int) -> Column:
    """The part itself, and with a wildcard at each bit: the value that differs there."""
    return F.array(part, *(part.bitwiseXOR(F.lit(1 << i).cast("long")) for i in range(bits)))


def _numbered(values: Column, number: int, names: tuple[str, str]) -> Column:
    """The number of a part beside each of its values."""
    return F.transform(values, lambda v: F.struct(F.lit(number).alias(names[0]), v.alias(names[1])))


def _lookups(value: Column, number: int) -> Column:
    """Where a fingerprint looks for others by a segment. If one bit differs, the one that has it set looks."""
    own = _part(value, number, 32)
    return _numbered(F.filter(_variants(own, 32), lambda v: v <= own), number, ("segment", "value"))


def _differ_little(a: str, b: str) -> Column:
    return (F.col(a) != F.col(b)) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= DISTANCE)


def linked_fingerprints(fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs of different fingerprints at most two bits apart: ``src, dst``.

    ``fingerprints`` has each ``fingerprint`` once and should be a stored table or a
    checkpoint. A pair may come more than once, either way round.
    """
    own, place, finer = F.col("fingerprint"), ["segment", "value"], ["half", "rest"]
    segments = fingerprints.select(own.alias("src"), F.explode(F.concat(*(
        _numbered(F.array(_part(own, s, 32)), s, ("segment", "value")) for s in (0, 1)))).alias("x")).select("src", "x.*")
    lookups = fingerprints.select(own.alias("dst"), F.explode(F.concat(
        *(_lookups(own, s) for s in (0, 1)))).alias("x")).select("dst", "x.*")
    crowded = cut_lineage(segments.groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") > crowd).select(*place))
    few = segments.join(crowded, place, "left_anti").join(lookups, place).where(_differ_little("src", "dst"))

    def half(of: str, number: int) -> Column:
        """A half of the segment that the lookup doesn't go by."""
        return _part(F.when(F.col("segment") == 0, _part(F.col(of), 1, 32)).otherwise(_part(F.col(of), 0, 32)), number, 16)
    halves = segments.join(crowded, place, "left_semi").select("src", *place, F.explode(F.concat(
        *(_numbered(F.array(half("src", h)), h, ("half", "rest")) for h in (0, 1)))).alias("y")).select("src", *place, "y.*")
    cut = lookups.join(crowded, place, "left_semi").select("dst", *place, F.explode(F.concat(
        *(_numbered(_variants(half("dst", h), 16), h, ("half", "rest")) for h in (0, 1)))).alias("y")).select("dst", *place, "y.*")
    many = halves.join(cut, [*place, *finer]).where(_differ_little("src", "dst"))
    return few.select("src", "dst").unionByName(many.select("src", "dst"))


def near_duplicates_by_fingerprint(documents: DataFrame, n: int = 3) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints, of shingles of ``n`` words, differ in two
    bits or fewer. A component holds all documents that hang together by links;
    ``component_id`` is its smallest ``doc_id``. ``fingerprint`` has 16 lowercase hex digits.

    There is one output row for each input row. Texts without words, null and empty ones
    included, have fingerprint 0 and are linked like any other. Rows without ``doc_id`` take
    part in links, but never name a component; one of such rows alone has none. Repeated rows
    are copies of each other. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    profiles = cut_lineage(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _fingerprints(n), "doc_id long, fingerprint long"))
    different = cut_lineage(profiles.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    links = cut_lineage(linked_fingerprints(different.select("fingerprint")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(linked, links).withColumnRenamed("id", "fingerprint")
    members = cut_lineage(different.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = cut_lineage(join_spread(members, smallest, "component").select("fingerprint", "component_id"))
    return join_spread(profiles, named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark, tables_root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates_by_fingerprint(spark.read.parquet(f"{tables_root}/documents.parquet"))
