"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Documents with equal n-gram sets are folded into one set first. MinHash
signatures are cut into bands; sets that agree on a whole band share a bucket,
and the band and row counts are chosen so that a pair at the wanted similarity
meets in at least one bucket with the wanted probability. All pairs of a
bucket are then compared on their full n-gram sets.

Work is spread by bucket. A large bucket is dealt into blocks of bounded size
and every pair of blocks is a unit of work of its own, so one group of copies
never has to fit into one task. A unit returns, for each set, how many
documents it is linked to and the smallest set it hangs together with, never
the pairs themselves; a pair that meets in several buckets counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsindex.llm.texts import (byte_texts, gram_hashes, lists, mix, signed, sorted_groups,
                                 word_hashes)
from newsindex.operators.graph import connected_components
from newsindex.operators.skew import join_spread
from newsindex.session import cut_lineage

#: Largest block of a bucket, in sets and in n-grams.
BLOCK_SETS, BLOCK_GRAMS = 1024, 1 << 20


def choose_bands(similarity: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows a band that let a pair at ``similarity`` meet with chance ``recall``.

    The longest bands that ``max_hashes`` allows are taken: they bring the
    fewest unlike documents together.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        met = similarity ** rows
        bands = 1 if met >= 1 else math.ceil(math.log1p(-recall) / math.log1p(-met))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes are too few for recall {recall} at {similarity}")
    return best


def _gram_set(text: bytes, n: int) -> np.ndarray:
    """Distinct word n-grams; a shorter text counts as one n-gram, one without words has none."""
    hashes = word_hashes(text)
    return np.unique(gram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def _set_id(grams: np.ndarray) -> int:
    return int(signed(mix(np.sum(mix(grams, 3), keepdims=True), len(grams)))[0])


def _band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    factors = mix(np.arange(bands * rows, dtype=np.uint64), 5)
    factors = (factors >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    short = (mix(grams, 7) >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * factors).min(axis=1), out=least)
    return signed(gram_hashes(mix(least.astype(np.uint64)), rows)[::rows])


def _signatures(n: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, keys = [], [], []
            for text in byte_texts(batch):
                grams = _gram_set(text, n)
                sizes.append(len(grams))
                sets.append(_set_id(grams))
                keys.append(_band_keys(grams, bands, rows) if len(grams) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()),
                 lists(keys)], ["doc_id", "set_id", "n_grams", "keys"])
    return run


def _unit_rows(n: int, bands: int, rows: int):
    """One row for each set and unit of work that it takes part in, with the n-grams."""
    schema = pa.schema([("band", pa.int32()), ("key", pa.int64()), ("low", pa.int32()),
                        ("high", pa.int32()), ("block", pa.int32()), ("set_id", pa.int64()),
                        ("copies", pa.int64()), ("keys", pa.binary()), ("grams", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            rest = zip(batch.column("set_id").to_pylist(), batch.column("copies").to_pylist(),
                       batch.column("units").to_pylist(), byte_texts(batch))
            for set_id, copies, units, text in rest:
                grams = _gram_set(text, n)
                if _set_id(grams) != set_id:
                    continue  # another text under the same document id
                packed, keys = grams.tobytes(), _band_keys(grams, bands, rows).tobytes()
                for u in units:
                    held.append({**u, "set_id": set_id, "copies": copies, "keys": keys,
                                 "grams": packed})
                    size += len(packed)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)
    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = found > 1
    place = np.cumsum(often) - 1
    keep = often[code]
    owner, code = owner[keep], place[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for at in range(0, int(often.sum()), width):
        a, b = np.searchsorted(code, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], code[a:b] - at] = 1
        total += has @ has.T
    return total


def _compare(similarity: float):
    def unit(rows: pa.Table) -> dict[str, np.ndarray] | None:
        ids, first = np.unique(rows["set_id"].to_numpy(), return_index=True)
        if len(ids) < 2:
            return None
        band, low, high = (rows[k][0].as_py() for k in ("band", "low", "high"))
        rows = rows.take(first)
        sets = [np.frombuffer(x, np.uint64) for x in rows["grams"].to_pylist()]
        size = np.array([len(s) for s in sets], np.float64)
        shared = _shared(sets)
        linked = shared >= similarity * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if low != high:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        if not linked.any():
            return None
        keys = np.array([np.frombuffer(x, np.int64) for x in rows["keys"].to_pylist()])
        for earlier in range(band):
            linked &= keys[:, earlier][:, None] != keys[:, earlier]
        links = linked @ rows["copies"].to_numpy()
        root = np.arange(len(ids))
        while True:
            least = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
            if (least == root).all():
                break
            root = least
        own = links > 0
        return {"set_id": ids[own], "root": ids[root[own]], "links": links[own]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, ["band", "key", "low", "high"]):
            if found := unit(rows):
                yield pa.RecordBatch.from_pydict(found)
    return run


def near_duplicates(documents: DataFrame, similarity: float = 0.8, n: int = 5,
                    recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document: ``doc_id, class_id, n_links``.

    Two documents are linked if the Jaccard similarity of their sets of word
    ``n``-grams is ``similarity`` or more. A class holds all documents that hang
    together by links; ``class_id`` is its smallest ``doc_id``. ``n_links``
    counts the other documents linked to this one, exact copies included. A
    linked pair at the very threshold is found with chance ``recall``, a more
    similar one with a higher chance.

    There is one output row for each input row. A text of fewer than ``n``
    words counts as a single n-gram; one without words (null and empty texts
    included) has no links. A row without ``doc_id`` is classed with its exact
    copies only. Repeated rows are copies of each other. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = cut_lineage(documents.mapInArrow(
        _signatures(n, bands, rows), "doc_id long, set_id long, n_grams long, keys array<long>"))
    sets = cut_lineage(profiles.where("n_grams > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("keys").alias("keys")))

    entries = sets.select("set_id", "doc_id", "copies", "n_grams",
                          F.posexplode("keys").alias("band", "key"))
    # Buckets that hold the very same sets bring nothing new: the first band's stands for all.
    buckets = cut_lineage(
        entries.groupBy("band", "key").agg(
            F.count("*").alias("n"), F.sum("n_grams").alias("grams"),
            F.bit_xor(F.xxhash64("set_id")).alias("members"))
        .where("n > 1").groupBy("members", "n", "grams").agg(F.min(F.struct("band", "key")).alias("b"))
        .select("b.band", "b.key", F.greatest(
            F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    units = (entries.join(buckets, ["band", "key"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("doc_id", "set_id", "copies").agg(F.collect_list(F.struct(
                 "band", "key", F.least("block", "other").alias("low"),
                 F.greatest("block", "other").alias("high"), "block")).alias("units")))
    unit = ["band", "key", "low", "high"]
    found = cut_lineage(
        documents.join(units, "doc_id").select("set_id", "copies", "units", "text").mapInArrow(
            _unit_rows(n, bands, rows), "band int, key long, low int, high int, block int, "
            "set_id long, copies long, keys binary, grams binary")
        .repartition(*unit).sortWithinPartitions(*unit)
        .mapInArrow(_compare(similarity), "set_id long, root long, links long"))

    linked = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    parts = connected_components(
        found.select(F.col("set_id").alias("id")).distinct(),
        found.where("set_id != root").select(F.col("set_id").alias("src"), F.col("root").alias("dst")))
    members = cut_lineage(sets.select("set_id", "doc_id", "copies").join(linked, "set_id", "left")
                          .join(parts.withColumnRenamed("id", "set_id"), "set_id", "left")
                          .withColumn("component", F.coalesce("component", "set_id")))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = cut_lineage(join_spread(members, smallest, "component").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # One text may have very many copies, and very many texts may have no words.
    return join_spread(profiles.where("n_grams > 0"), classes, "set_id").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links").unionByName(
        profiles.where("n_grams = 0").select(
            "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate class, all columns."""
    kept = near_duplicates(documents, **options).where("doc_id = class_id").select("doc_id").distinct()
    unnamed = documents.where("doc_id IS NULL")
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(unnamed)


def document_classes(spark, tables_root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_root}/documents.parquet"))
