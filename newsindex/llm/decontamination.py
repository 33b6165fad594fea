"""Benchmark passages inside training documents, found by greedy string tiling.

1. The word ``n``-grams of all test items go into a Bloom filter of fixed size,
   which lets each task pass over documents that share none. The n-grams that
   get through are joined with those of the items, whatever their number, and
   give the (document, item) pairs that share a seed.
2. Each pair is tiled: the longest match of unmarked words is marked in both
   texts, again and again, until none of ``n`` words is left. Matches are grown
   from equal Karp-Rabin hashes of ``n`` words.
3. The share of an item's words under tiles is its coverage. Tiles may stand in
   any order, so passages that were cut up and rearranged count in full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsindex.llm.texts import byte_texts, gram_hashes, lists, plain_word_hashes, signed
from newsindex.session import cut_lineage

#: Bits of the filter; it never grows, so with very many items it only lets more through.
_FILTER_BITS = 24


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each n-gram."""
    return grams >> np.uint64(64 - _FILTER_BITS), grams & np.uint64((1 << _FILTER_BITS) - 1)


def _item_grams(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [plain_word_hashes(t) for t in byte_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array([h.tobytes() for h in hashes], pa.binary()),
                 lists([np.unique(signed(gram_hashes(h, n))) for h in hashes])],
                ["item_id", "item_words", "grams"])
    return run


def _filter_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch.column("gram").to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.unique(np.concatenate(_slots(grams))).astype(np.int32))], ["slot"])


def _seeded(filled: np.ndarray, n: int):
    """Documents with n-grams that the filter knows, and these n-grams."""
    def has(slot: np.ndarray) -> np.ndarray:
        return (filled[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, seeds = [], [], []
            for i, text in enumerate(byte_texts(batch)):
                hashes = plain_word_hashes(text)
                grams = gram_hashes(hashes, n)
                first, second = _slots(grams)
                grams = grams[has(first)]
                grams = grams[has(_slots(grams)[1])]
                if len(grams):
                    ids.append(batch.column("doc_id")[i].as_py())
                    words.append(hashes.tobytes())
                    seeds.append(np.unique(signed(grams)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(words, pa.binary()), lists(seeds)],
                ["doc_id", "doc_words", "seeds"])
    return run


def tiles(text: np.ndarray, item: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: start in each, and length, longest first."""
    own, other = gram_hashes(text, n), gram_hashes(item, n)
    order = np.argsort(other, kind="stable")
    low = np.searchsorted(other[order], own, side="left")
    count = np.searchsorted(other[order], own, side="right") - low
    i = np.repeat(np.arange(len(own)), count)
    j = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(i))]
    along = np.lexsort((i, i - j))
    i, j = i[along], j[along]
    if not len(i):
        return []
    # Neighbouring seeds on one diagonal belong to one longer match.
    new = np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)]
    begin = np.flatnonzero(new)
    length = np.diff(np.r_[begin, len(i)]) + n - 1
    queue = [(-int(m), int(i[b]), int(j[b])) for b, m in zip(begin, length)]
    heapq.heapify(queue)
    used_text, used_item, found = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    while queue:
        m, a, b = heapq.heappop(queue)
        taken = used_text[a:a - m] | used_item[b:b - m]
        if not taken.any():
            used_text[a:a - m] = used_item[b:b - m] = True
            found.append((a, b, -m))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= n:
                heapq.heappush(queue, (int(start - end), a + int(start), b + int(start)))
    return found


def _tiled(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage, count, longest = [], [], []
            for text, item in zip(batch.column("doc_words"), batch.column("item_words")):
                text, item = (np.frombuffer(x.as_py(), np.uint64) for x in (text, item))
                lengths = [m for _, _, m in tiles(text, item, n)]
                coverage.append(sum(lengths) / len(item))
                count.append(len(lengths))
                longest.append(max(lengths, default=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(coverage, pa.float64()),
                 pa.array(count, pa.int64()), pa.array(longest, pa.int64())],
                ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])
    return run


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, n: int = 5,
                           coverage: float = 0.6) -> DataFrame:
    """Documents that hold test items: ``doc_id, item_id, coverage, n_tiles, longest_tile``.

    One row for each pair in which tiles of ``n`` words or more cover at least
    ``coverage`` of the item's words. Words are runs of letters and digits;
    the case of A-Z and punctuation don't matter.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``n`` words,
    null and empty texts never match. Rows without an id can't be reported and
    are left out; repeated rows give one result. Further columns are ignored.
    """
    items = cut_lineage(benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"), "text").dropDuplicates().mapInArrow(
        _item_grams(n), "item_id long, item_words binary, grams array<long>"))
    grams = items.select("item_id", F.explode("grams").alias("gram")).distinct()
    filled = np.zeros(1 << _FILTER_BITS, bool)
    # At most one number for each bit of the filter.
    slots = grams.select("gram").mapInArrow(_filter_slots, "slot int").distinct().toArrow()
    filled[slots.column("slot").to_numpy()] = True

    seeded = cut_lineage(documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text").mapInArrow(
        _seeded(np.packbits(filled, bitorder="little"), n),
        "doc_id long, doc_words binary, seeds array<long>"))
    pairs = seeded.select("doc_id", F.explode("seeds").alias("gram")).join(grams, "gram").select(
        "doc_id", "item_id").distinct()
    return (pairs.join(seeded.select("doc_id", "doc_words"), "doc_id")
            .join(items.select("item_id", "item_words"), "item_id")
            .mapInArrow(_tiled(n), "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long")
            .where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "n_tiles", "longest_tile")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no test item, all columns; those without an id stay."""
    return documents.join(contaminated_documents(documents, benchmark, **options).select("doc_id").distinct(),
                          "doc_id", "left_anti").select(documents.columns)


def leaked_benchmark_items(spark, tables_root: str) -> DataFrame:
    """Test items that documents hold, with their coverage."""
    return contaminated_documents(spark.read.parquet(f"{tables_root}/documents.parquet"),
                                  spark.read.parquet(f"{tables_root}/benchmark.parquet"))
