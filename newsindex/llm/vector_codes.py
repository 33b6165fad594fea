"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The nearest entry is found in whole numbers on Walsh-Hadamard transforms. The transform
keeps distances up to a fixed factor and gathers what smooth parts have in common in the
coefficients of low sequency, those with the fewest changes of sign. Squared differences are
added up in that order, and an entry is out as soon as its sum exceeds the whole distance of
one that is known. Sums never shrink, so the entry that is left is the nearest one exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsindex.llm.vectors import unpacked, whole_vectors
from newsindex.operators.skew import join_spread
from newsindex.session import cut_lineage

#: Vectors compared at once; bounds the memory of a task.
_BLOCK = 256
#: Coefficients added before entries drop out, and the share of entries from which on
#: it takes less time to go through all of them than to pick out those that are left.
_STEP, _MANY = 4, 1 / 6


def walsh_transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    size = 1 << max(0, values.shape[1] - 1).bit_length()
    out = np.zeros((len(values), size), np.int64)
    out[:, :values.shape[1]] = values
    half = 1
    while half < size:
        pairs = out.reshape(len(values), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(values), size)
        half *= 2
    bits = size.bit_length() - 1
    gray = np.arange(size) ^ (np.arange(size) >> 1)
    order = sum(((gray >> b) & 1) << (bits - 1 - b) for b in range(bits)) if bits else gray
    return out[:, order]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance; both come transformed.

    The smaller number wins a tie.
    """
    size = parts.shape[1]
    best, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), _BLOCK):
        part = parts[at:at + _BLOCK]
        sums = np.zeros((len(part), len(entries)), np.int64)
        known = np.full(len(part), np.iinfo(np.int64).max)
        done = 0
        while done < size:
            for c in range(done, min(done + _STEP, size)):
                off = part[:, c, None] - entries[:, c]
                off *= off
                sums += off
            done += _STEP
            off = part - entries[sums.argmin(axis=1)]
            known = np.minimum(known, (off * off).sum(axis=1))
            racing = sums <= known[:, None]
            if np.count_nonzero(racing) < _MANY * racing.size:
                break
        row, entry = np.nonzero(racing)
        left = sums[row, entry]
        for c in range(done, size, _STEP):
            off = part[row, c:c + _STEP] - entries[entry, c:c + _STEP]
            left = left + (off * off).sum(axis=1)
            still = left <= known[row]
            row, entry, left = row[still], entry[still], left[still]
        order = np.lexsort((entry, left, row))  # every row has an entry left, the known one at least
        first = order[np.r_[True, np.diff(row[order]) > 0]]
        best[at:at + _BLOCK], least[at:at + _BLOCK] = entry[first], left[first] // size
    return best, least


def _encoded(batch: pa.RecordBatch, books: np.ndarray, transformed: list[np.ndarray]):
    """The batch's vectors by part, and entry and distance of each part."""
    parts, _, width = books.shape
    vectors = unpacked(batch.column("vector"), parts * width).reshape(-1, parts, width)
    found = [nearest_entries(walsh_transform(vectors[:, p]), transformed[p]) for p in range(parts)]
    return vectors, *(np.stack(x, axis=1) for x in zip(*found))


def _sums(books: np.ndarray):
    """Sum of each component over the parts nearest to an entry; their number stands after the last one."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transformed, total = list(map(walsh_transform, books)), np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            vectors, codes, _ = _encoded(batch, books, transformed)
            for p in range(parts):
                np.add.at(total[p], codes[:, p], np.column_stack([vectors[:, p], np.ones(len(vectors), np.int64)]))
        at = np.flatnonzero(np.repeat(total[:, :, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])
    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transformed = list(map(walsh_transform, books))
        for batch in batches:
            _, codes, errors = _encoded(batch, books, transformed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string()),
                 pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, column: str = "embedding", label: str = "label", dimensions: int = 64,
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Code of every vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    Components count as ``floor(scale * x)``, and vectors are cut into equal ``parts``. The parts
    of the vectors with the smallest ids are the first ``entries``, 256 at most. In each round an
    entry becomes the floored mean of the parts nearest to it; unused ones stay. ``code`` has two hex
    digits for each part. ``error`` is the sum of the squared distances, ``label_error`` that of
    all vectors with the same ``label``, null being one. ``codebooks_sha256`` is the
    digest of all components of all entries, joined by commas.

    Vectors of other than ``dimensions`` components are left out, and so are those with a
    component that is null, not finite, or so large that distances exceed 64 bits (beyond 65,535 at
    the default sizes and scale). Repeated rows count each. Rows without ``vec_id`` come after all others. With few
    vectors there are as few entries, and without any the result is empty. Other columns are ignored.
    """
    if dimensions % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the dimensions, and there can be 1 to 256 entries")
    width = dimensions // parts
    limit = (1 << 30 >> (width - 1).bit_length()) - 1
    # Labels of any kind as text, which is empty for null only.
    named = F.coalesce(F.concat(F.lit("="), F.col(label).cast("string")), F.lit(""))
    kept = cut_lineage(whole_vectors(vectors.select(
        F.col("vec_id").cast("long"), named.alias("label"), F.col(column).alias("vector")), "vector", dimensions, scale, limit))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    start = unpacked(first.column("vector").combine_chunks(), dimensions)
    books = start.reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(start) else 0):
        # One number for each entry and component, whatever the number of vectors.
        sums = kept.mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(parts * len(start) * (width + 1), np.int64)
        total[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
        total = total.reshape(parts, len(start), width + 1)
        books = np.where(total[:, :, -1:] > 0, total[:, :, :-1] // np.maximum(total[:, :, -1:], 1), books)
    coded = cut_lineage(kept.mapInArrow(_codes(books), "vec_id long, label string, code string, error long"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_spread(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark, tables_root: str) -> DataFrame:
    """Code of every embedding, with its error."""
    return compress_vectors(spark.read.parquet(f"{tables_root}/embeddings.parquet"))
