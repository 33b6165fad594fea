"""Words of a text, as Spark expressions and as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The NumPy side works on UTF-8 bytes, where all
of these are single bytes that never occur inside another character, so a
whole text is split and hashed with a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GAP_PATTERN = r"[\x20\x09-\x0D]+"

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that separate words when punctuation and case are to be ignored.
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Longest stretch of text hashed at once; bounds the memory for very long texts.
_STRETCH = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN), "")


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _PowerTable:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 1 << 64), None, None

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.up is None or len(self.up) < n:
            size = max(n, 1 << 14)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_CHAR_POWERS, _WORD_POWERS = _PowerTable(_BASE), _PowerTable(_STEP)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, another for each salt."""
    h = h + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spans(data: np.ndarray, gaps: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span that depends on its bytes only."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        if ends[i] - at > _STRETCH:
            digest = blake2b(data[at:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        j = int(np.searchsorted(ends, at + _STRETCH, side="right"))
        up, down = _CHAR_POWERS.upto(int(ends[j - 1] - at) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum((data[at:ends[j - 1]].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        first, last = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((sums[last] - sums[first]) * down[first])
        i = j
    return out


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, case and punctuation included."""
    data = np.frombuffer(text, np.uint8)
    return hash_spans(data, *spans(data))


def plain_word_hashes(text: bytes) -> np.ndarray:
    """A hash of each run of letters and digits, A-Z taken as a-z."""
    return hash_spans(*plain_words(text))


def plain_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with A-Z as a-z, and start and end of each run of letters and digits."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    return data, *spans(data, _NOT_ALPHANUMERIC)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by the position of the first."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.empty(len(hashes) - n + 1, np.uint64)
    for at in range(0, len(out), _STRETCH):
        part = hashes[at:at + _STRETCH + n - 1]
        up, down = _WORD_POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:-1], out=sums[1:])
        out[at:at + _STRETCH] = mix((sums[n:] - sums[:-n]) * down[:len(part) - n + 1], n)
    return out


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return hashes.view(np.int64)


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; none for a null."""
    return (x.as_py() or b"" for x in batch.column(column).cast(pa.binary()))


def flat(ids: list, parts: list[np.ndarray], dtype=np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Ids repeated for each value of their part, next to the values in one array."""
    if not parts:
        return np.empty(0, np.int64), np.empty(0, dtype)
    return np.repeat(np.array(ids, np.int64), [len(p) for p in parts]), np.concatenate(parts)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of longs for each array."""
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group, one group at a time, from rows sorted by integer keys."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        edges = [0, *np.flatnonzero(new), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            key = tuple(v[start] for v in values)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)
