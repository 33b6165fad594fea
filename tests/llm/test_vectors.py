"""Fingerprints, clusters and codes against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from newsindex.llm.fingerprints import fingerprint, linked_fingerprints, near_duplicates_by_fingerprint
from newsindex.llm.vector_clusters import Bisectors, cluster_vectors
from newsindex.llm.vector_codes import compress_vectors, nearest_entries, walsh_transform


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """Smallest id reachable from each, by comparing all pairs."""
    label = dict.fromkeys(prints)
    for i in sorted(prints):
        queue = [i] if label[i] is None else []
        while queue:
            j = queue.pop()
            if label[j] is None:
                label[j] = i
                queue += [k for k in prints if label[k] is None and (prints[j] ^ prints[k]).bit_count() <= distance]
    return label


def test_documents_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = ["Ab", "cd", "EF", "é x", "gh", "ij", "#1", "kl", "ßm", "no"]
    base = [[draw.choice(words) + str(draw.randint(0, 99)) for _ in range(120)] for _ in range(8)]
    texts = [None, "", " \t\n", "one", "ONE", "one\x0btwo", "a b c", "a  b\rc", "x y z " * 50]
    for i in range(120):
        w = list(draw.choice(base))
        for _ in range(draw.randint(0, 2)):
            w[draw.randrange(len(w))] = "changed" + str(draw.randint(0, 9))
        texts.append(" ".join(w))
    rows = [(i * 7 % 1000, t, "z", 1) for i, t in enumerate(texts)]
    got = near_duplicates_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, component string, fingerprint int")).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints
    assert all(len(r["fingerprint"]) == 16 for r in got)
    assert {r["doc_id"]: r["component_id"] for r in got} == components(prints)
    assert len(set(components(prints).values())) < len(set(prints.values()))  # some different ones are linked


@pytest.mark.parametrize("crowd", [1000, 3])
def test_links_equal_all_pairs_also_of_crowded_segments(spark, crowd):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for p in list(prints)[:6]:
        for _ in range(60):
            prints.add(p ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 3))}))
        prints |= {p ^ (1 << b) for b in (0, 31, 32, 63)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {frozenset((r["src"], r["dst"])) for r in linked_fingerprints(frame, crowd).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "other words here and there"), (None, None), (2, None)]
    got = near_duplicates_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got.collect()) == [
        ("2", "2"), ("5", "5"), ("5", "5"), ("None", "2"), ("None", "5"), ("None", "None")]
    assert near_duplicates_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_hashed_in_stretches():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def vectors(spark, n, dimensions=64, odd=True):
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 0.2, (12, dimensions))
    rows = [(i * 3, (centres[i % 12] + draw.normal(0, 0.05, dimensions)).astype(np.float32).tolist(), None if i % 5 == 0 else i % 5, 1) for i in range(n)]
    if odd:
        rows += [rows[0], rows[1], (1, rows[0][1], 2, 1), (4, None, 1, 1), (7, [0.1] * (dimensions - 1), 1, 1), (10, [], 1, 1),
                 (13, [None] + [0.1] * (dimensions - 1), 1, 1), (16, [math.nan] * dimensions, 1, 1),
                 (19, [math.inf] + [0.0] * (dimensions - 1), None, 1), (22, [3e38] * dimensions, None, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, distance int")
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows
            if v and len(v) == dimensions and all(x is not None and abs(x) < 1e5 for x in v)]
    return frame, kept


def away(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, entries):
    return min(range(len(entries)), key=lambda e: (away(v, entries[e]), e))


def means(given, groups, old):
    return [[sum(c) // len(own) for c in zip(*own)] if (own := [v for v, g in zip(given, groups) if g == e]) else old[e]
            for e in range(len(old))]


@pytest.mark.parametrize("n", [150, 3])
def test_clusters_equal_the_plain_algorithm(spark, n):
    frame, kept = vectors(spark, n)
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), np.array(r[1], "<i4").tobytes()))
    centroids, points = [r[1] for r in order[:8]], [r[1] for r in kept]
    for _ in range(10):
        centroids = means(points, [nearest(p, centroids) for p in points], centroids)
    groups = [nearest(p, centroids) for p in points]
    off = [away(p, centroids[g]) for p, g in zip(points, groups)]
    want = sorted((r[0], g, d, sum(x for x, h in zip(off, groups) if h == g), sum(off),
                   hashlib.sha256(",".join(map(str, centroids[g])).encode()).hexdigest()) for r, g, d in zip(kept, groups, off))
    assert sorted(map(tuple, cluster_vectors(frame).collect())) == want
    assert cluster_vectors(frame.limit(0)).count() == 0


def test_tournament_takes_the_smaller_number_at_a_tie():
    centroids = np.array([[4, 0], [-4, 0], [0, 4], [4, 0], [0, 1]])
    points = np.array([[0, 0], [0, 9], [2, 2], [-3, -3], [4, 0]])
    assert Bisectors(centroids).nearest(points).tolist() == [nearest(p, centroids.tolist()) for p in points.tolist()]


@pytest.mark.parametrize(("n", "dimensions", "entries"), [(90, 64, 16), (12, 24, 256)])
def test_codes_equal_the_plain_algorithm(spark, n, dimensions, entries):
    frame, kept = vectors(spark, n, dimensions)
    width = dimensions // 4
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(4)]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], np.array(kept[i][1], "<i4").tobytes()))[:entries]
    books = [[part[i] for i in first] for part in cut]
    for _ in range(4):
        books = [means(part, [nearest(v, book) for v in part], book) for part, book in zip(cut, books)]
    codes = [[nearest(part[i], book) for part, book in zip(cut, books)] for i in range(len(kept))]
    errors = [sum(away(part[i], book[c]) for part, book, c in zip(cut, books, codes[i])) for i in range(len(kept))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = sorted((r[0], "".join(f"{c:02x}" for c in code), e, sum(x for x, s in zip(errors, kept) if s[2] == r[2]), digest)
                  for r, code, e in zip(kept, codes, errors))
    assert sorted(map(tuple, compress_vectors(frame, dimensions=dimensions, entries=entries).collect())) == want
    assert compress_vectors(frame.limit(0), dimensions=dimensions).count() == 0


def test_transform_keeps_distances_and_orders_by_changes_of_sign():
    rows = np.random.default_rng(2).integers(-999, 999, (40, 12))
    found = walsh_transform(rows)
    assert found.shape == (40, 16)
    for a, b in zip(range(39), range(1, 40)):
        assert away(found[a], found[b]) == 16 * away(rows[a], rows[b])
    basis = walsh_transform(np.eye(16, dtype=np.int64))  # a column for each coefficient
    assert [int((np.diff(c) != 0).sum()) for c in basis.T] == list(range(16))


def test_nearest_entries_equal_all_distances_also_at_ties():
    draw = np.random.default_rng(4)
    parts, entries = draw.integers(-2, 3, (3000, 5)), draw.integers(-2, 3, (200, 5))
    entry, distance = nearest_entries(walsh_transform(parts), walsh_transform(entries))
    off = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (entry == off.argmin(axis=1)).all() and (distance == off.min(axis=1)).all()
