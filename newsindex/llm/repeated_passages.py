"""Removal of passages that an earlier document already has.

1. Every window of ``window`` words is represented by the phrase in it whose
   hash is smallest, so equal windows have equal phrases, and neighbouring
   windows mostly share theirs. Phrases found in two or more documents mark
   recurring passages.
2. Documents with such phrases are dealt into shards. Each shard compiles the
   phrases of its own documents into an Aho-Corasick automaton and streams the
   documents through it, which locates every occurrence of them. An automaton
   is as large as its shard, however large the corpus is.
3. The windows around the occurrences are compared by hash across shards. One
   whose words also start in a document with a smaller id is removed.

A document whose words all equal those of an earlier one is settled by that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsindex.llm.texts import byte_texts, gram_hashes, lists, mix, signed, spans, word_hashes
from newsindex.session import cut_lineage

#: Words of a phrase.
PHRASE = 10
#: Bytes of text that share an automaton.
SHARD_BYTES = 1 << 24

_GAP = re.compile(rb"[\x20\x09-\x0D]+")


def _joined(text: bytes) -> bytes:
    return _GAP.sub(b" ", text).strip(b" ")


def _marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the phrase that stands for each window, by the window's first word."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    phrase = min(PHRASE, window)
    grams, width = gram_hashes(hashes, phrase), window - phrase + 1
    out = []
    for at in range(0, len(hashes) - window + 1, 1 << 18):
        part = grams[at:at + (1 << 18) + width - 1]
        out.append(np.lib.stride_tricks.sliding_window_view(part, width).argmin(axis=1)
                   + np.arange(at, at + len(part) - width + 1))
    return np.concatenate(out)


def _profiles(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, whole, digest, phrases = [], [], [], []
            for text in byte_texts(batch):
                hashes = word_hashes(text)
                n_words.append(len(hashes))
                digest.append(sha256(_joined(text)).hexdigest())
                whole.append(int(signed(mix(gram_hashes(hashes, len(hashes)), 11))[0]) if len(hashes) else 0)
                marks = np.unique(_marks(hashes, window))
                grams = gram_hashes(hashes, min(PHRASE, window))
                phrases.append(np.unique(signed(grams[marks])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(whole, pa.int64()),
                 pa.array(digest, pa.string()), lists(phrases)],
                ["doc_id", "n_words", "whole", "digest", "phrases"])
    return run


def _located(texts: list[bytes], phrases: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each text, the position of every occurrence of any of the phrases."""
    automaton, size, docs = ahocorasick.Automaton(ahocorasick.STORE_ANY), min(PHRASE, window), []
    for text, wanted in zip(texts, phrases):
        line = _joined(text).decode("latin-1")  # one character a byte, so positions are bytes
        data = np.frombuffer(line.encode("latin-1"), np.uint8)
        starts, ends = spans(data)
        grams = signed(gram_hashes(word_hashes(text), size))
        for i in np.flatnonzero(np.isin(grams, wanted)):
            phrase = f" {line[starts[i]:ends[i + size - 1]]} "
            automaton.add_word(phrase, len(phrase))
        docs.append((line, starts))
    if not len(automaton):
        return [np.empty(0, np.int64) for _ in texts]
    automaton.make_automaton()
    found = []
    for line, starts in docs:
        at = np.array([end - length + 1 for end, length in automaton.iter(f" {line} ")], np.int64)
        found.append(np.searchsorted(starts, at))
    return found


def _windows(window: int):
    """``hash, doc_id, start`` of windows in recurring passages.

    ``hash`` is null where an earlier document of the same shard has the same
    words: such a window is settled, so a frequent passage leaves a shard once.
    """
    def shard(ids: list[int], texts: list[bytes], phrases: list[np.ndarray]) -> pa.RecordBatch:
        owners, starts, values = [], [], []
        for doc, text, found in zip(ids, texts, _located(texts, phrases, window)):
            hashes = word_hashes(text)
            known = np.zeros(len(hashes) + 1, bool)
            known[found] = True
            own = np.flatnonzero(known[_marks(hashes, window)])
            owners.append(np.full(len(own), doc, np.int64))
            starts.append(own)
            values.append(signed(gram_hashes(hashes, window)[own]))
        owner, start, value = map(np.concatenate, (owners, starts, values))
        order = np.lexsort((owner, value))
        owner, start, value = owner[order], start[order], value[order]
        new = np.r_[True, value[1:] != value[:-1]][:len(value)]
        first = owner[new][np.cumsum(new) - 1] if len(value) else owner
        return pa.RecordBatch.from_arrays(
            [pa.array(value, mask=owner > first), pa.array(owner), pa.array(start, pa.int32())],
            ["hash", "doc_id", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, phrases, size = [], [], [], 0
        for batch in batches:
            wanted = batch.column("phrases")
            for i, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), byte_texts(batch))):
                ids.append(doc)
                texts.append(text)
                phrases.append(wanted[i].values.to_numpy(zero_copy_only=False))
                size += len(text)
                if size >= SHARD_BYTES:
                    yield shard(ids, texts, phrases)
                    ids, texts, phrases, size = [], [], [], 0
        if ids:
            yield shard(ids, texts, phrases)
    return run


def _rewritten(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for starts, text in zip(batch.column("starts"), byte_texts(batch)):
                line = _joined(text)
                data = np.frombuffer(line, np.uint8)
                first, last = spans(data)
                change = np.zeros(len(first) + 1, np.int64)
                start = np.unique(starts.values.to_numpy(zero_copy_only=False))
                change[start] += 1
                change[start + window] -= 1
                stay = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                removed.append(len(first) - len(stay))
                runs = np.split(stay, np.flatnonzero(np.diff(stay) > 1) + 1) if len(stay) else []
                kept.append(b" ".join(line[first[r[0]]:last[r[-1]]] for r in runs).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document has.

    Returns ``doc_id, n_words, n_removed, kept_text, kept_sha256``. A word goes
    if it lies in ``window`` consecutive words that also start in a document
    with a smaller ``doc_id``; all windows are judged on the texts as given.
    ``kept_text`` has the words that stay joined by one space; it is null where
    nothing was removed, and ``kept_sha256`` covers it in either case.

    Texts without words (null, empty) stay as they are, and so do texts shorter
    than the window. ``doc_id`` must name a document: a row without one is
    returned unchanged and takes no part, and of repeated rows only one does,
    for a document is never earlier than itself. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    unnamed = documents.where("doc_id IS NULL")
    documents = documents.where("doc_id IS NOT NULL")
    schema = "doc_id long, n_words long, whole long, digest string, phrases array<long>"
    profiles = cut_lineage(documents.mapInArrow(_profiles(window), schema))
    originals = profiles.where(F.col("n_words") >= window).groupBy("whole", "n_words").agg(
        F.min("doc_id").alias("doc_id"))
    originals = cut_lineage(originals.select("doc_id").distinct())

    held = profiles.join(originals, "doc_id", "left_semi").select(
        "doc_id", F.explode("phrases").alias("phrase"))
    recurring = cut_lineage(held.groupBy("phrase").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("phrase"))
    wanted = held.join(recurring, "phrase", "left_semi").groupBy("doc_id").agg(
        F.collect_set("phrase").alias("phrases"))
    windows = documents.join(wanted, "doc_id").mapInArrow(
        _windows(window), "hash long, doc_id long, start int")
    # Settled windows have no hash in common and spread by their document.
    earliest = F.min("doc_id").over(Window.partitionBy("hash", F.when(F.col("hash").isNull(), F.col("doc_id"))))
    later = windows.withColumn("first", earliest).where("hash IS NULL OR doc_id > first")
    starts = later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    partly = documents.join(starts, "doc_id").select("doc_id", "text", "starts").mapInArrow(
        _rewritten(window), "doc_id long, n_removed long, kept_text string").dropDuplicates(["doc_id"])

    copy = (F.col("n_words") >= window) & F.col("original").isNull()
    changed = profiles.drop("phrases", "whole").join(
        originals.withColumn("original", F.lit(True)), "doc_id", "left").join(partly, "doc_id", "left")
    kept_text = F.when(copy, F.lit("")).otherwise(F.col("kept_text"))
    result = changed.select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        kept_text.alias("kept_text"), F.coalesce(F.sha2(kept_text, 256), "digest").alias("kept_sha256"))
    alone = unnamed.mapInArrow(_profiles(window), schema).select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"),
        F.lit(None).cast("string").alias("kept_text"), F.col("digest").alias("kept_sha256"))
    return result.unionByName(alone)


def document_passages(spark, tables_root: str) -> DataFrame:
    """Words each document keeps once passages of earlier documents are removed."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet")
    return remove_repeated_passages(documents).drop("kept_text")
