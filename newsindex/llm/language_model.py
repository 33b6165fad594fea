"""Log-probabilities of whole texts under a log-bilinear neural language model.

Words are put into classes: one for each of the most frequent words (the end of
a text among them), and groups of all other words by their last characters. A
log-bilinear model predicts the class of a word from the two words before it;
the share of a word within its group comes from its count in the training texts.

Training learns from every training text. Spark counts class triples over all
of them, of which there are at most ``CLASSES ** 3``, and NumPy fits the model to
these counts by noise-contrastive estimation; the expectation over the noise
distribution is taken in full rather than sampled. For scoring, matrix products
over all contexts give normalised log-probabilities, so each token is a lookup.

Counts of words are exact and their number is not bounded: the most frequent
words, a fixed number, are known to each task; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsindex.llm.texts import byte_texts, hash_spans, lists, lower_ascii, mix, signed, spans
from newsindex.session import cut_lineage

CLASSES, GROUPS = 128, 32
_SINGLE = CLASSES - GROUPS
#: Most frequent words whose counts every task has at hand.
HEAD_WORDS = 1 << 17
#: Stands for the end of a text; class 0.
_END = np.int64(0)


def _tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and group of each word, A-Z taken as a-z, and of the end."""
    data = lower_ascii(np.frombuffer(text, np.uint8))
    starts, ends = spans(data)
    hashes = np.append(signed(hash_spans(data, starts, ends)), _END)
    last = data[ends - 1].astype(np.uint64) * np.uint64(257) + data[np.maximum(ends - 2, starts)]
    groups = _SINGLE + (mix(last) >> np.uint64(40)).astype(np.int64) % GROUPS
    return hashes, np.append(groups, 0)


@dataclass
class _Head:
    """The most frequent words by hash: their counts, and the classes of the very first."""
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def classify(self, groups: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return groups
        own = self.classes[at]
        return np.where(there & (own >= 0), own, groups)


def _context(classes: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; a text starts after an end."""
    before = np.concatenate([[0, 0], classes])
    return before[:-2] * CLASSES + before[1:-1]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            hashes, groups = map(np.concatenate, zip(*map(_tokens, byte_texts(batch))))
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(groups[first]), pa.array(n)], ["hash", "word_group", "n"])


def _triple_counts(head: _Head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for text in byte_texts(batch):
                hashes, groups = _tokens(text)
                classes = head.classify(groups, *head.find(hashes))
                codes.append(_context(classes) * CLASSES + classes)
            if codes:
                found, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["triple", "n"])
    return run


def fit_log_bilinear(counts: np.ndarray, size: int = 24, noise: int = 16, steps: int = 150,
                     rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """Log10 probability of each class in each context, from counts of the same shape.

    ``counts`` has a row for each pair of classes and a column for each class.
    The prediction of a context is the sum of its two word vectors, each through
    the matrix of its position; a class scores by its product with the
    prediction and a bias. Adam follows the noise-contrastive gradient.
    """
    k = counts.shape[1]
    rng = np.random.default_rng(seed)
    marginal = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * k)
    seen = np.flatnonzero(counts.sum(axis=1))
    first, second = np.divmod(seen, k)
    data = counts[seen] / max(1.0, counts.sum())
    expected = noise * data.sum(axis=1, keepdims=True) * marginal
    p = {"words": rng.normal(0, 0.1, (k, size)), "far": np.eye(size) * 0.5, "near": np.eye(size),
         "targets": rng.normal(0, 0.1, (k, size)), "bias": np.log(marginal)}
    mean, square = ({n: np.zeros_like(v) for n, v in p.items()} for _ in range(2))
    first_of, second_of = (np.eye(k)[:, x] for x in (first, second))
    for step in range(1, steps + 1 if len(seen) else 1):
        far, near = p["words"][first], p["words"][second]
        predicted = far @ p["far"] + near @ p["near"]
        margin = predicted @ p["targets"].T + p["bias"] - np.log(noise * marginal)
        real = 1 / (1 + np.exp(-margin))
        error = data * (1 - real) - expected * real
        back = error @ p["targets"]
        slope = {"targets": error.T @ predicted, "bias": error.sum(axis=0),
                 "far": far.T @ back, "near": near.T @ back,
                 "words": first_of @ (back @ p["far"].T) + second_of @ (back @ p["near"].T)}
        for n, g in slope.items():
            mean[n] += 0.1 * (g - mean[n])
            square[n] += 0.01 * (g * g - square[n])
            p[n] += rate * (1 - step / (steps + 1)) * (mean[n] / (1 - 0.9 ** step)) / (
                np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-9)
    at_far, at_near = p["words"] @ p["far"], p["words"] @ p["near"]
    score = (at_far[:, None] + at_near[None]).reshape(k * k, size) @ p["targets"].T + p["bias"]
    score -= score.max(axis=1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _scores(head: _Head, model: np.ndarray, group_size: np.ndarray):
    """What each text scores without its rarer words, and these words with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(head.counts + 0.5)
        for batch in batches:
            n, known, base, score, rare, times = [], [], [], [], [], []
            for text in byte_texts(batch):
                hashes, groups = _tokens(text)
                at, there = head.find(hashes)
                classes = head.classify(groups, at, there)
                own = logs[at[there]]
                grouped = classes >= _SINGLE
                n.append(len(hashes))
                known.append(int(there.sum()))
                base.append(float(own.sum()))
                score.append(float(model[_context(classes), classes].sum(dtype=np.float64)
                                   + own[grouped[there]].sum() - group_size[classes[grouped] - _SINGLE].sum()))
                found, count = np.unique(hashes[~there], return_counts=True)
                rare.append(found)
                times.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("training"),
                 pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(score, pa.float64()), lists(rare), lists(times)],
                ["row", "doc_id", "training", "n_tokens", "n_known", "base", "score", "rare", "times"])
    return run


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text, from a model of those where ``training`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words of a text, A-Z taken as a-z, then one end.
    ``base_score`` takes each token by its smoothed frequency alone; ``score`` is
    the model's. ``n_known`` tokens occur in the ``train_tokens`` training tokens.

    There is one output row for each input row, repeated rows and rows without
    ``doc_id`` included. A null or empty text has just its end. A null in
    ``training`` counts as false. Without training texts all words are unknown.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text",
                                 F.coalesce(training, F.lit(False)).alias("training"))
    taught = documents.where("training").select("text")
    counts = cut_lineage(taught.mapInArrow(_word_counts, "hash long, word_group long, n long")
                         .groupBy("hash", "word_group").agg(F.sum("n").alias("n")))
    # The lowest count down to which all words fit; few different counts occur.
    falling = Window.partitionBy(F.lit(0)).orderBy(F.desc("n"))
    least = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn(
        "upto", F.sum("words").over(falling)).where(F.col("upto") <= HEAD_WORDS).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toArrow().sort_by([("n", "descending"), ("hash", "ascending")])
    hashes, n = (top.column(c).to_numpy() for c in ("hash", "n"))
    rank = np.arange(len(hashes))
    single = (rank < _SINGLE - 1) & (hashes != _END)
    classes = np.where(hashes == _END, 0, np.where(single, np.cumsum(single), -1))
    order = np.argsort(hashes)
    head = _Head(hashes[order], n[order], classes[order])

    totals = counts.groupBy("word_group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    group, tokens, kinds = (totals.column(c).to_numpy() for c in ("word_group", "n", "words"))
    all_tokens, all_kinds = int(tokens.sum()), int(kinds.sum())
    in_group, kinds_in_group = np.zeros(CLASSES), np.zeros(CLASSES)
    in_group[group], kinds_in_group[group] = tokens, kinds
    for h, c in zip(hashes[single], n[single]):  # words with a class of their own leave their group
        g = top.column("word_group")[int(np.flatnonzero(hashes == h)[0])].as_py()
        in_group[g] -= c
        kinds_in_group[g] -= 1
    group_size = np.log10(in_group + 0.5 * (kinds_in_group + 1))[_SINGLE:]

    triples = taught.mapInArrow(_triple_counts(head), "triple long, n long").groupBy("triple").agg(
        F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES ** 3)
    table[triples.column("triple").to_numpy()] = triples.column("n").to_numpy()
    model = fit_log_bilinear(table.reshape(CLASSES ** 2, CLASSES))

    scored = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _scores(head, model, group_size),
        "row long, doc_id long, training boolean, n_tokens long, n_known long, base double, "
        "score double, rare array<long>, times array<long>")
    own = ["doc_id", "training", "n_tokens", "n_known", "base", "score"]
    # The first of a row's parts carries its sums, under a hash that spreads like the others.
    parts = scored.select("row", F.explode(F.concat(
        F.array(F.struct(F.xxhash64("row").alias("hash"), F.lit(0).cast("long").alias("times"), F.struct(*own).alias("own"))),
        F.transform(F.arrays_zip("rare", "times"), lambda x: F.struct(
            x["rare"].alias("hash"), x["times"].alias("times"),
            F.lit(None).cast(scored.select(F.struct(*own).alias("s")).schema["s"].dataType).alias("own")))))
        .alias("part")).select("row", "part.*")
    summed = parts.join(counts.select("hash", "n"), "hash", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        *(F.max(f"own.{c}").alias(c) for c in own))
    unit = float(np.log10(all_tokens + 0.5 * (all_kinds + 1)))
    return summed.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * F.lit(unit)).alias("base_score"),
        (F.col("score") + F.col("rare")).alias("score"))


def fold(doc_id: Column, n: int = 5) -> Column:
    """A fixed share of documents by the checksum of their id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def document_likelihoods(spark, tables_root: str) -> DataFrame:
    """Model and base scores of every document; a fifth of them is held out."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet")
    return score_texts(documents, training=fold(F.col("doc_id")) != 1)
