"""Toxicity of texts by two class-conditional Kneser-Ney models.

One model learns from toxic texts, one from ordinary ones. Each discounts the
counts of its own class and backs off from a word to the beginning of the word,
counted over both classes. An expression whose rates in the two classes differ by
no more than chance is left to the shared counts altogether, so it is as likely
under either model. The difference of the two log-likelihoods per word is turned
into a score by a logistic curve.

The models are fitted on a bounded sample of labelled texts; every text is then
scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsindex.llm.texts import byte_texts, hash_spans, plain_words, signed

_DISCOUNT = 0.75
#: Bytes of a word's beginning.
_STEM = 4
#: Standard errors by which the rates of an expression in the two classes must differ.
_CHANCE = 6.0


def _words_and_stems(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, starts, ends = plain_words(text)
    return (signed(hash_spans(data, starts, ends)),
            signed(hash_spans(data, starts, np.minimum(ends, starts + _STEM))))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold an expression, and the number of texts."""
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), byte_texts(batch)):
            words, stems = map(np.unique, _words_and_stems(text))
            kind = np.repeat(np.array([0, 1, 2], np.int32), [len(words), len(stems), 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kind), toxic, np.int32)), pa.array(kind),
                 pa.array(np.concatenate([words, stems, [0]]).astype(np.int64))],
                ["toxic", "kind", "hash"])


class KneserNeyPair:
    """The two models, from the number of texts of each class that hold an expression.

    ``kind`` is 0 for words, 1 for beginnings of words, and 2 for all texts.
    """

    def __init__(self, toxic: np.ndarray, kind: np.ndarray, hashes: np.ndarray, n: np.ndarray):
        self.texts = np.array([n[(kind == 2) & (toxic == c)].sum() for c in (0, 1)], np.float64)
        self.tables = [self._evidence(*(x[kind == k] for x in (toxic, hashes, n))) for k in (0, 1)]

    def _evidence(self, toxic, hashes, n) -> tuple[np.ndarray, np.ndarray]:
        """Expressions that tell the classes apart, and their log-likelihood ratios."""
        found, at = np.unique(hashes, return_inverse=True)
        counts = np.bincount(at * 2 + toxic, weights=n, minlength=2 * len(found)).reshape(-1, 2)
        texts = np.maximum(self.texts, 1)
        shared = counts.sum(axis=1) / texts.sum()
        error = np.sqrt(np.maximum(shared * (1 - shared), 1e-9) * (1 / texts).sum())
        rates = counts / texts
        own = np.abs(rates[:, 1] - rates[:, 0]) > _CHANCE * error
        left = 2 * _DISCOUNT / texts.sum()
        likely = np.maximum(counts - _DISCOUNT, 0) / texts + left * (shared[:, None] + 0.1)
        return found[own], np.log(likely[own, 1] / likely[own, 0])

    def difference(self, text: bytes) -> float:
        """Toxic less ordinary log-likelihood per word; 0 for a text without words."""
        words, stems = _words_and_stems(text)
        if not len(words):
            return 0.0
        total, open_ = np.zeros(len(words)), np.ones(len(words), bool)
        for hashes, (known, ratio) in zip((words, stems), self.tables):
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = open_ & (known[at] == hashes)
                total[hit] = ratio[at[hit]]
                open_ &= ~hit
        return float(total.mean())


def _differences(model: KneserNeyPair):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.difference(t) for t in byte_texts(batch)], pa.float64())
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), found],
                                             [*names, "difference"])
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of P(y = 1), by Newton's method with a slight pull to 0."""
    if not len(x):
        return 0.0, -1.0
    scale = float(np.std(x)) or 1.0
    rows, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + 1e-2 * w
        w -= np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
    return float(w[0] / scale), float(w[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 5000) -> DataFrame:
    """Toxicity of every text: ``doc_id, score, predicted``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the texts to learn from. Of
    each class, ``per_class`` labelled documents are used, chosen by the hash of
    their id; four fifths of them fit the models and the rest the logistic curve.
    ``score`` lies between 0 and 1, and ``predicted`` is 1 from 0.5 on.

    There is one output row for each input row, repeated rows and rows without
    ``doc_id`` included. A text without words scores like one that speaks for
    neither class. Without labelled texts all score alike, below 0.5; with texts of one
    class only, all are taken for that class. Labels that are null or
    neither 0 nor 1 are ignored, and so are further columns.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    draw = F.xxhash64("doc_id")
    sample = labels.where("toxic = 1").orderBy(draw, "doc_id").limit(per_class).union(
        labels.where("toxic = 0").orderBy(draw, "doc_id").limit(per_class)).withColumn(
        "fits", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5)) > 0)
    texts = documents.join(F.broadcast(sample), "doc_id")  # 2 * per_class rows at most
    counts = texts.where("fits").select("toxic", "text").mapInArrow(
        _document_counts, "toxic int, kind int, hash long").groupBy("toxic", "kind", "hash").agg(
        F.count("*").alias("n")).where("n > 1 OR kind = 2").toArrow()
    model = KneserNeyPair(*(counts.column(c).to_numpy() for c in ("toxic", "kind", "hash", "n")))
    curve = texts.where("NOT fits").select("toxic", "text").mapInArrow(
        _differences(model), "toxic int, difference double").toArrow()
    slope, offset = fit_logistic(curve.column("difference").to_numpy(), curve.column("toxic").to_numpy())
    score = 1 / (1 + F.exp(-(F.col("difference") * slope + offset)))
    return documents.mapInArrow(_differences(model), "doc_id long, difference double").select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark, tables_root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_root}/labels.parquet").where(~held_out)
    return score_toxicity(spark.read.parquet(f"{tables_root}/documents.parquet"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
