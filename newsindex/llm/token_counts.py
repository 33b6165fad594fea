"""Tokens of each line of a document, from one encoding of the whole document.

Encoding line by line would count differently, for a token may reach over the end of a
line. So each document is encoded once, the byte spans of its tokens are joined with
those of its lines, and a token that crosses a boundary goes to one line by ``rule``:
``first`` takes the line with its first byte, ``most`` the line with most of its bytes
and the earlier one at a tie. The counts of a document's lines add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space up to the last character before a word is matched in steps, or a long run of it
# would exceed what the tokenizer can go back on.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:(?>\s{256})(?=\s))*\s+(?!\S)|\s+"""
RULES = ("first", "most")


@cache
def _encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the length of each of its tokens in bytes."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; both cover the same bytes without gaps."""
    starts = np.r_[0, token_ends[:-1]].astype(np.int64)
    section = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        crossing = np.flatnonzero(token_ends > section_ends[section])
        for t in crossing:
            last = int(np.searchsorted(section_ends, token_ends[t], side="left"))
            edges = np.clip(np.r_[starts[t], section_ends[section[t]:last + 1]], starts[t], token_ends[t])
            section[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(section, minlength=len(section_ends))


def _counts(ranks_file: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks_file)
        for batch in batches:
            rows, starts, ends, counts = [], [], [], []
            for text in batch.column("text").to_pylist():
                data = np.frombuffer((text or "").encode(), np.uint8)
                line_ends = np.flatnonzero(data == 10) + 1
                if not len(line_ends) or line_ends[-1] < len(data):
                    line_ends = np.r_[line_ends, len(data)]
                tokens = encoding.encode_to_numpy(text or "", disallowed_special=())
                counts.append(tokens_by_section(np.cumsum(lengths[tokens]), line_ends, rule)
                              if len(tokens) else np.zeros(len(line_ends), np.int64))
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                ends.append(chars[line_ends])
                starts.append(np.r_[0, ends[-1][:-1]])
                rows.append(len(line_ends))
            if rows:
                line = np.concatenate([np.arange(1, n + 1) for n in rows])
                owner = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), rows)))
                yield pa.RecordBatch.from_arrays(
                    [owner, *(pa.array(np.concatenate(x) if isinstance(x, list) else x, pa.int64())
                              for x in (line, starts, ends, counts))],
                    ["doc_id", "line", "start", "end", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, ranks_file: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens of every line: ``doc_id, line, start, end, n_tokens``.

    Lines count from 1; ``start`` and ``end`` are code points of the text, and a line has
    the line feed that ends it. ``ranks_file`` holds the ranks of a byte-pair tokenizer;
    by default it is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    A null or empty text has one empty line without tokens. Repeated rows and rows without
    ``doc_id`` are counted like all others; further columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _counts(ranks_file, rule), "doc_id long, line long, start long, end long, n_tokens long")


def document_tokens(spark, tables_root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(spark.read.parquet(f"{tables_root}/documents.parquet"))
