"""Counts and measures of training text against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsindex.llm.decontamination import contaminated_documents
from newsindex.llm.language_model import score_texts
from newsindex.llm.mixing import mix_sources
from newsindex.llm.quality import measure_documents
from newsindex.llm.token_counts import _encoding, count_tokens
from tests.llm.test_operators import WORD, documents, items, prose


@pytest.fixture(scope="module")
def texts():
    """Texts of few different words, with repeated lines and windows, symbols and other scripts."""
    draw = random.Random(11)
    words = ["Red", "red", "blue", "#tag", "a|b", "é*", "日本語", "<x>", "1%", "&"]
    out = [None, "", " \n ", "\n\n", "one"]
    for _ in range(150):
        lines = [" ".join(draw.choices(words, k=draw.randint(0, 9))) for _ in range(draw.randint(1, 8))]
        out.append(draw.choice(["\n", "\n\n", " \r\n"]).join(draw.choices(lines, k=draw.randint(1, 9))))
    return out


def test_measures_equal_a_plain_count(spark, texts):
    def measures(text):
        text, words = text or "", WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
                len(words) < 10 or 100 * len(covered) > 20 * len(words))
    got = measure_documents(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: measures(t) for i, t in enumerate(texts)}


def test_base_scores_equal_plain_frequencies(spark, texts):
    def tokens(text):
        return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + [None]
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    n, kinds = sum(counts.values()), len(counts)
    got = score_texts(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), F.col("doc_id") % 3 != 0).collect()
    for r in got:
        own = tokens(texts[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            r["doc_id"] % 3 == 0, len(own), sum(counts[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (kinds + 1))) for t in own))
        assert r["score"] < 0


@pytest.mark.parametrize("share", [1.5, 1.0, 1.95])
def test_targets_equal_a_step_by_step_division(spark, share):
    sizes = {"a": 4000, "b": 100, "B": 900, "é": 50, "z": 2500, None: 700}
    rows = [(i, "w " * (size // 50), source) for source, size in sizes.items() for i in range(50)]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
        given = {s: min(2 * sizes[s] - target[s], left * weight[s] / sum(weight[x] for x in open_)) for s in open_}
        for s, words in given.items():
            target[s] += words
        left -= sum(given.values())
    got = mix_sources(documents(spark, rows), share=share).groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("source_size").alias("size")).collect()
    assert {r["source"]: r["size"] for r in got} == sizes
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert abs(r["taken"] - r["target"]) <= max(r["size"] / 50, 1)


def test_coverage_equals_plain_greedy_tiling(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(9)]
    tests = {i: draw.choices(words, k=draw.randint(6, 25)) for i in range(12)}
    docs = {}
    for i in range(60):
        docs[i] = draw.choices(words, k=10)
        for _ in range(draw.randint(0, 3)):
            item = draw.choice(list(tests.values()))
            a = draw.randrange(len(item))
            docs[i] += item[a:a + draw.randint(4, 20)] + draw.choices(words, k=2)

    def tiled(text, item, n=5):
        """Longest common runs of unmarked words, marked one after the other."""
        used_text, used_item, total = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for a in range(len(text)):
                for b in range(len(item)):
                    k = 0
                    while (a + k < len(text) and b + k < len(item) and text[a + k] == item[b + k]
                           and a + k not in used_text and b + k not in used_item):
                        k += 1
                    best = max(best, (k, -a, -b))
            k, a, b = best[0], -best[1], -best[2]
            if k < n:
                return total / len(item)
            used_text |= set(range(a, a + k))
            used_item |= set(range(b, b + k))
            total += k
    want = {(d, t): c for d, text in docs.items() for t, item in tests.items() if (c := tiled(text, item)) >= 0.6}
    got = contaminated_documents(documents(spark, [(i, " ".join(w), "a") for i, w in docs.items()]),
                                 items(spark, [(i, " ".join(w)) for i, w in tests.items()]))
    assert {(r["doc_id"], r["item_id"]): pytest.approx(r["coverage"]) for r in got.collect()} == want and want


@pytest.mark.parametrize("rule", ["first", "most"])
def test_tokens_of_each_line_follow_the_rule(spark, texts, rule):
    encoding, _ = _encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [*texts, "a\n\n\n\n   b\n", "\n" * 9 + " x", " ".join(prose(3, 50))]
    got = {}
    for r in count_tokens(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), rule=rule).orderBy("doc_id", "line").collect():
        got.setdefault(r["doc_id"], []).append(r["n_tokens"])
    for i, text in enumerate(texts):
        data = (text or "").encode()
        lines, at = [], 0  # the line of each byte
        for byte in data:
            lines.append(at)
            at += byte == 10
        counts, start = Counter(), 0
        for token in encoding.encode_ordinary(text or ""):
            end = start + len(encoding.decode_single_token_bytes(token))
            held = Counter(lines[start:end])
            counts[lines[start] if rule == "first" else min(held, key=lambda n: (-held[n], n))] += 1
            start = end
        assert got[i] == [counts[n] for n in range(len(got[i]))] and sum(got[i]) == sum(counts.values())
