"""The corpus pipeline from documents made up for the test to what is left of them."""

from __future__ import annotations

import glob

import corpus_pipeline
from newsindex.session import work_dir
from tests.llm.test_operators import documents, items, prose


def test_every_decision_takes_effect(spark, scratch_dir):
    # The credential is made up for the test.
    key, exam = "AKIA" + "Q7" * 8, prose(900, 30)
    clean = {i: " ".join(prose(i, 60)) for i in range(40)}
    rows = [(i, t, "a" if i % 3 else None) for i, t in clean.items()]
    rows += [(100, clean[3] + " end", "a"), (101, "too short", "a"), (102, " ".join(prose(7000, 40) + exam), "a"),
             (103, " ".join([*prose(7001, 50), key]), "a"), (None, " ".join(prose(7002, 50)), "a"), (104, None, "a")]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    items(spark, [(1, " ".join(exam))]).write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = f"{work_dir(spark).removeprefix('file:')}/corpus-stage-*"
    before = set(glob.glob(stages))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert {i: r["text"] for i, r in got.items()} == clean | {
        103: " ".join([*prose(7001, 50), "[secret]"]), None: " ".join(prose(7002, 50))}
    taken = sum(r["copies"] * len(r["text"].split()) for r in got.values())
    whole = sum(len(r["text"].split()) for r in got.values())
    assert abs(taken - 1.5 * whole) <= 60 and {r["copies"] for r in got.values()} == {1, 2}
    assert len(set(glob.glob(stages)) - before) == 1
