"""Duplicate stages of the corpus pipeline with repeated and missing ids, on rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from churnlend.llm.storage import new_path
from corpus_pipeline import drop_exact_duplicates, drop_near_duplicates


def _left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_row_of_each_text_stays(spark):
    rows = [(7, "a"), (7, "a"), (5, "a"), (5, "b"), (None, "c"), (None, "c"), (None, "d"), (3, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _left(drop_exact_duplicates(spark, docs, "")) == [(3, "d"), (5, "b"), (7, "a"), (None, "c")]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    def text(name, end):
        return " ".join([*(f"{name}{i}" for i in range(100)), f"end{end}"])

    near = [(9, text("a", 0)), (4, text("a", 1)), (4, text("a", 2)), (None, text("a", 3)), (None, text("b", 0)), (None, text("b", 1))]
    docs = spark.createDataFrame([*near, (9, "alone"), (None, "apart"), (4, "")], "doc_id long, text string")
    left = _left(drop_near_duplicates(spark, docs, ""))
    assert [i for i, _ in left] == [4, 4, 9, None, None]
    assert {(4, ""), (9, "alone"), (None, "apart")} < set(left)
    assert sorted(t[:2] for _, t in left if len(t) > 9) == ["a0", "b0"]


def test_all_stages_from_documents_to_batches(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices(["ba", "ke", "lo", "mi", "nu", "ra"], k=3)) for _ in range(n))
    # Made up: every fourth labelled text has an insult.
    rows = [(i, prose(60) + (" grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    secret = "password=abcdefghijkl1"  # made up
    copied = prose(80)
    odd = [(None, copied), (None, copied), (900, copied), (900, f"{prose(50)} {secret}"), (901, None), (902, "")]
    folder = new_path(spark, "made-up")
    docs = [(i, t, "en", "s", len(t or "")) for i, t in [*(r[:2] for r in rows), *odd]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    left = corpus_pipeline.run(spark, folder).collect()
    assert len({(r.batch, r.place) for r in left}) == len(left)
    texts = [r.text or "" for r in left]
    assert not [t for t in texts if "grobnik" in t or secret in t] and sum("[SECRET]" in t for t in texts) == 1
    assert texts.count("") == 1 and texts.count(copied) == 1 and sum(r.doc_id is not None and r.doc_id < 400 for r in left) == 300
    assert all(r.n_chars == len(r.text or "") and r.n_tokens <= r.padded_to for r in left if r.text)
