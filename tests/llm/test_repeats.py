"""Removal of repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlend.llm.repeats import LENGTH, remove_repeats, sorted_suffixes

SCHEMA = "doc_id long, text string, spans string, id int"


def _expected(texts):
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - LENGTH + 1):
            if data[at : at + LENGTH] in seen:
                gone[at : at + LENGTH] = True
            else:
                seen[data[at : at + LENGTH]] = i
        runs = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1))
        out[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def _texts(rng: random.Random) -> dict[int, str | None]:
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(40) for _ in range(6)] + ["-" * 130, "ab" * 80, "x" * (LENGTH - 1), "y" * LENGTH]
    texts = {i: " ".join(rng.choice([passage(rng.randrange(30)), rng.choice(shared)[rng.randrange(9) :]]) for _ in range(rng.randrange(1, 8))) for i in range(120)}
    for i in range(120, 160):  # whole copies, copies with one letter changed
        text = texts[rng.randrange(100)]
        at = rng.randrange(len(text) + 1)
        texts[i] = text if i % 2 else text[:at] + "#" + text[at:]
    return texts | {160: None, 161: "", 162: "z" * 5000, 163: "q" * LENGTH, 164: "q" * (LENGTH + 1), -3: texts[5]}


# The second set cuts texts in many pieces, deals groups to many tasks and sorts a few bytes at a time.
@pytest.mark.parametrize("bounds", [{}, {"block": 512, "chunk": 3, "enough": 2000}], ids=["usual", "small"])
def test_matches_brute_force(spark, bounds):
    texts = _texts(random.Random(8))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(7)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, **bounds).collect()}
    assert got == _expected(texts)


def test_repeated_and_missing_ids(spark):
    a, b = ("".join(random.Random(k).choices("abcdefgh ", k=300)) for k in (1, 2))
    rows = [(None, a), (None, a), (3, b), (3, b), (3, b + "!"), (4, a), (5, None)]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert [g for g in got if g[0] != 3] == [(0, 300, 0), (0, 300, 0), (4, 300, 300), (5, 0, 0)]
    three = [g[1:] for g in got if g[0] == 3]
    assert three in ([(300, 0), (300, 0), (301, 300)], [(300, 300), (300, 300), (301, 0)])
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted_like_bytes():
    rng = np.random.default_rng(6)
    data = rng.choice(np.frombuffer(b"ab\xff", np.uint8), 3000, p=[0.97, 0.02, 0.01])
    at = rng.permutation(2900)[:900]
    group = np.sort(rng.integers(0, 9, 900))
    order, agree = sorted_suffixes(data, at, group, np.arange(900))
    key = lambda i: (group[i], data[at[i] : at[i] + LENGTH].tobytes())
    assert order.tolist() == sorted(range(900), key=lambda i: (*key(i), i))
    assert agree.tolist() == [False] + [key(a) == key(b) for a, b in zip(order[:-1], order[1:], strict=True)]
