"""Exact and near duplicates against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pytest

from churnlend.llm import groups, near_duplicates as near
from churnlend.llm.exact_duplicates import DigestIndex, exact_duplicates, new_index
from churnlend.llm.shingles import _BLOCK, shingle_sets
from churnlend.llm.storage import new_path


def _components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    found = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two", 6: "x " * 5000}
    for family in range(4):
        base = rng.choices(words, k=60)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    rows = [(i, t, "clash") for i, t in texts.items()] + [(7, texts[7], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    for width, percent in ((3, 85), (5, 80)):
        got = near.near_duplicates(docs, width, percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got} == _components(texts, width, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def _near_numbers(rows):
    x = rows["x"].to_numpy()
    return lambda i, others: np.abs(x[others] - x[i]) <= 1


def test_links_through_hubs_connect_what_all_links_would(spark):
    chain, clusters, alone, few = range(60), [i % 3 * 10 for i in range(90)], range(0, 80, 2), [1, 2, 9]
    rows = [(g, 1000 * g + i, float(x)) for g, xs in enumerate((chain, clusters, alone, few)) for i, x in enumerate(xs)]
    table = spark.createDataFrame(rows, "family long, node long, x double").repartition(3)
    links = groups.links_through_hubs(table, "family", "node", 7, _near_numbers)
    got = {r.node: r.component for r in groups.connected_components(links).collect()}
    want = {i: 0 for i in range(60)} | {1000 + i: 1000 + i % 3 for i in range(90)} | {3000: 3000, 3001: 3000}
    assert got == want


def test_copies_take_work_in_proportion_to_their_number(spark):
    compared = spark.sparkContext.accumulator(0)

    def counted(rows):
        compared.add(len(rows))
        return _near_numbers(rows)

    for n in (300, 600):
        before = compared.value
        copies = spark.range(n).selectExpr("1L as family", "id as node", "0D as x")
        assert groups.links_through_hubs(copies, "family", "node", 10, counted).count() == n - 1
        # The hub is in each block of ten.
        assert n <= compared.value - before <= 1.2 * n


def test_near_duplicates_with_int_ids(spark):
    base = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(30)], "doc_id int, text string")
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {0}


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_of_a_large_group_connect_all_members(spark, monkeypatch):
    monkeypatch.setattr(near, "POSTING_BLOCK", 7)
    monkeypatch.setattr(near, "FAMILY_BLOCK", 5)
    base = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(60)], "doc_id long, text string")
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {0}


def test_long_words_and_texts_shingle_alike():
    long = "a" * (_BLOCK + 5)
    text = " ".join(["b c", long, "d"] + ["word"] * (_BLOCK // 4))
    short, whole = shingle_sets(["b c d", text])
    assert len(short) == 1 and len(whole) == 5
    assert np.array_equal(shingle_sets([text.upper()])[0], whole)


@pytest.mark.parametrize("links,expected", [([(1, 2), (2, 3), (9, 8)], {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}), ([(i, i + 1) for i in range(40)], dict.fromkeys(range(41), 0)), ([], {})])
def test_connected_components(spark, links, expected):
    found = groups.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = spark.createDataFrame([(1, "a", 0), (5, "a", 1), (3, "a ", 2), (4, None, 3), (2, "", 4), (None, "a", 5)], "doc_id long, text string, keep_id int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, new_index(docs)).collect()}
    assert got == {1: (5, 3, False), 5: (5, 3, True), None: (5, 3, False), 3: (3, 1, True), 4: (4, 2, True), 2: (4, 2, False)}


def test_index_remembers_earlier_deliveries(spark):
    name = f"index_{uuid.uuid4().hex}"
    index = DigestIndex(spark, name, new_path(spark, name), buckets=4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "a"), (8, "c")], "doc_id long, text string")
    exact_duplicates(first, index).collect()
    assert {r.doc_id: r.kept for r in exact_duplicates(later, index).collect()} == {9: False, 8: True}
    index.add(first)
    assert index.rows().count() == 3
    plan = later.selectExpr("unhex(sha2(text, 256)) digest").join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "Bucketed: true" in plan
