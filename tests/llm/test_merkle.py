"""The manifest of documents against one worked out in plain Python, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import pytest

from churnlend.llm.merkle import manifest_of_documents
from churnlend.llm.storage import new_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"


def _digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row, text):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], text)]
    return _digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings to the left and right on every level."""
    proofs = [[] for _ in leaves]
    members = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 16)
        for at in runs:
            for k in range(at, min(at + 16, len(leaves))):
                for i in members[k]:
                    proofs[i].append((leaves[at:k], leaves[k + 1 : at + 16]))
        members = [sum(members[at : at + 16], []) for at in runs]
        leaves = [_digest(*leaves[at : at + 16]) for at in runs]
    return leaves[0], proofs


def _expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = [], []
    for source in sources:
        group = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
        trees.append((group, *_tree([_leaf(r, r[1]) for r in group])))
    root, upper = _tree([t[1] for t in trees])
    for (group, subroot, proofs), above in zip(trees, upper, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            path, text = proof + above, row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            again = _leaf(row, text)
            for left, right in path:
                again = _digest(*left, again, *right)
            proof_sha = _digest(*[d for left, right in path for d in left + right])
            out.append((row[0], _leaf(row, row[1]), subroot, root, proof_sha, again, again == root))
    return sorted(out, key=str)


def _rows(n: int):
    rng = random.Random(3)
    sources = [None, "", "é", "z", "big"] + [f"s{i}" for i in range(17)]
    return [(i, rng.choice([None, "", "Über Uns", "plain", f"Text {i}"]), rng.choice([None, "en"]), "big" if i % 3 == 0 else rng.choice(sources), rng.choice([None, i]), "clash", 1) for i in range(n)]


@pytest.mark.parametrize("rows", [_rows(900), _rows(1), [], [(5, "A", "x", "y", 1, "", 0), (5, "B", "x", "y", 1, "", 0), (None, "C", "x", "y", 1, "", 0)] * 2], ids=["many", "one", "none", "repeated ids"])
def test_manifest_matches_plain_python(spark, rows):
    folder = new_path(spark, "made-up")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = sorted((tuple(r) for r in manifest_of_documents(spark, folder).collect()), key=str)
    assert got == (_expected(rows) if rows else [])
    if len(rows) > 100:
        assert {r[-1] for r in got} == {True, False}


def test_manifest_of_a_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = manifest_of_documents(spark, folder)
    assert found.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert found.select("root").distinct().count() == 1
