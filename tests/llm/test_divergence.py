"""Distances between sources against plain Python, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnlend.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def _expected(rows, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    uses, documents = {}, {}
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        uses.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    share = lambda count, total, terms: 1 + 1_000_000_000 * (count + 2) // (total + 2 * terms)
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for (lang, source), mine in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        every = Counter()
        for (other, _), counts in uses.items():
            if other == lang:
                every.update(counts)
        total = lambda counts: sum(counts[t] for t in kept)
        of = lambda counts, n: {t: share(counts[t], n, len(kept)) for t in kept}
        own, whole = of(mine, total(mine)), of(every, total(every))
        far = []
        for (l, item), counts in uses.items():
            if l == lang and item != source:
                theirs = of(counts, total(counts))
                far.append((item, sum(distance(own[t], theirs[t]) for t in kept)))
        telling = [(t, distance(own[t], whole[t])) for t in kept if mine[t] and own[t] > whole[t]]
        for part, found, limit in (("pair", far, None), ("term", telling, 10)):
            ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:limit]
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def _rows(n: int):
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Über", "ÜBER", "слово", "I'm", "x1y", "The", "the", "𝒳"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, weights, k=rng.randrange(60)))
        rows.append((i, rng.choice([text, text, text, None, ""]), rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "é", None]), "clash", 1))
    return rows + [(n, "-", "only", "x", "", 0), (n, "12", "only", "y", "", 0), (n, None, "en", "silent", "", 0)]


@pytest.mark.parametrize("least", [1, 4])
def test_matches_plain_python(spark, least):
    rows = _rows(300)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least)
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, least)


def test_nothing_and_one_long_text(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "word Other " * 2_000_000, "en", "a", "", 0), (2, "word", "en", "b", "", 0)]
    assert sorted(tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), 1).collect()) == _expected(rows, 1)
