"""Classifiers by held-out accuracy, and nearest vectors by recall against brute force."""

from __future__ import annotations

import random

import numpy as np

from churnlend.llm.nearest_vectors import nearest_vectors
from churnlend.llm.quality import fit_quality, score_quality
from churnlend.llm.toxicity import SENTENCE, _sentences, fit_documents, fit_words, score_toxicity

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zu", "an", "er"]
INSULTS = ["grobnik", "flaxwit", "dungheap", "spurgle"]  # made up


def _prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def test_toxicity_tolerates_damaged_insults(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        words = _prose(rng, 40)
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    scorer = fit_words(texts, np.array(toxic))
    cases = [("ba lo grobnik ti", 1), ("Flax-wit!", 1), ("d u n g h e a p", 1), ("spurggle", 1), ("ba lo ti", 0), ("", 0), (None, 0), (" ".join(_prose(rng, 20000)), 0), (" ".join(_prose(rng, 9000)) + " grobnik", 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)], "doc_id int, text string, toxicity string")
    got = {r.doc_id: int(r.toxicity >= 0.5) for r in score_toxicity(docs, scorer).collect()}
    assert got == {i: y for i, (_, y) in enumerate(cases)}
    assert score_toxicity(docs.limit(0), scorer).count() == 0


def test_toxicity_tells_cyrillic_words_apart():
    rng = random.Random(8)
    syllables, insults = ["ба", "ке", "ло", "ми", "ну", "ра", "се", "ти", "во", "зу", "ан", "ер"], ["гробник", "флаксвит", "шпургель"]  # made up
    prose = lambda n: ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    toxic = np.arange(600) % 4 == 0
    texts = [" ".join([*prose(20), *([rng.choice(insults)] if t else []), *prose(20)]) for t in toxic]
    scorer = fit_words(texts, toxic)
    found = scorer.probabilities(["ба ло гробник ти", "ФЛАКС-ВИТ!", "ш п у р г е л ь", *(" ".join(prose(200)) for _ in range(50))]) >= 0.5
    assert found.tolist() == [True] * 3 + [False] * 50


def test_threats_made_of_ordinary_words_are_found(spark):
    rng = random.Random(9)
    threat = ["find", "where", "live", "hurt", "burn", "house", "tonight", "family"]  # made up
    ordinary = [*threat, *{"".join(rng.choices(SYLLABLES, k=3)) for _ in range(300)}]
    sentence = lambda words: " ".join(words).capitalize() + "."
    prose = lambda n: [sentence(rng.choices(ordinary, k=rng.randint(6, 12))) for _ in range(n)]
    threaten = lambda: sentence(["you", *rng.sample(threat, 6), "you"])
    # Clean documents hold each of these words too, but never together.
    document = lambda bad: " ".join([*prose(4), *([threaten()] if bad else [sentence(["you", *rng.choices(ordinary, k=7)])]), *prose(4)])
    toxic = np.arange(1200) % 4 == 0
    scorer = fit_documents([document(t) for t in toxic], toxic)
    assert scorer.sentences is not None
    fresh = spark.createDataFrame([(i, document(i % 2 == 1)) for i in range(200)] + [(200, None), (202, "")], "doc_id int, text string")
    found = {r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(fresh, scorer).collect()}
    assert sum(found[i] for i in range(1, 200, 2)) >= 85 and sum(found[i] for i in range(0, 203, 2)) <= 5


def test_sentence_windows_cover_all_letters():
    texts = ["One two three. Four five six!\nSeven", None, "", "x" * 1000, "a.b c? " * 3]
    code, left, first, last, doc = _sentences(texts)
    spans = [(int(d), int(b - a)) for d, a, b in zip(doc, first, last, strict=True)]
    assert [d for d, _ in spans][:3] == [0, 0, 0] and {d for d, _ in spans} == {0, 3, 4}
    assert max(n for _, n in spans) == SENTENCE
    covered = np.zeros(len(code), dtype=bool)
    for a, b in zip(first, last, strict=True):
        covered[a:b] = True
        assert left[a] >= b - a
    assert covered[code > 1].all()


def test_toxicity_without_labels_gives_a_low_score():
    assert (fit_words([], np.array([], dtype=bool)).probabilities(["a", None]) < 0.5).all()


def test_quality_rules_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(700):
        words = _prose(rng, 50)
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality")
    ensemble = fit_quality(docs, labels)
    assert 0 < len(ensemble.weights) < 100
    scored = score_quality(docs, ensemble, name="score").join(labels, "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "x")], "doc_id long, text string, log_words string")
    assert all(0 <= r.quality <= 1 and r.log_words == "x" for r in score_quality(odd, ensemble).collect())


def test_outlying_queries_get_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    dense = np.repeat(rng.normal(size=(40, 32)), 20, axis=0) + 1e-6 * rng.normal(size=(800, 32))
    table = spark.createDataFrame(list(enumerate([*dense.tolist(), *rng.normal(size=(3, 32)).tolist()])), "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, "vec_id >= 798", k=10).collect()
    assert {q: sum(r.query_id == q for r in rows) for q in range(798, 803)} == dict.fromkeys(range(798, 803), 10)


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).round(3).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}  # many equal vectors
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] * 16)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, "vec_id % 20 = 0", k=10).collect()
    hits = 0
    for q in range(0, 640, 20):
        got = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        score = {i: float((np.array(v) * np.array(vectors[q])).sum()) for i, v in vectors.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:10]
        assert [r["rank"] for r in got] == list(range(1, 11)) and all(abs(r.score - score[r.vec_id]) < 1e-12 for r in got)
        hits += len(set(best) & {r.vec_id for r in got})
        if q in (0, 600):
            assert [r.vec_id for r in got] == best
    assert hits >= 0.9 * 320
    assert nearest_vectors(table.limit(0), "true").count() == 0
