"""Linking profiles against known truth: copies of profiles, damaged for the tests."""

from __future__ import annotations

import random

import pytest

from churnlend.operators.linkage import FIELDS, KEYS, _sharing, learn_matches, link_profiles, name_sounds
from churnlend.schemas import CUSTOMER_INFO
from churnlend.sources.tables import read_table


@pytest.mark.parametrize("spellings", [("Biçəməter", "BICHAMATER ", "Bicemeter", "Бичэмэтер"), ("Şaxül", "Shakhul", "шахюл"), ("Töjəlov", "Тёжэлов", "Tojalov")])
def test_spellings_of_one_name(spark, spellings):
    rows = spark.createDataFrame([(s,) for s in spellings], "name string")
    assert rows.select(name_sounds("name")).distinct().count() == 1


def _damaged(row, cif: int, rng: random.Random):
    values = row.asDict()
    for field in rng.choice([["name"], ["surname"], ["name", "surname"], []]):
        if word := values[field]:
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + word[at : at + 2][::-1] + word[at + 2 :], word[:at] + "k" + word[at:]])
            values[field] = rng.choice([word, word.upper(), word.replace("ə", "e").replace("ş", "sh")])
    if rng.random() < 0.2:
        values[rng.choice(["job", "marital", "age", "country", "gender"])] = None
    if rng.random() < 0.1:
        values["age"] = 44
    return (cif, *[values[f] for f in CUSTOMER_INFO.names[1:]])


def test_damaged_copies_find_their_person(spark, data_dir):
    profiles = read_table(spark, f"{data_dir}/sf0.01", "customer_info")
    rng, rows = random.Random(7), sorted(profiles.collect())
    known, strangers = rows[:5000], rows[5000:5200]
    truth, typed = {}, []
    for i, row in enumerate(rng.sample(known, 400) + strangers):
        truth[-i - 1] = row.cif if i < 400 else None
        typed.append(_damaged(row, -i - 1, rng))
    found = link_profiles(spark.createDataFrame(typed, CUSTOMER_INFO), spark.createDataFrame(known, CUSTOMER_INFO)).collect()
    assert sorted(r.cif for r in found) == sorted(truth)
    sure = [r for r in found if r.probability >= 0.5]
    right = sum(truth[r.cif] == r.matched_cif for r in sure)
    assert right >= 0.95 * len(sure) and right >= 0.9 * 400


def test_namesakes_alike_in_everything_share_the_chance(spark):
    person = ("Elia", "Fawcett", "F", 40, "clerk", "single", "secondary", "Xland")  # made up
    others = [(i, f"N{chr(97 + i % 26)}{chr(97 + i // 26)}", f"S{chr(97 + i % 25)}", "M", 20 + i % 50, "driver", "married", "primary", "Yland") for i in range(100, 400)]
    known = spark.createDataFrame([(1, *person), (2, *person), *others], CUSTOMER_INFO)
    new = spark.createDataFrame([(9, *person), (8, *[None] * 8)], CUSTOMER_INFO)
    found = {r.cif: r for r in link_profiles(new, known).collect()}
    assert found[9].matched_cif == 1 and 0.3 < found[9].probability <= 0.5
    assert found[8].matched_cif is None and found[8].probability == 0
    assert link_profiles(new, known.limit(0)).count() == 2 and link_profiles(new.limit(0), known).count() == 0


def test_learning_recovers_planted_shares():
    # Two fields; of 10,000 pairs 30 % are true. True pairs agree in 95 and 80 %, others in 1 and 20 %.
    counts = {}
    for a, b in (("1", "1"), ("1", "3"), ("3", "1"), ("3", "3")):
        p = lambda equal, digit: equal if digit == "1" else 1 - equal
        counts[a + b] = round(3000 * p(0.95, a) * p(0.8, b) + 7000 * p(0.01, a) * p(0.2, b))
    chance = [{"1": 0.01, "2": 1e-9, "3": 0.99}, {"1": 0.2, "2": 1e-9, "3": 0.8}]
    first, second = learn_matches(counts, chance, [0, 1])
    assert first["1"] == pytest.approx(0.95, abs=0.01) and second["1"] == pytest.approx(0.8, abs=0.01)


def _within_one_error(a: str, b: str) -> bool:
    cut = lambda w: {w} | {w[:i] + w[i + 1 :] for i in range(len(w))}
    return bool(cut(a) & cut(b))


def test_pairs_meet_once_and_profiles_are_not_broadcast(spark, capsys):
    rng = random.Random(5)
    values = {"name": ["ana", "anna", "ivo", None], "surname": ["koral", "kora", "korla", "mit", None], "gender": ["F"], "age": [30, 31], "job": ["clerk", None], "marital": ["single"], "education": ["none"], "country": ["x", "y"]}
    made = lambda n, start: [(str(start + i), *[rng.choice(values[f]) for f in FIELDS]) for i in range(n)]  # made up
    new, known = made(60, 0), made(80, 1000)
    frame = lambda rows: spark.createDataFrame(rows, "who string, name string, surname string, gender string, age int, job string, marital string, education string, country string")
    pairs = _sharing(frame(new), frame(known), KEYS)

    def agree(a, b, field: str) -> bool:
        x, y = (row[1 + FIELDS.index(field.lstrip("~"))] for row in (a, b))
        return x is not None and y is not None and (x == y or field[0] == "~" and _within_one_error(x, y))

    want = [(a[0], b[0]) for a in new for b in known if any(all(agree(a, b, f) for f in fields) for fields in KEYS)]
    assert len(want) > 100 and sorted(tuple(r) for r in pairs.select("a.who", "b.who").collect()) == sorted(want)
    capsys.readouterr()
    pairs.explain()
    # Each profile is repeated for its keys, so what looks small enough to broadcast may fill the memory.
    assert "SortMergeJoin [list" in capsys.readouterr().out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_branch_profile_gets_one_row(spark, data_dir, scale):
    typed, known = (read_table(spark, f"{data_dir}/{scale}", t) for t in ("branch_profiles", "customer_info"))
    found = link_profiles(typed, known).collect()
    assert sorted(r.cif for r in found) == sorted(r.cif for r in typed.collect())
    assert sum(r.probability > 0.9 for r in found) > 0.5 * len(found) and all(0 <= r.probability <= 1 for r in found)
