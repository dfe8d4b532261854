"""Fuzzy profile linking: hand-checked groups and a brute-force comparison."""

from __future__ import annotations

import random

from churnlend.operators import matching

from tests.fixtures import profiles


def _fold(s: str) -> str:
    s = s.lower().translate(str.maketrans(matching.FOLD_FROM, matching.FOLD_TO))
    s = "".join(c for c in s if c.isalpha())
    out = []
    for c in s:
        if not out or out[-1] != c:
            out.append(c)
    return "".join(out)


def _keys(name, surname):
    if name is None or surname is None:
        return set()
    key = _fold(name) + " " + _fold(surname)
    if len(key) <= 1:
        return set()
    keys = {key}
    keys |= {key[:i] + key[i + 1:] for i in range(len(key))}
    return keys


def _brute_groups(rows):
    """Connected components by comparing the key sets of every pair of profiles."""
    keys = {cif: _keys(n, s) for cif, n, s in rows}
    parent = {cif: cif for cif in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    cifs = sorted(keys)
    for i, a in enumerate(cifs):
        for b in cifs[i + 1:]:
            if keys[a] & keys[b]:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cifs:
        if keys[c]:
            groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() if len(g) > 1 for c in g}


def _result(df):
    return {r.cif: r.match_group for r in df.collect()}


def test_spelling_transliteration_and_typos_link(spark):
    rows = [
        (1, "Əli", "Məmmədov", "M"),
        (2, "Ali", "Mammadov", "M"),      # transliterated
        (3, "ALI ", "Mamedov", "M"),      # doubled letter dropped, case, spaces
        (4, "Leyla", "Hasanova"),
        (5, "Leyla", "Hasanovaa"),        # typed letter doubled
        (6, "Leyla", "Hsanova"),          # one letter missing
        (7, "Nigar", "Quliyeva"),         # nobody else
        (8, None, "Quliyeva"),            # no name: never linked
        (9, "Kamran", "Aliyev", "M"),
        (10, "Kamran", "Aliyev", "M"),    # exact repeat
    ]
    got = _result(matching.namesake_fuzzy_match(profiles(spark, rows)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 9: 9, 10: 9}


def test_chains_join_into_one_group(spark):
    # b is one typo from a and c is one typo from b, so all three share a group.
    rows = [(1, "Samira", "Abdullayeva"), (2, "Samira", "Abdulayeva"), (3, "Samira", "Abdulayev")]
    got = _result(matching.namesake_fuzzy_match(profiles(spark, rows)))
    assert got == {1: 1, 2: 1, 3: 1}


def test_matches_brute_force_on_random_names(spark):
    rng = random.Random(7)
    first = ["Aysel", "Aysell", "Aysal", "Rashad", "Rəşad", "Rasad", "Tural", "Turral", "Elvin", "Elvn", None]
    last = ["Aliyev", "Əliyev", "Alliyev", "Huseynov", "Hüseynov", "Huseynova", "Kazimov", "Kazımov", ""]
    rows = [(i, rng.choice(first), rng.choice(last)) for i in range(1, 301)]
    got = _result(matching.namesake_fuzzy_match(profiles(spark, rows)))
    assert got == _brute_groups(rows)


def test_a_common_name_is_compared_once(spark):
    rows = [(i, "Aysel", "Aliyeva") for i in range(1, 201)] + [(300, "Aysl", "Aliyeva"), (400, "Tural", "Kazimov"), (400, "Nigar", "Quliyeva"), (401, "Nigar", "Quliyev")]
    made = profiles(spark, rows)  # made up; number 400 has two names
    people = matching.profile_names(made)
    assert matching.name_keys(people).filter("word = 'aysel aliyeva'").count() == 14
    got = matching.namesake_fuzzy_match(made).collect()
    assert {(r.cif, r.match_group, r.group_size) for r in got} == {(i, 1, 201) for i in [*range(1, 201), 300]} | {(400, 400, 2), (401, 400, 2)}
    assert len(got) == 204
