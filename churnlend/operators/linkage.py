"""Linking profiles typed in anew to the customers they belong to, by probability.

Two profiles are compared field by field. Each outcome (equal, one typing error, different) is evidence
for or against one person, as strong as it is likelier among true pairs than among random ones. How
likely it is among true pairs is learned by expectation-maximisation, without known matches: pairs with
equal names teach how often the other fields change, pairs that agree in all other fields teach how
often names are mistyped.

Only pairs that share one of several keys are compared, so one damaged field hides nobody. Profiles alike
in every field are compared once for all: namesakes of one age, job and country add up, and don't multiply.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlend.sources.snapshots import ensure_checkpoint_dir

NAMES = ("name", "surname")
TRAITS = ("gender", "age", "job", "marital", "education", "country")
FIELDS = (*NAMES, *TRAITS)
KEYS = (
    ("name", "~surname", "country"),
    ("name", "~surname", "age"),
    ("name", "surname", "job"),
    ("~name", "surname", "country"),
    ("~name", "surname", "age"),
    ("~surname", "age", "country"),
    ("~surname", "age", "job"),
    ("~surname", "job", "marital", "education", "country"),
    TRAITS,
)
"""Fields that must all agree for two profiles to be compared; one of these lists is enough.
A name marked with ~ may have one typing error."""

SAMPLE = 5000
"""New profiles, at most, from which the weights are learned."""
RANDOM_PARTNERS = 50
"""Random pairs made for each of them."""

# One letter for all spellings of a sound, as (from, to) strings of equal length: letters of the bank's
# alphabets with their plain forms (schwa is written both "a" and "e"), then the Cyrillic ones.
SOUNDS_FROM = "eəıöüçşğxáàâäãåéèêëíìîïóòôõúùûñýžбвгдеёжзийклмнопрстуфхцчшщыэюяа"
SOUNDS_TO = "aaioucsghaaaaaaaaaaiiiioooouuunyzbvgdaojziyklmnoprstufhccssiauaa"

MISSING, EQUAL, CLOSE, DIFFERENT = "0", "1", "2", "3"


def name_sounds(value: str) -> Column:
    """A name in plain letters: without case, spaces and doubled letters, and with one letter for each sound."""
    plain = F.translate(F.lower(F.col(value)), SOUNDS_FROM, SOUNDS_TO)
    for pair, letter in (("ch", "c"), ("sh", "s"), ("kh", "h"), ("zh", "j"), ("gh", "g")):
        plain = F.replace(plain, F.lit(pair), F.lit(letter))
    plain = F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}]", ""), r"(.)\1+", "$1")
    return F.when(plain != "", plain)


def _people(profiles: DataFrame) -> DataFrame:
    """One row for all profiles alike in every field: who, the fields, the smallest cif and their number."""
    word = lambda c: F.when(~F.lower(F.trim(c)).isin("", "unknown"), F.lower(F.trim(c)))
    fields = {
        **{c: name_sounds(c) for c in NAMES},
        "gender": F.when(F.upper(F.trim("gender")).isin("F", "M"), F.upper(F.trim("gender"))),
        "age": F.when(F.col("age").between(1, 120), F.col("age")),  # others are placeholders
        **{c: word(c) for c in TRAITS[2:]},
    }
    rows = profiles.select("cif", *[v.alias(c) for c, v in fields.items()]).withColumn("who", F.md5(F.to_json(F.struct(*FIELDS)).cast("binary")))
    return rows


def _alike(rows: DataFrame) -> DataFrame:
    return rows.groupBy("who", *FIELDS).agg(F.min("cif").alias("cif"), F.count(F.lit(1)).alias("people"))


def _agreement(a: str, b: str) -> Column:
    """How two profiles compare: one digit for each field."""

    def digit(field: str) -> Column:
        x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        close = F.lit(False)
        if field in NAMES:
            errors = F.levenshtein(x, y)
            letters = lambda v: F.array_sort(F.split(v, ""))
            close = (errors <= 1) | ((errors == 2) & (letters(x) == letters(y)))  # two letters swapped
        return F.when(x.isNull() | y.isNull(), MISSING).when(x == y, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)

    return F.concat(*[digit(f) for f in FIELDS])


def _near_names(new: DataFrame, known: DataFrame, field: str) -> DataFrame:
    """For each new name the known ones within one typing error: equal once each has lost the right letter, or none.

    Every name is looked up once, however many people have it.
    """
    shorter = F.expr("transform(sequence(1, length(word)), i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))")
    words = lambda rows: rows.select(F.col(field).alias("word")).dropna().distinct()
    cut = lambda rows, name: words(rows).select(F.col("word").alias(name), F.explode(F.array_union(F.array("word"), shorter)).alias("short"))
    return cut(new, field).join(cut(known, "near"), "short").groupBy(field).agg(F.collect_set("near").alias(f"near_{field}"))


def _keys(number: int, fields: Sequence[str], near: bool) -> Column:
    """The hashes under which a row is found for one list of fields; NULL if one of them is missing.

    Known rows have one. With `near`, there is one for each known name close to the row's own.
    """
    plain = [F.col(f) for f in fields if f[0] != "~"]
    mistyped = [f[1:] for f in fields if f[0] == "~"]
    names = F.array(F.lit("")) if not mistyped else F.col(f"near_{mistyped[0]}") if near else F.array(mistyped[0])
    complete = reduce(Column.__and__, [F.col(f.lstrip("~")).isNotNull() for f in fields])
    return F.when(complete, F.transform(names, lambda v: F.struct(F.lit(number).alias("list"), F.xxhash64(F.lit(number), v, *plain).alias("key"))))


def _sharing(new: DataFrame, known: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Pairs (a, b) of rows, as structs, that agree in all fields of one of `keys`; each pair once.

    A pair that agrees in several lists counts where it meets under the first of them, so no pairs are
    gathered to find repeated ones.
    """
    for field in NAMES:
        if any(f"~{field}" in fields for fields in keys):
            new = new.join(_near_names(new, known, field), field, "left")

    def side(rows: DataFrame, name: str, near: bool) -> DataFrame:
        found = F.flatten(F.array_compact(F.array(*[_keys(i, fields, near) for i, fields in enumerate(keys)])))
        return rows.select(F.explode(found).alias("found"), F.struct(*rows.columns).alias(name)).select("found.*", name)

    agree = lambda f: F.array_contains(f"a.near_{f[1:]}", F.col(f"b.{f[1:]}")) if f[0] == "~" else F.col(f"a.{f}") == F.col(f"b.{f}")
    first = F.coalesce(*[F.when(reduce(Column.__and__, map(agree, fields)), i) for i, fields in enumerate(keys)])
    # Each row is repeated for its keys, which Spark doesn't foresee: sides that look small enough to broadcast may not be.
    return side(new, "a", True).join(side(known, "b", False).hint("merge"), ["list", "key"]).filter(first == F.col("list")).select("a", "b")


def _counted(pairs: DataFrame) -> dict[str, int]:
    """How often each outcome of a comparison occurs: some thousand outcomes exist, whatever the table."""
    return {r[0]: r[1] for r in pairs.groupBy(_agreement("a", "b")).agg(F.sum("b.people")).collect()}


def _random_pairs(new: DataFrame, known: DataFrame) -> DataFrame:
    """`RANDOM_PARTNERS` profiles for each of a bounded sample, by their places in a shuffled order."""
    number = F.row_number().over(Window.orderBy(F.xxhash64("who"))) - 1
    partners = known.orderBy(F.xxhash64("who")).limit(SAMPLE).withColumn("at", number).select("at", F.struct(*known.columns).alias("b"))
    n = partners.count()
    shifts = F.sequence(F.lit(0), F.lit(RANDOM_PARTNERS - 1))
    places = F.transform(shifts, lambda k: F.pmod(number + k * 97, F.lit(max(n, 1))))
    rows = new.withColumn("places", places)
    return rows.select(F.struct(*new.columns).alias("a"), F.explode("places").alias("at")).join(partners, "at").select("a", "b")


def _shares(counts: dict[str, float], place: int) -> dict[str, float]:
    """The share of each outcome of one field where it is known; none is impossible."""
    kinds = (EQUAL, CLOSE, DIFFERENT)
    total = {k: 0.5 + sum(n for outcome, n in counts.items() if outcome[place] == k) for k in kinds}
    return {k: total[k] / sum(total.values()) for k in kinds}


def learn_matches(counts: dict[str, int], chance: list[dict[str, float]], places: Sequence[int], rounds: int = 200) -> list[dict[str, float]]:
    """Shares of each outcome among true pairs, for the fields at `places`, by expectation-maximisation.

    `counts` has pairs of which an unknown part are true ones; `chance` the shares among random pairs.
    """
    match, part = [{EQUAL: 0.9, CLOSE: 0.05, DIFFERENT: 0.05} for _ in places], 0.5
    for _ in range(rounds):
        true = {}
        for outcome, n in counts.items():
            odds = part / (1 - part)
            for i, p in enumerate(places):
                if outcome[p] != MISSING:
                    odds *= match[i][outcome[p]] / chance[p][outcome[p]]
            true[outcome] = n * odds / (1 + odds)
        part = min(max(sum(true.values()) / max(sum(counts.values()), 1), 1e-6), 1 - 1e-6)
        match = [_shares(true, p) for p in places]
    return match


def field_weights(new: DataFrame, known: DataFrame) -> list[dict[str, float]]:
    """For each field and outcome, how much likelier it is for one person than for two."""
    sample = new.orderBy(F.xxhash64("who")).limit(SAMPLE).persist()
    try:
        random = _counted(_random_pairs(sample, known))
        chance = [_shares(random, p) for p in range(len(FIELDS))]
        traits, names = range(len(NAMES), len(FIELDS)), range(len(NAMES))
        match = learn_matches(_counted(_sharing(sample, known, [TRAITS])), chance, names)
        match += learn_matches(_counted(_sharing(sample, known, [NAMES])), chance, traits)
    finally:
        sample.unpersist()
    return [{MISSING: 1.0, **{k: m[k] / c[k] for k in m}} for m, c in zip(match, chance, strict=True)]


def _matched_part(totals: DataFrame, known: int) -> float:
    """The part of the new profiles whose person is known, given each one's summed evidence."""
    # Evidence in steps of a tenth of a doubling: a bounded table.
    rows = totals.groupBy(F.round(F.log2(F.col("evidence")), 1).alias("e")).agg(F.sum("n").alias("n")).collect()
    found, part = [(2 ** r["e"] / known, r["n"]) for r in rows if r["e"] is not None], 0.5
    every = sum(r["n"] for r in rows)
    for _ in range(100):
        true = sum(n * part * e / (1 - part + part * e) for e, n in found)
        part = min(max(true / max(every, 1), 0.001), 0.999)
    return part


def link_profiles(new: DataFrame, known: DataFrame) -> DataFrame:
    """(cif, matched_cif, probability) for each of the profiles `new`.

    `matched_cif` is the likeliest of the `known` customers, the smallest number among equals, and
    `probability` the chance that it is the same person: customers alike in every field share it. A profile
    that agrees with nobody in any of `KEYS` has no match and a probability of 0.
    """
    ensure_checkpoint_dir(new.sparkSession)
    rows = _people(new)
    people, customers = _alike(rows).checkpoint(), _alike(_people(known)).checkpoint()
    total = customers.agg(F.sum("people")).first()[0] or 0
    if not total:
        return new.select("cif", F.lit(None).cast("bigint").alias("matched_cif"), F.lit(0.0).alias("probability"))
    weights = field_weights(people, customers)
    digits = [F.substring("agreement", p + 1, 1) for p in range(len(FIELDS))]
    factor = lambda p: reduce(lambda other, kv: F.when(digits[p] == kv[0], F.lit(kv[1])).otherwise(other), weights[p].items(), F.lit(1.0))
    compared = _sharing(people, customers, KEYS).select("a.who", "b.cif", "b.people", _agreement("a", "b").alias("agreement"))
    # Customers who compare alike are summed up where they are found: pairs don't travel.
    alike = compared.groupBy("who", "agreement").agg(F.min("cif").alias("cif"), F.sum("people").alias("people"))
    judged = alike.withColumn("evidence", reduce(Column.__mul__, [factor(p) for p in range(len(FIELDS))]))
    best = judged.groupBy("who").agg(F.max(F.struct("evidence", -F.col("cif"))).alias("best"), F.sum(F.col("people") * F.col("evidence")).alias("evidence")).checkpoint()
    totals = people.join(best.select("who", "evidence"), "who", "left").select(F.col("people").alias("n"), "evidence")
    part = _matched_part(totals, total)
    chance = F.lit(part / total)
    found = best.select("who", (-F.col("best.col2")).alias("matched_cif"), (chance * F.col("best.evidence") / (1 - part + chance * F.col("evidence"))).alias("probability"))
    return rows.select("cif", "who").join(found, "who", "left").select("cif", "matched_cif", F.coalesce("probability", F.lit(0.0)).alias("probability"))
