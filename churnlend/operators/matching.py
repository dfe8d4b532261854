"""Fuzzy linking of customer profiles that probably belong to the same person.

Names are folded to a plain form: lower case; the letters of the bank's
alphabets (Azerbaijani, Turkish and accented Latin) mapped to ASCII;
doubled letters collapsed; anything but letters removed. That absorbs case,
spacing, transliteration and doubling differences. For one typing error,
each folded key also emits its one-letter deletions: two keys
within one insertion, deletion or substitution share a deletion.

Names and keys form a graph, and the groups are its connected components.
They are found by min-label propagation: alternating grouped minimums over
keys and over names until no label changes. Only distinct names take part, so
a name shared by a million profiles is compared once, and no pair of profiles
is ever built. Each round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlend.operators.joins import salted_join
from churnlend.sources.snapshots import ensure_checkpoint_dir

# Letters folded to ASCII, as (from, to) strings of equal length: Azerbaijani
# and Turkish letters (schwa romanised as "a", as in Aliyev), then common
# accented Latin letters.
FOLD_FROM = "əıöüşçğáàâäãåéèêëíìîïóòôõúùûñýž"
FOLD_TO = "aiouscgaaaaaaeeeeiiiioooouuunyz"

def folded(value: str | Column) -> Column:
    """The plain form of a name: lower case, letters of any script, no doubled letters."""
    v = F.col(value) if isinstance(value, str) else value
    v = F.translate(F.lower(v), FOLD_FROM, FOLD_TO)
    v = F.regexp_replace(v, r"[^\p{L}\p{M}]", "")
    return F.regexp_replace(v, r"(.)\1+", "$1")


def profile_names(profiles: DataFrame) -> DataFrame:
    """(cif, words): the folded full names of each profile that has one; several if its number repeats with other names."""
    named = profiles.filter(F.col("cif").isNotNull() & F.col("name").isNotNull() & F.col("surname").isNotNull())
    words = named.select("cif", F.concat_ws(" ", folded("name"), folded("surname")).alias("word")).filter(F.length("word") > 1)
    return words.groupBy("cif").agg(F.collect_set("word").alias("words"))


def name_keys(people: DataFrame) -> DataFrame:
    """(word, key) edges: each distinct name with itself and its one-letter deletions, and the names of one profile."""
    shorter = F.expr("transform(sequence(1, length(word)), i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))")
    words = people.select(F.explode("words").alias("word")).distinct()
    one_profile = people.filter(F.size("words") > 1).select(F.explode("words").alias("word"), F.concat(F.lit("#"), "cif").alias("key"))
    return words.select("word", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("key")).unionByName(one_profile)


def _label_total(labels: DataFrame) -> int:
    """Sum of all labels. Labels never grow, so an unchanged sum means no label changed."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0] or 0


def name_groups(people: DataFrame) -> DataFrame:
    """(word, label): the smallest cif of each name's connected component.

    Runs until no label changes, however long the chains of similar names are.
    A key belongs to few distinct names, those one letter longer, so no join is skewed.
    """
    edges = name_keys(people).persist()
    try:
        labels = people.select("cif", F.explode("words").alias("word")).groupBy("word").agg(F.min("cif").alias("label")).checkpoint()
        total, before = _label_total(labels), None
        while total != before:
            per_key = edges.join(labels, "word").groupBy("key").agg(F.min("label").alias("label"))
            labels = edges.join(per_key, "key").groupBy("word").agg(F.min("label").alias("label")).checkpoint()
            total, before = _label_total(labels), total
        return labels
    finally:
        edges.unpersist()


def match_groups(profiles: DataFrame) -> DataFrame:
    """(cif, match_group, group_size): the smallest cif of the profile's group and its number of profiles.

    Profiles meet the group of their name in a salted join, since a very common
    name can hold a large share of them.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    people = profile_names(profiles).checkpoint()
    labels = name_groups(people)
    named = people.select("cif", F.col("words")[0].alias("word"))
    holders = named.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(labels, "word")
    sizes = holders.groupBy("label").agg(F.sum("n").alias("group_size"))
    groups = labels.join(sizes, "label").select("word", F.col("label").alias("match_group"), "group_size")
    return salted_join(named, groups, "word", salt_by=["cif"], how="inner").drop("word")


def namesake_fuzzy_match(profiles: DataFrame) -> DataFrame:
    """Profiles linked to at least one other profile, with their group and its size."""
    linked = match_groups(profiles).filter(F.col("group_size") > 1)
    return linked.join(profiles.select("cif", "name", "surname"), "cif").select("cif", "name", "surname", "match_group", "group_size")
