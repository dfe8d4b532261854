"""Edge cases of parsing, rates and column profiles."""

from churnlend.functions.text import parse_decimal, parse_integer
from churnlend.operators import matching
from churnlend.operators.history import churn_trend_by_batch
from tests.fixtures import profiles


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [tuple(r) for r in rows.select(parse_integer("v", "int"), parse_decimal("v", 12, 2).cast("int")).collect()] == [(None, None), (12, 12)]


def test_month_without_churn_flags_has_no_rate(spark):
    rows = spark.createDataFrame([("2026-01", None, None)], "batch_id string, churn int, balance decimal(12,2)")
    assert churn_trend_by_batch(rows).first()["churn_rate"] is None


def test_names_link_in_every_script_and_length(spark):
    people = [(1, "Ali", "Can"), (2, "Ali", "Cn"), (3, "Иван", "Петров"), (4, "Иван", "Петров"), (5, "Anna", "Петрова"), (6, "Anna", "Сидорова"), (7, "Anna", "王")]
    found = {r.cif: r.match_group for r in matching.namesake_fuzzy_match(profiles(spark, people)).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3}
