"""The churn reports as the text lines the desk reads.

Printing is a projection: every result row becomes one or two strings built
with ``concat_ws`` (which, unlike ``||``, treats NULL as empty text) and the
bank's number format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.functions.text import plain_number


def _lines(df: DataFrame, report: str, *lines) -> DataFrame:
    return df.select(F.explode(F.array(*lines)).alias("line")).select(F.lit(report).alias("report"), "line")


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def report_line(df: DataFrame, labels: dict[str, str]):
    """One printed line per row: each column's label followed by its value, in ``labels`` order.

    Numbers print in the bank's plain format, text as stored, NULL as nothing.
    """
    parts = []
    for column, label in labels.items():
        numeric = isinstance(df.schema[column].dataType, T.NumericType)
        parts += [F.lit(label), plain_number(column) if numeric else _text(column)]
    return F.concat_ws("", *parts)


def report_lines(result: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Each result row rendered as one ``line``, such as ``Gender: F Count: 27``."""
    return result.select(report_line(result, labels).alias("line"))


def gender_lines(top_gender: DataFrame) -> DataFrame:
    """'Gender: <g> Count: <n>'."""
    return _lines(top_gender, "gender", report_line(top_gender, {"gender": "Gender: ", "churn_count": " Count: "}))


def salary_lines(band: DataFrame) -> DataFrame:
    """Two lines per customer: 'Customer_id : <id>' and 'Salary: <s>'."""
    return _lines(
        band,
        "salary",
        F.concat_ws("", F.lit("Customer_id : "), plain_number("customer_id")),
        F.concat_ws("", F.lit("Salary: "), plain_number("estimated_salary")),
    )


def country_lines(countries: DataFrame) -> DataFrame:
    """Two lines per country: the count, then the country."""
    return _lines(countries, "country", plain_number("count_of_churn"), _text("country"))


def balance_lines(balances: DataFrame) -> DataFrame:
    """' Customer: <id> Balance: <b>' (with the leading space)."""
    return _lines(balances, "balance", report_line(balances, {"customer_id": " Customer: ", "balance": " Balance: "}))


def churn_report_lines(
    top_gender: DataFrame, salary_band: DataFrame, countries: DataFrame, balances: DataFrame
) -> DataFrame:
    """All four churn reports as (report, line) rows."""
    return (
        gender_lines(top_gender)
        .unionByName(salary_lines(salary_band))
        .unionByName(country_lines(countries))
        .unionByName(balance_lines(balances))
    )
