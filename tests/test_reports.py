"""The bank's number format in printed report lines."""

from __future__ import annotations

from decimal import Decimal

from churnlend.functions.text import plain_number


def test_plain_number(spark):
    values = ["1200.00", "1200.50", "0.50", "-0.50", "0.00", None, "-12.30", "100.00"]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "x decimal(12,2)")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["1200", "1200.5", ".5", "-.5", "0", "", "-12.3", "100"]


def test_plain_integers(spark):
    df = spark.createDataFrame([(0,), (10,), (-7,)], "x bigint")
    assert [r[0] for r in df.select(plain_number("x")).collect()] == ["0", "10", "-7"]


def test_report_lines_label_every_column(spark):
    from churnlend.operators.reports import report_lines

    df = spark.createDataFrame(
        [("F", 27), (None, 3), ("M", None)], "gender string, churn_count bigint"
    )
    got = [r[0] for r in report_lines(df, {"gender": "Gender: ", "churn_count": " Count: "}).collect()]
    assert got == ["Gender: F Count: 27", "Gender:  Count: 3", "Gender: M Count: "]
    money = spark.createDataFrame([(7, Decimal("1500.50"))], "customer_id bigint, balance decimal(12,2)")
    line = report_lines(money, {"customer_id": " Customer: ", "balance": " Balance: "}).first()[0]
    assert line == " Customer: 7 Balance: 1500.5"
