"""The lending budget on small tables: never exceeded, fair within a score, and spent on the best scores."""

from __future__ import annotations

from decimal import Decimal

import pytest

from churnlend.operators.budget import allocate_credit_budget
from tests.fixtures import accounts


@pytest.mark.parametrize(("budget", "granted"), [
    ("0", [0, 0, 0, 0]), ("0.001", ["0.001", 0, 0, 0]), ("199.999", ["199.999", 0, 0, 0]), ("200", [200, 0, 0, 0]), ("300", [200, "33.333", "66.666", 0]),
    ("800", [200, 200, 400, 0]), ("800.001", [200, 200, 400, "0.001"]), ("9999", [200, 200, 400, 20]), (None, [200, 70, 140, 0]),
])
def test_budget_is_shared_by_score(spark, budget, granted):
    table = accounts(spark, [(1, 900, "100", 0), (2, 700, "100", 0), (3, 700, "200", 0), (4, 500, "10", 0), (5, 990, "100", 1), (6, 990, "-5", 0), (7, None, "9", 0)])
    rows = sorted(allocate_credit_budget(table, None if budget is None else Decimal(budget)).collect())
    assert [r.granted for r in rows] == [Decimal(str(g)) for g in granted]
    assert [r.customer_id for r in rows] == [1, 2, 3, 4]
