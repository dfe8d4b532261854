"""Small hand-built tables for the edge-case tests."""

from __future__ import annotations

from decimal import Decimal

from churnlend.schemas import CUSTOMER_CHURN_INFO, CUSTOMER_INFO


def D(x):
    return None if x is None else Decimal(str(x))


def accounts(spark, rows):
    """rows: (customer_id, credit_score, balance, churn[, max_cre_amount]) tuples."""
    full = []
    for r in rows:
        cid, score, bal, churn = r[:4]
        limit = r[4] if len(r) > 4 else None
        full.append((cid, score, 3, D(bal), 1, 1, 1, D(50000), churn, D(limit)))
    return spark.createDataFrame(full, CUSTOMER_CHURN_INFO)


def profiles(spark, rows):
    """rows: (cif, name, surname[, gender, country]) tuples."""
    full = []
    for r in rows:
        cif, name, surname = r[:3]
        gender = r[3] if len(r) > 3 else "F"
        country = r[4] if len(r) > 4 else "Xland"
        full.append((cif, name, surname, gender, 40, "clerk", "single", "secondary", country))
    return spark.createDataFrame(full, CUSTOMER_INFO)
