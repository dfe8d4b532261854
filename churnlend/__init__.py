"""Churn analytics and credit decisions for a retail bank, as Spark DataFrame jobs.

Every operator takes DataFrames and returns a lazy DataFrame; only the jobs in
``churnlend.plans.jobs`` and ``churnlend.streaming`` write data.
"""

__all__ = ["schemas"]
