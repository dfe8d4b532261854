"""Fixed schemas of the bank's tables.

Schemas are declared, never inferred, so a file with a drifted column type fails
at read time instead of silently changing results.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
"""Balances and salaries: 12 digits, 2 decimals."""

LOGGED_AMOUNT = T.DecimalType(10, 2)
"""Amount column of the credit request log."""

APPLIED_AMOUNT = T.DecimalType(14, 2)
"""Amount a customer asks for on an application, before it is fitted to the log."""

OFFER = T.DecimalType(14, 3)
"""Credit offers and stored limits: balance x 5 needs 11 integer digits, x 1.5 needs 3 decimals."""

ACCOUNT_VALUE_COLUMNS = [
    "credit_score",
    "tenure",
    "balance",
    "products_number",
    "credit_card",
    "active_member",
    "estimated_salary",
    "churn",
]
"""The eight non-key columns shared by accounts and the update feed."""

ACCOUNT_COLUMNS = ["customer_id", *ACCOUNT_VALUE_COLUMNS]

PROFILE_TEXT_LIMITS = {
    "name": 20,
    "surname": 30,
    "gender": 3,
    "job": 30,
    "marital": 20,
    "education": 20,
    "country": 30,
}
"""Byte lengths of the profile text columns, in column order."""

CUSTOMER_INFO = T.StructType(
    [
        T.StructField("cif", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

UPDATED_LIST = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("balance", MONEY),
        T.StructField("products_number", T.IntegerType()),
        T.StructField("credit_card", T.IntegerType()),
        T.StructField("active_member", T.IntegerType()),
        T.StructField("estimated_salary", MONEY),
        T.StructField("churn", T.IntegerType()),
    ]
)

CUSTOMER_CHURN_INFO = T.StructType(
    [*UPDATED_LIST.fields, T.StructField("max_cre_amount", OFFER)]
)

CREDIT_APPLICATIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", APPLIED_AMOUNT),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

CREDIT_REQUEST = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("sys_date", T.TimestampNTZType(), False),
        T.StructField("amount", LOGGED_AMOUNT),
        T.StructField("credit_result", T.IntegerType(), False),
    ]
)

PROFILE_LANDING = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        *[T.StructField(f.name, T.StringType()) for f in CUSTOMER_INFO.fields],
    ]
)

ACCOUNT_LANDING = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
        *[T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS],
    ]
)

TABLES = {
    "customer_info": CUSTOMER_INFO,
    "branch_profiles": CUSTOMER_INFO,
    "customer_churn_info": CUSTOMER_CHURN_INFO,
    "updated_list": UPDATED_LIST,
    "credit_applications": CREDIT_APPLICATIONS,
    "credit_request": CREDIT_REQUEST,
    "profile_landing": PROFILE_LANDING,
    "account_landing": ACCOUNT_LANDING,
}
"""Every table the jobs read, by name."""
