"""Validating and loading the raw text files that deliver profiles and accounts.

The files arrive as text in every column. Validation lists each value the
typed schema would refuse (one row per line, column and violation) instead of
failing the load, and loading keeps only lines with no violation. A repeated
key makes every copy invalid, so no load ever has to choose between two lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlend.functions.text import blank_to_null, is_missing, parse_decimal, parse_integer, utf8_length
from churnlend.functions.time import whole_second
from churnlend.operators.history import latest_account_state
from churnlend.schemas import ACCOUNT_VALUE_COLUMNS, LOGGED_AMOUNT, MONEY, PROFILE_TEXT_LIMITS, TABLES

LINE_KEY = ["source_file", "line_no"]

NULL_KEY = "null_key"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"

ACCOUNT_INT_COLUMNS = ["credit_score", "tenure", "products_number", "credit_card", "active_member", "churn"]
ACCOUNT_DECIMAL_COLUMNS = ["balance", "estimated_salary"]


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): a re-sent line repeats the same values."""
    return landing.dropDuplicates(LINE_KEY)


def _check(condition: Column, column: str, violation: str) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(violation).alias("violation")))


def _explode_checks(lines: DataFrame, checks: list[Column], keep: list[str]) -> DataFrame:
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return lines.select(*keep, F.explode(found).alias("_v")).select(
        *keep, F.col("_v.column_name").alias("column_name"), F.col("_v.violation").alias("violation")
    )


def _duplicate_keys(lines: DataFrame, parsed_key: str, scope: list[str]) -> DataFrame:
    """Lines whose parsed key also appears on another distinct line within ``scope``."""
    keyed = lines.filter(F.col(parsed_key).isNotNull())
    repeated = (
        keyed.groupBy(*scope, parsed_key).count().filter(F.col("count") > 1).select(*scope, parsed_key)
    )
    return keyed.join(repeated, [*scope, parsed_key], "left_semi")


def invalid_lines(landing: DataFrame, violations: DataFrame) -> DataFrame:
    """Each distinct line that has violations, with all its values as delivered and ``violations``."""
    listed = violations.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_list(F.struct("column_name", "violation"))).alias("violations"))
    return distinct_lines(landing).join(listed, LINE_KEY)


def _profile_lines(landing: DataFrame) -> DataFrame:
    return distinct_lines(landing).withColumn("_cif", parse_integer("cif", "bigint"))


def _profile_checks() -> list[Column]:
    checks = [
        _check(is_missing("cif"), "cif", NULL_KEY),
        _check(~is_missing("cif") & F.col("_cif").isNull(), "cif", BAD_NUMBER),
        _check(~is_missing("age") & parse_integer("age", "int").isNull(), "age", BAD_NUMBER),
    ]
    for column, limit in PROFILE_TEXT_LIMITS.items():
        checks.append(_check(~is_missing(column) & (utf8_length(column) > limit), column, TOO_LONG))
    return checks


def validate_profile_landing(landing: DataFrame) -> DataFrame:
    """Every violation in raw profile lines: ``source_file, line_no, cif, column_name, violation``.

    ``null_key`` for a missing cif; ``bad_number`` for a cif or age that is not
    an optional '-' and ASCII digits fitting BIGINT / INT after trimming;
    ``too_long`` for text longer than its column in UTF-8 bytes;
    ``duplicate_key`` for every line whose cif appears on another line.
    """
    lines = _profile_lines(landing)
    keep = [*LINE_KEY, "cif"]
    row_checks = _explode_checks(lines, _profile_checks(), keep)
    dups = _duplicate_keys(lines, "_cif", []).select(
        *keep, F.lit("cif").alias("column_name"), F.lit(DUPLICATE_KEY).alias("violation")
    )
    return row_checks.unionByName(dups)


def conform_profile_lines(landing: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """The valid raw profile lines as typed customer_info rows.

    Text that is empty after trimming becomes NULL; other text is kept exactly
    as delivered. Lines with any violation are left out.
    """
    if violations is None:
        violations = validate_profile_landing(landing)
    lines = _profile_lines(landing)
    valid = lines.join(violations.select(*LINE_KEY), LINE_KEY, "left_anti")
    return valid.select(
        F.col("_cif").alias("cif"),
        *[blank_to_null(c).alias(c) for c in ("name", "surname", "gender")],
        parse_integer("age", "int").alias("age"),
        *[blank_to_null(c).alias(c) for c in ("job", "marital", "education", "country")],
    )


def load_customer_info(
    profiles: DataFrame, landing: DataFrame, violations: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply the valid landing lines to the profiles; return (new profiles, quarantine).

    A valid line replaces the profile with its cif or adds one. Text that is
    empty after trimming becomes NULL; other text is kept exactly as
    delivered. Invalid lines change nothing and go to the quarantine with
    their violations. ``violations`` may be the already stored result of
    ``validate_profile_landing``, so a job validates only once.
    """
    if violations is None:
        violations = validate_profile_landing(landing)
    conformed = conform_profile_lines(landing, violations)
    kept = profiles.join(conformed.select("cif"), "cif", "left_anti")
    return kept.unionByName(conformed), violations


def _account_lines(landing: DataFrame) -> DataFrame:
    return distinct_lines(landing).withColumn("_customer_id", parse_integer("customer_id", "bigint"))


def _account_checks() -> list[Column]:
    checks = [
        _check(is_missing("customer_id"), "customer_id", NULL_KEY),
        _check(~is_missing("customer_id") & F.col("_customer_id").isNull(), "customer_id", BAD_NUMBER),
    ]
    for c in ACCOUNT_INT_COLUMNS:
        checks.append(_check(~is_missing(c) & parse_integer(c, "int").isNull(), c, BAD_NUMBER))
    for c in ACCOUNT_DECIMAL_COLUMNS:
        checks.append(_check(~is_missing(c) & parse_decimal(c, MONEY.precision, MONEY.scale).isNull(), c, BAD_NUMBER))
    return checks


def validate_account_landing(landing: DataFrame) -> DataFrame:
    """Every violation in raw account lines: ``source_file, line_no, batch_id, customer_id, column_name, violation``.

    Integers must be an optional '-' and ASCII digits in range; decimals may
    add a point and digits and must fit DECIMAL(12,2) once rounded half away
    from zero. ``duplicate_key`` marks every line whose customer appears on
    another line of the same batch.
    """
    lines = _account_lines(landing)
    keep = [*LINE_KEY, "batch_id", "customer_id"]
    row_checks = _explode_checks(lines, _account_checks(), keep)
    dups = _duplicate_keys(lines, "_customer_id", ["batch_id"]).select(
        *keep, F.lit("customer_id").alias("column_name"), F.lit(DUPLICATE_KEY).alias("violation")
    )
    return row_checks.unionByName(dups)


def conform_account_batches(
    landing: DataFrame, violations: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed, valid feed rows per (batch_id, customer_id); return (rows, quarantine).

    ``violations`` may be the already stored result of
    ``validate_account_landing``, so a job validates only once.
    """
    if violations is None:
        violations = validate_account_landing(landing)
    lines = _account_lines(landing)
    valid = lines.join(violations.select(*LINE_KEY), LINE_KEY, "left_anti")
    typed = valid.select(
        F.col("_customer_id").alias("customer_id"),
        *[
            (
                parse_decimal(c, MONEY.precision, MONEY.scale)
                if c in ACCOUNT_DECIMAL_COLUMNS
                else parse_integer(c, "int")
            ).alias(c)
            for c in ACCOUNT_VALUE_COLUMNS
        ],
        "batch_id",
        "loaded_at",
    )
    return typed, violations


def landing_batch_audit(landing: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct lines, valid and invalid lines, and whether it came late.

    A file is late when it landed after the first file of its batch.
    """
    violations = validate_account_landing(landing)
    bad_lines = violations.select(*LINE_KEY).distinct().withColumn("_bad", F.lit(True))
    per_line = (
        landing.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("batch_id").alias("batch_id"), F.first("loaded_at").alias("loaded_at"))
        .join(bad_lines, LINE_KEY, "left")
    )
    files = per_line.groupBy("source_file").agg(
        F.first("batch_id").alias("batch_id"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("_bad").isNull(), 1)).alias("valid_lines"),
    )
    first_landing = files.groupBy("batch_id").agg(F.min("loaded_at").alias("_first"))
    return files.join(first_landing, "batch_id").select(
        "source_file",
        "batch_id",
        "loaded_at",
        F.col("lines").cast("bigint"),
        "distinct_lines",
        "valid_lines",
        (F.col("distinct_lines") - F.col("valid_lines")).alias("invalid_lines"),
        (F.col("loaded_at") > F.col("_first")).alias("late"),
    )


def validate_credit_request_landing(landing: DataFrame) -> DataFrame:
    """Every violation in raw lines of the decision log: ``source_file, line_no, column_name, violation``.

    Numbers follow the rules of the account files. The log has no key, so lines
    that repeat a customer, or every value, are valid.
    """
    checks = [
        _check(~is_missing(c) & typed.isNull(), c, BAD_NUMBER) for c, typed in _credit_request_values().items()
    ]
    return _explode_checks(distinct_lines(landing), checks, LINE_KEY)


def _credit_request_values() -> dict[str, Column]:
    return {
        "customer_id": parse_integer("customer_id", "bigint"),
        "amount": parse_decimal("amount", LOGGED_AMOUNT.precision, LOGGED_AMOUNT.scale),
        "credit_result": parse_integer("credit_result", "int"),
    }


def conform_credit_request_lines(landing: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """The valid raw lines as rows of the decision log, one each; missing values become NULL."""
    if violations is None:
        violations = validate_credit_request_landing(landing)
    valid = distinct_lines(landing).join(violations.select(*LINE_KEY), LINE_KEY, "left_anti")
    typed = _credit_request_values()
    return valid.select(typed["customer_id"].alias("customer_id"), whole_second("sys_date").alias("sys_date"), *[typed[c].alias(c) for c in ("amount", "credit_result")])


PROFILE_TABLES = ("customer_info",)
ACCOUNT_TABLES = ("customer_churn_info", "updated_list")
LOG_TABLES = ("credit_request",)
"""Tables delivered as raw text lines: profiles, accounts (full or as an update feed), decisions."""


def constraint_violations(raw: DataFrame, table: str) -> DataFrame:
    """Every value in raw lines for ``table`` that its typed schema would refuse."""
    if table in PROFILE_TABLES:
        return validate_profile_landing(raw)
    if table in ACCOUNT_TABLES:
        return validate_account_landing(raw)
    if table in LOG_TABLES:
        return validate_credit_request_landing(raw)
    raise ValueError(f"no raw delivery format for table {table!r}")


def load_table(raw: DataFrame, table: str) -> DataFrame:
    """Raw lines for ``table`` as rows of its schema, leaving out every line with a violation.

    A customer in the account files of several months gets one row, the latest month's.
    """
    if table in PROFILE_TABLES:
        return conform_profile_lines(raw)
    if table in ACCOUNT_TABLES:
        latest = latest_account_state(conform_account_batches(raw)[0])
        return latest.select(*[F.col(f.name) if f.name in latest.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[table]])
    if table in LOG_TABLES:
        return conform_credit_request_lines(raw)
    raise ValueError(f"no raw delivery format for table {table!r}")
