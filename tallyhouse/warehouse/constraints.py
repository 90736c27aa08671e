"""Relational insert constraints, implemented as batch DataFrame operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampType,
)

from tallyhouse.functions import with_columns_no_pushdown
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.parsing import parse_date
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.cleaning import count_row_occurrences
from tallyhouse.warehouse.specs import RUN_TIME, Field, TableSpec


class Rule(NamedTuple):
    """A single-column constraint and the condition that identifies a violation."""

    column: str
    name: str
    is_broken: Column


def _cast_to_declared_type(
    field: Field, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return parse_date(field.name)
    if (
        isinstance(source_type, DoubleType)
        and isinstance(target_type, DecimalType)
        and target_type.scale == 2
    ):
        return from_cents(
            to_cents(field.name, target_type.precision), target_type.precision
        )
    value = F.col(field.name).try_cast(field.data_type)
    return (
        F.when(F.length(value) <= field.max_length, value)
        if field.max_length
        else value
    )


def _conform_keeping_originals(df: DataFrame, spec: TableSpec) -> DataFrame:
    fields = spec.only(df.columns).fields
    names = [field.name for field in fields]
    source_schema = df.schema
    target_schema = spec.schema
    casts = {
        field.name: _cast_to_declared_type(
            field,
            source_schema[field.name].dataType,
            target_schema[field.name].dataType,
        )
        for field in fields
        if field.max_length
        or source_schema[field.name].dataType != target_schema[field.name].dataType
    }
    cast_failures = [
        F.when(F.isnull(n) & F.isnotnull(f"given.{n}"), n) for n in sorted(casts)
    ]
    conformed = with_columns_no_pushdown(
        df.withColumn("given", F.struct(names)), **casts
    )
    return conformed.withColumn("bad_columns", F.concat_ws(",", *cast_failures))


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types.

    Values that fail the cast or length limit become null; ``bad_columns`` lists their columns.
    """
    return _conform_keeping_originals(df, spec).drop("given")


def column_defaults(spec: TableSpec, run_time: datetime) -> dict[str, Column]:
    """Return the default expression for each column that declares one."""
    return {
        field.name: (
            timestamp_literal(run_time)
            if field.default is RUN_TIME
            else F.lit(field.default)
        )
        for field in spec.fields
        if field.default is not None
    }


def apply_column_defaults(
    df: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Add missing columns that have a default. Nulls in existing columns are not filled."""
    defaults = column_defaults(spec, run_time)
    return df.select(
        "*", *[v.alias(n) for n, v in defaults.items() if n not in df.columns]
    )


def not_null_rules(spec: TableSpec) -> list[Rule]:
    """Return a NOT NULL rule for each required column. Empty strings and NaN pass."""
    return [
        Rule(f.name, "not_null", F.isnull(f.name)) for f in spec.fields if f.required
    ]


def check_rules(spec: TableSpec) -> list[Rule]:
    """Return a CHECK rule for each non-negative column. Null and NaN pass."""
    return [
        Rule(f.name, "non_negative", F.col(f.name) < 0)
        for f in spec.fields
        if f.non_negative
    ]


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, with ``column_name`` and ``rule_name``."""
    violated_indexes = F.array(
        [F.when(rule.is_broken, index) for index, rule in enumerate(rules)]
    )
    rule_index = F.col("_rule")
    return (
        df.withColumn("_rule", F.explode(violated_indexes.cast("array<int>")))
        .filter(rule_index.isNotNull())
        .withColumn("column_name", F.lit([rule.column for rule in rules])[rule_index])
        .withColumn("rule_name", F.lit([rule.name for rule in rules])[rule_index])
        .drop("_rule")
    )


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with a null in a required column, once per violation."""
    return rule_violations(df, not_null_rules(spec.only(df.columns)))


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that violate a non-negative constraint, once per violation."""
    return rule_violations(df, check_rules(spec.only(df.columns)))


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and number of ``distinct_rows``."""
    return (
        count_row_occurrences(df.filter(_all_not_null(keys)))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def foreign_key_violations(
    df: DataFrame, parent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return keys missing from ``parent``, with their ``row_count``. Null keys are ignored."""
    key_counts = (
        df.filter(_all_not_null(on)).groupBy(*on).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent, list(on), "left_anti")


def _all_not_null(columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def add_record_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``record_hash``, the SHA-256 hex digest of ``columns``.

    Strings are length-prefixed and nulls use a sentinel, so the serialization is unambiguous.
    """

    def serialize_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        value = (
            F.unix_micros(name) if isinstance(data_type, TimestampType) else F.col(name)
        )
        if isinstance(data_type, StringType):
            value = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        return F.coalesce(value.cast("string"), F.lit("null"))

    return df.withColumn(
        "record_hash", F.sha2(F.concat_ws("|", *map(serialize_column, columns)), 256)
    )


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows and validate them against the table's type, not-null and non-negative rules.

    ``reasons`` lists every violated rule and is empty for valid rows. ``given`` holds the original
    values for the quarantine.
    """
    spec = spec.only(df.columns)
    bad_columns = F.col("bad_columns")
    reasons = [
        F.when(bad_columns != "", F.concat(F.lit("does_not_fit:"), bad_columns)),
        *[
            F.when(F.isnull(f"given.{rule.column}"), f"{rule.name}:{rule.column}")
            for rule in not_null_rules(spec)
        ],
        *[
            F.when(rule.is_broken, f"{rule.name}:{rule.column}")
            for rule in check_rules(spec)
        ],
    ]
    conformed = _conform_keeping_originals(df, spec)
    return conformed.withColumn("reasons", F.concat_ws(" ", *reasons)).drop(
        "bad_columns"
    )


def add_rejection_reason(
    validated: DataFrame, condition: Column, reason: str
) -> DataFrame:
    """Reject validated rows that match ``condition`` by appending ``reason`` to ``reasons``."""
    return validated.withColumn(
        "reasons", F.trim(F.concat_ws(" ", "reasons", F.when(condition, reason)))
    )


def is_accepted() -> Column:
    """Return a predicate matching validated rows with no violations."""
    return F.col("reasons") == ""


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_rows``, without the validation columns."""
    return validated.filter(is_accepted()).drop("reasons", "given")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_rows``, including ``reasons`` and ``given``."""
    return validated.filter(~is_accepted())


def clear_accepted_originals(validated: DataFrame) -> DataFrame:
    """Keep ``given`` for rejected rows only, which halves the size of a stored batch."""
    return validated.withColumn("given", F.when(~is_accepted(), F.col("given")))


def require_valid(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and validate rows. Like a SQL insert, the job that reads them fails on any violation."""
    message = F.concat(F.lit(f"A row of {spec.name} breaks its rules: "), "reasons")
    validated = validate_rows(df, spec)
    return validated.filter(F.assert_true(is_accepted(), message).isNull()).drop(
        "reasons", "given"
    )
