"""Warehouse-wide integrity checks, for example after a crash or a manual repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lineage import union_sources
from tallyhouse.quality import checks
from tallyhouse.warehouse import constraints
from tallyhouse.warehouse.faults import MEASURES, true_summary
from tallyhouse.warehouse.specs import DATE_DIM, PRODUCT_DIM, SALES_FACT, TableSpec
from tallyhouse.warehouse.star import StarSchema, read_star_schema
from tallyhouse.warehouse.store import Warehouse


def _run_table_checks(
    spec: TableSpec, df: DataFrame, *suite: checks.Check
) -> DataFrame:
    report = checks.run_checks(df, suite).drop("check_no")
    return report.select(F.lit(spec.name).alias("table_name"), "*")


def _check_table_constraints(spec: TableSpec, df: DataFrame) -> DataFrame:
    rules = [*constraints.not_null_rules(spec), *constraints.check_rules(spec)]
    invalid_count = F.count_if(
        F.array_contains(F.array([rule.is_broken for rule in rules]), True)
    )
    row_check = checks.Check("broken_rules", checks.BUSINESS_RULE, invalid_count)
    return _run_table_checks(
        spec, df, checks.check_not_empty(), checks.check_unique(*spec.key), row_check
    )


def _check_no_violations(
    spec: TableSpec, name: str, violations: DataFrame
) -> DataFrame:
    return _run_table_checks(
        spec, violations, checks.Check(name, checks.BUSINESS_RULE, F.count("*"))
    )


def _find_mismatched_keys(
    spec: TableSpec, stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    common_columns = spec.only(recomputed.columns).schema.names
    combined = stored.select(common_columns).unionByName(
        recomputed.select(common_columns)
    )
    return (
        combined.groupBy(common_columns)
        .count()
        .filter("count <> 2")
        .select(*spec.key)
        .distinct()
    )


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Run ``check_star_schema`` on the warehouse's current tables."""
    return check_star_schema(read_star_schema(warehouse.spark, warehouse.root))


def check_star_schema(star: StarSchema) -> DataFrame:
    """Return one row per table and check, using the quality gate report schema.

    Every table must be non-empty and satisfy its constraints, the dimensions must contain every
    date and product the facts reference, and both summaries must reconcile with the facts.
    Use ``faults.find_violations`` to list the offending keys.
    """
    tables, facts = star.rows, star.rows[SALES_FACT]
    reports = [_check_table_constraints(spec, df) for spec, df in tables.items()]

    dates = tables[DATE_DIM].withColumnRenamed("date_key", "extraction_date")
    for column, parent in (
        ("extraction_date", dates),
        ("product_id", tables[PRODUCT_DIM]),
    ):
        orphans = constraints.foreign_key_violations(facts, parent, [column])
        reports.append(_check_no_violations(SALES_FACT, f"unknown_{column}", orphans))
    for spec in MEASURES:
        mismatched_keys = _find_mismatched_keys(
            spec, tables[spec], true_summary(facts, spec)
        )
        reports.append(
            _check_no_violations(spec, "differs_from_facts", mismatched_keys)
        )
    return union_sources(reports)
