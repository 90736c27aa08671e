"""Find integrity violations in a stored warehouse, by key. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import divide_to_cents
from tallyhouse.operators.enrichment import UNKNOWN
from tallyhouse.operators.lineage import union_sources
from tallyhouse.schemas import align_to_schema, schema_of
from tallyhouse.warehouse.constraints import foreign_key_violations
from tallyhouse.warehouse.specs import (
    DAILY_SUMMARY,
    DATE_DIM,
    PRODUCT_DIM,
    PRODUCT_SUMMARY,
    SALES_FACT,
    TableSpec,
)
from tallyhouse.warehouse.star import StarSchema

VIOLATIONS = schema_of(
    table_name="string",
    check_name="string",
    key_id="long",
    key_date="date",
    key_category="string",
    row_count="long",
    fact_count="long",
    fact_revenue="decimal(28,2)",
)

# Measure columns per summary, in order: sum, count, average and (daily summary only) maximum.
MEASURES = {
    DAILY_SUMMARY: (
        "daily_revenue",
        "daily_transaction_count",
        "daily_avg_transaction",
        "daily_max_transaction",
    ),
    PRODUCT_SUMMARY: (
        "product_total_revenue",
        "product_transaction_count",
        "product_avg_transaction",
    ),
}

_KEY_COLUMNS_BY_TYPE = {
    "bigint": "key_id",
    "date": "key_date",
    "string": "key_category",
}


def rename_keys_by_type(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename key columns by data type so that all tables can share one report schema."""
    types = dict(df.dtypes)
    return df.withColumnsRenamed(
        {name: _KEY_COLUMNS_BY_TYPE[types[name]] for name in keys}
    )


def measures_struct(spec: TableSpec) -> Column:
    """Pack a summary's measures into a struct of decimals wide enough for any total."""
    return F.struct(
        [F.col(name).cast("decimal(28,2)").alias(name) for name in MEASURES[spec]]
    )


def true_summary(facts: DataFrame, spec: TableSpec) -> DataFrame:
    """Recompute a summary from facts. Null categories count as ``Unknown``, null amounts as 0."""
    amount = F.ifnull("total_amount", F.lit(0))
    revenue, count = F.sum(amount), F.count("*")
    aggs = zip(
        MEASURES[spec], (revenue, count, divide_to_cents(revenue, count), F.max(amount))
    )
    grouped = facts.fillna({"category": UNKNOWN}).groupBy(*spec.key)
    return grouped.agg(*[agg.alias(name) for name, agg in aggs])


def find_violations(star: StarSchema) -> DataFrame:
    """Return one row per table, check and offending key; empty if the warehouse is valid.

    ``primary_key``: a table's first column is null or duplicated. ``unique_key``: a summary has
    duplicate group keys. ``orphan_date``, ``orphan_product``: a fact references a missing dimension
    row. ``missing_row``, ``extra_row``, ``wrong_values``: a summary does not reconcile with the
    facts, whose count and revenue are included. ``row_count`` counts the key's rows in the table.
    """

    def build_report(
        spec: TableSpec, check: Column | str, df: DataFrame, *keys: str
    ) -> DataFrame:
        labels = {"table_name": F.lit(star.names[spec]), "check_name": F.lit(check)}
        return align_to_schema(
            rename_keys_by_type(df.withColumns(labels), keys), VIOLATIONS
        )

    facts = star.rows[SALES_FACT]
    violations = []
    row_count = F.count("*").alias("row_count")
    for spec, df in star.rows.items():
        pk = spec.fields[0].name
        invalid_keys = (
            df.groupBy(pk)
            .agg(row_count)
            .filter(F.isnull(pk) | (F.col("row_count") > 1))
        )
        violations.append(build_report(spec, "primary_key", invalid_keys, pk))

    dates = star.rows[DATE_DIM].withColumnRenamed("date_key", "extraction_date")
    for check, column, parent in (
        ("orphan_date", "extraction_date", dates),
        ("orphan_product", "product_id", star.rows[PRODUCT_DIM]),
    ):
        orphans = foreign_key_violations(
            facts, parent.select(column).distinct(), [column]
        )
        violations.append(build_report(SALES_FACT, check, orphans, column))

    for spec in MEASURES:
        mismatches = _compare_summaries(
            star.rows[spec], true_summary(facts, spec), spec
        )
        violations.append(build_report(spec, F.col("check"), mismatches, *spec.key))
    return union_sources(violations)


def _compare_summaries(
    stored: DataFrame, expected: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each group once per failed ``check``, aggregating a union to avoid an outer join."""
    sides = {"stored": stored, "expected": expected}
    measures = measures_struct(spec)
    combined = union_sources(
        [df.select(*spec.key, measures.alias(n)) for n, df in sides.items()]
    )
    groups = combined.groupBy(*spec.key).agg(
        F.count("stored").alias("row_count"),
        F.min("stored").alias("lowest"),
        F.max("stored").alias("highest"),
        F.max("expected").alias("expected"),
    )
    failed_checks = F.array(
        F.when(F.col("row_count") > 1, "unique_key"),
        F.when(F.col("row_count") == 0, "missing_row")
        .when(F.isnull("expected"), "extra_row")
        .when(F.expr("lowest != expected OR highest != expected"), "wrong_values"),
    )
    totals = {
        name: F.when(
            F.col("check") != "unique_key",
            F.ifnull(F.col("expected")[measure], F.lit(0)),
        )
        for name, measure in zip(("fact_revenue", "fact_count"), MEASURES[spec])
    }
    return groups.withColumn(
        "check", F.explode(F.array_compact(failed_checks))
    ).withColumns(totals)
