"""Repair a corrupted warehouse from its own tables, without reloading source data."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal, format_path_timestamp
from tallyhouse.operators.cleaning import count_row_occurrences, drop_duplicates
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ordering import generate_unique_key, get_max_key
from tallyhouse.quality import checks
from tallyhouse.schemas import align_to_schema, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import scratch_scope, stage
from tallyhouse.storage.sinks import repartition_for_write
from tallyhouse.storage.tables import PartitionedTable
from tallyhouse.warehouse import constraints
from tallyhouse.warehouse.dimensions import build_product_dim, add_date_attributes
from tallyhouse.warehouse.faults import (
    MEASURES,
    find_violations,
    measures_struct,
    true_summary,
    rename_keys_by_type,
)
from tallyhouse.warehouse.specs import (
    DAILY_SUMMARY,
    DATE_DIM,
    PRODUCT_DIM,
    PRODUCT_SUMMARY,
    SALES_FACT,
    TableSpec,
)
from tallyhouse.warehouse.star import StarSchema, read_star_schema
from tallyhouse.warehouse.store import Warehouse

REPAIR_REPORT_SCHEMA = schema_of(
    table_name="string",
    key_id="long",
    key_date="date",
    key_category="string",
    rows_before="long",
    rows_after="long",
    revenue="decimal(15,2)",
    transaction_count="long",
)


class _RepairResult(NamedTuple):
    """A table's valid ``rows`` after repair, and the ``removed`` rows with their ``reasons``."""

    rows: DataFrame
    removed: DataFrame


def repair_warehouse(
    spark: SparkSession, source: str, target: str, run_time: datetime
) -> DataFrame:
    """Write a repaired copy of the ``source`` warehouse to ``target`` and return a change report.

    Exact duplicate facts are deduplicated. Facts that violate a not-null or non-negative constraint
    are removed, followed by all that still share a key. Dimensions are deduplicated by key and
    extended with any missing keys the facts reference. Each summary ends up with exactly one
    correct row per group of facts.

    Valid rows keep their values and IDs, and every removed row is quarantined. Nothing is published
    unless the result passes every check. The report, also written to ``<target>/repairs``, has a
    row for each table and key whose row count or measures changed.
    """
    warehouse = Warehouse(spark, target)
    batch = f"repair-{format_path_timestamp(run_time)}"
    repair_log = PartitionedTable(
        spark,
        f"{target}/repairs",
        schema_of(REPAIR_REPORT_SCHEMA, batch="string"),
        "batch",
    )
    with scratch_scope(spark):
        star = read_star_schema(spark, source)
        repaired = _repair_tables(star, run_time)
        result = StarSchema(
            {spec: table.rows for spec, table in repaired.items()}, star.names
        )
        integrity_check = checks.Check(
            "faults_after_repair", checks.BUSINESS_RULE, F.count("*")
        )
        checks.enforce(checks.run_checks(find_violations(result), [integrity_check]))

        changes = union_sources(
            [_build_change_report(spec, star, result) for spec in repaired]
        )
        run_concurrently(
            spark,
            partial(repair_log.write_partition, batch, changes),
            *[
                partial(_quarantine_removed_rows, warehouse, batch, *item)
                for item in repaired.items()
            ],
        )
        # Advance past the keys of removed facts so that no key is reused for a different sale.
        max_key = get_max_key(star.rows[SALES_FACT], "sales_id")
        warehouse.stored_fact_keys.advance(max_key)
        warehouse.fact_keys.advance(max_key)
        run_concurrently(
            spark,
            *[partial(_write_table, warehouse, *item) for item in result.rows.items()],
        )
    return repair_log.read_partitions([batch]).drop("batch")


def _repair_tables(
    star: StarSchema, run_time: datetime
) -> dict[TableSpec, _RepairResult]:
    repaired = {SALES_FACT: _repair_facts(star.rows[SALES_FACT])}
    facts = repaired[SALES_FACT].rows
    dates = add_date_attributes(
        facts.select(F.col("extraction_date").alias("date_key")).distinct()
    )
    products = stage(build_product_dim(facts), "sold-products")
    product_attributes = products.select("product_id", "product_name", "category")
    product_summary = true_summary(facts, PRODUCT_SUMMARY).join(
        product_attributes, "product_id"
    )
    repairs = {
        DATE_DIM: (_repair_dimension, dates),
        PRODUCT_DIM: (_repair_dimension, products),
        DAILY_SUMMARY: (_repair_summary, true_summary(facts, DAILY_SUMMARY)),
        PRODUCT_SUMMARY: (_repair_summary, product_summary),
    }
    actions = [
        partial(repair_fn, s, star.rows[s], expected, run_time)
        for s, (repair_fn, expected) in repairs.items()
    ]
    return repaired | dict(zip(repairs, run_concurrently(facts.sparkSession, *actions)))


def _find_duplicate_ids(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of ``column``, with their row count in ``sharing``."""
    duplicate_ids = (
        rows.groupBy(column).agg(F.count("*").alias("sharing")).filter("sharing > 1")
    )
    return stage(duplicate_ids, "shared-ids")


def _repair_facts(facts: DataFrame) -> _RepairResult:
    rules = [
        *constraints.not_null_rules(SALES_FACT),
        *constraints.check_rules(SALES_FACT),
    ]
    reasons = F.concat_ws(
        " ", *[F.when(r.is_broken, f"{r.name}:{r.column}") for r in rules]
    )
    deduplicated = stage(
        count_row_occurrences(facts).withColumn("reasons", reasons), "distinct-facts"
    )
    duplicate_ids = _find_duplicate_ids(
        constraints.select_accepted(deduplicated), "sales_id"
    )
    has_key_conflict = constraints.is_accepted() & F.isnotnull("sharing")
    joined = join_lookup(deduplicated, duplicate_ids, ["sales_id"])
    validated = constraints.add_rejection_reason(
        joined, has_key_conflict, "shared_key:sales_id"
    )
    duplicates = deduplicated.filter("copies > 1").selectExpr(
        "*", "explode(sequence(2, copies)) AS copy"
    )
    removed = [
        constraints.select_rejected(validated),
        duplicates.withColumn("reasons", F.lit("exact_copy")),
    ]
    valid_facts = stage(
        constraints.select_accepted(validated).select(facts.columns), "sound-facts"
    )
    return _RepairResult(valid_facts, union_sources(removed))


def _repair_dimension(
    spec: TableSpec, stored: DataFrame, needed: DataFrame, run_time: datetime
) -> _RepairResult:
    (key,) = spec.key
    deduplicated = stage(drop_duplicates(stored.dropna(subset=key), [key]), "kept-rows")
    inserts = constraints.apply_column_defaults(
        needed.join(deduplicated, key, "left_anti"), spec, run_time
    )
    reasons = F.when(F.isnull(key), f"not_null:{key}").otherwise(f"repeated_key:{key}")
    removed = stored.exceptAll(deduplicated).withColumn("reasons", reasons)
    return _RepairResult(
        deduplicated.unionByName(stage(inserts, "added-rows")), removed
    )


def _repair_summary(
    spec: TableSpec, stored: DataFrame, correct: DataFrame, run_time: datetime
) -> _RepairResult:
    keys, measures = list(spec.key), MEASURES[spec]
    correct = stage(correct, "true-summary")
    expected = correct.select(*keys, measures_struct(spec).alias("due"))
    # Deduplicate each group, preferring rows with correct measures, then rows with a non-null ID.
    ranking = F.struct(
        measures_struct(spec) == F.col("due"), F.struct(stored.columns).alias("row")
    )
    top_ranked = (
        join_lookup(stored, expected, keys, "inner")
        .groupBy(keys)
        .agg(F.max(ranking).alias("best"))
    )
    deduplicated = stage(top_ranked.select("best.row.*"), "kept-rows")

    totals = constraints.require_valid(correct.select(*keys, *measures), spec)
    inserts = constraints.apply_column_defaults(
        correct.join(deduplicated, keys, "left_anti"), spec, run_time
    )
    merged = deduplicated.unionByName(
        align_to_schema(inserts.drop(*measures), spec.schema)
    )
    merged = upsert(
        merged,
        totals,
        keys,
        on_change={"updated_timestamp": timestamp_literal(run_time)},
    )
    existing_id = F.when(F.isnull("sharing"), F.col(spec.serial))
    new_id = generate_unique_key(get_max_key(stored, spec.serial))
    with_ids = join_lookup(
        merged,
        _find_duplicate_ids(deduplicated, spec.serial),
        [spec.serial],
        counted_in=deduplicated,
    )
    with_ids = with_ids.withColumn(spec.serial, F.coalesce(existing_id, new_id)).select(
        stored.columns
    )

    reasons = F.when(F.isnull("due"), "no_facts").otherwise(
        f"repeated_key:{','.join(keys)}"
    )
    removed = join_lookup(
        stored.exceptAll(deduplicated), expected, keys, counted_in=stored
    )
    return _RepairResult(
        stage(with_ids, "summary"), removed.withColumn("reasons", reasons)
    )


def _build_change_report(
    spec: TableSpec, before: StarSchema, after: StarSchema
) -> DataFrame:
    compared_value = measures_struct(spec) if spec in MEASURES else F.lit(True)
    sides = {"old": before.rows[spec], "new": after.rows[spec]}
    combined = union_sources(
        [df.select(*spec.key, compared_value.alias(n)) for n, df in sides.items()]
    )
    key_stats = combined.groupBy(*spec.key).agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        *[F.max(side).alias(side) for side in sides],
    )
    report_measures = zip(("revenue", "transaction_count"), MEASURES.get(spec, ()))
    columns = {"table_name": F.lit(before.names[spec])} | {
        n: F.col("new")[m] for n, m in report_measures
    }
    changed = key_stats.filter("rows_before != rows_after OR old != new").withColumns(
        columns
    )
    return align_to_schema(rename_keys_by_type(changed, spec.key), REPAIR_REPORT_SCHEMA)


def _quarantine_removed_rows(
    warehouse: Warehouse, batch: str, spec: TableSpec, table: _RepairResult
) -> None:
    warehouse.set_aside(
        spec, batch, table.removed.withColumn("given", F.struct(spec.schema.names))
    )


def _write_table(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    if spec == SALES_FACT:
        warehouse.sales_fact.replace_all(repartition_for_write(rows, "extraction_date"))
    else:
        warehouse.table(spec).write(rows)
