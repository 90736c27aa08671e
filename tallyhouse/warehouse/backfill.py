"""Validate and backfill raw facts from an external system that assigns its own keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import format_path_timestamp
from tallyhouse.operators.cleaning import drop_duplicates
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.quality.checks import BUSINESS_RULE, Check, enforce, run_checks
from tallyhouse.session import run_concurrently
from tallyhouse.storage.bulk import bulk_settings
from tallyhouse.storage.scratch import scratch_scope, stage
from tallyhouse.warehouse import constraints
from tallyhouse.warehouse.facts import mark_known_dates, ready_to_store
from tallyhouse.warehouse.specs import BACKFILLED_BY, SALES_FACT
from tallyhouse.warehouse.store import Warehouse


def broken_rules(staged_df: DataFrame) -> DataFrame:
    """Count constraint violations in the raw values by ``sales_id``, column and rule."""
    spec = SALES_FACT.only(staged_df.columns)
    rules = [*constraints.not_null_rules(spec), *constraints.check_rules(spec)]
    return (
        constraints.rule_violations(staged_df, rules)
        .groupBy("sales_id", "column_name", "rule_name")
        .agg(F.count("*").alias("violating_rows"))
    )


def repeated_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Find duplicate keys in ``tables``, which maps table names to (DataFrame, key column)."""
    return union_sources(
        [
            constraints.unique_violations(df, [key]).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("key_value"),
                "row_count",
                "distinct_rows",
            )
            for name, (df, key) in tables.items()
        ]
    )


def find_orphan_keys(
    staged_df: DataFrame, date_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Find dates and products missing from the dimensions. Only missing dates block a load."""

    def find_orphans(column: str, parent_df: DataFrame, blocks_load: bool) -> DataFrame:
        return constraints.foreign_key_violations(
            staged_df, parent_df, [column]
        ).select(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "row_count",
            F.lit(blocks_load).alias("blocks_load"),
        )

    dates_df = date_dim.select(
        F.col("date_key").cast("string").alias("extraction_date")
    )
    return find_orphans("extraction_date", dates_df, True).unionByName(
        find_orphans("product_id", product_dim, False)
    )


def _validate_backfill(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Check row constraints, then the date foreign key, then ``sales_id`` uniqueness.

    Uniqueness is checked across the remaining accepted rows and the existing facts.
    """
    with_dates_df = mark_known_dates(
        constraints.validate_rows(drop_duplicates(staged_df), SALES_FACT), warehouse
    )
    is_unknown_date = F.isnull("date_key") & F.col("extraction_date").isNotNull()
    validated_df = stage(
        constraints.add_rejection_reason(
            with_dates_df, is_unknown_date, "foreign_key:extraction_date"
        ),
        "backfill",
    )
    accepted_keys_df = constraints.select_accepted(validated_df).select("sales_id")
    duplicate_keys_df = (
        accepted_keys_df.unionByName(warehouse.sales_fact.read().select("sales_id"))
        .groupBy("sales_id")
        .agg(F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    joined_df = join_lookup(
        validated_df, stage(duplicate_keys_df, "contested-keys"), ["sales_id"]
    )
    is_duplicate = constraints.is_accepted() & F.col("claims").isNotNull()
    return constraints.add_rejection_reason(joined_df, is_duplicate, "unique:sales_id")


def backfill_facts(
    warehouse: Warehouse, staged_df: DataFrame, run_time: datetime, strict: bool = False
) -> None:
    """Deduplicate staged rows, load those that meet every constraint and quarantine the rest.

    Rows that share a ``sales_id`` are all rejected, since the correct one cannot be determined.
    With ``strict``, any rejected row raises ``QualityError`` and nothing is written.
    """
    with scratch_scope(warehouse.spark), bulk_settings(warehouse.spark):
        validated_df = _validate_backfill(warehouse, staged_df)
        if strict:
            check = Check(
                "rejected_rows", BUSINESS_RULE, F.count_if(~constraints.is_accepted())
            )
            enforce(run_checks(validated_df, [check]))
        accepted_df = constraints.select_accepted(validated_df).withColumn(
            "created_by", F.lit(BACKFILLED_BY)
        )
        facts_df = ready_to_store(accepted_df, run_time)
        batch_label = f"backfill-{format_path_timestamp(run_time)}"
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.set_aside(
                SALES_FACT, batch_label, constraints.select_rejected(validated_df)
            ),
            lambda: warehouse.sales_fact.append(facts_df),
        )
