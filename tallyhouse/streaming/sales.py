"""Streaming jobs that maintain the daily sales summary, running totals and fact table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import now, utc_date
from tallyhouse.operators.cleaning import (
    fingerprint_text,
    invalid_reasons,
    is_valid_sale,
    standardize_sales,
)
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.rules import add_total_amount, label_sales
from tallyhouse.operators.shares import KeySplit, split_by_key_skew
from tallyhouse.operators.summaries import merge_daily_summaries, daily_sales_summary
from tallyhouse.quality.checks import enforce
from tallyhouse.quality.gates import quality_gate
from tallyhouse.schemas import DAILY_SALES, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.sizes import compute_task_count
from tallyhouse.storage.files import HighWaterMark
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.sinks import repartition_for_write
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tallyhouse.streaming.deliveries import MicroBatchJob, first_arrivals, is_due
from tallyhouse.warehouse.facts import load_sales_fact
from tallyhouse.warehouse.specs import SALES_FACT
from tallyhouse.warehouse.store import Warehouse

_RUNNING_TOTALS_SCHEMA = schema_of(
    product_id="long",
    extraction_timestamp="timestamp",
    batch_revenue="double",
    running_total="double",
    last_delivery="long",
    week_start="date",
)

_CLOSING_TOTALS_SCHEMA = schema_of(product_id="long", running_total="double")


def _prepare_new_sales(
    job: MicroBatchJob, batch_df: DataFrame, batch_id: int
) -> list[KeySplit]:
    splits = first_arrivals(job, fingerprint_text(batch_df), batch_id)
    return [
        replace(split, rows=add_total_amount(standardize_sales(split.rows)))
        for split in splits
    ]


@dataclass(frozen=True, eq=False)
class DailySummaryStream(MicroBatchJob):
    """Merges each micro-batch's new sales into the stored summary by date and category."""

    lookup: DataFrame

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        summary = self.table("summary", DAILY_SALES)
        if is_due(summary, batch_id):
            # Aggregate per split: a union would lose the product partitioning that bounds task size.
            splits = _prepare_new_sales(self, batch_df, batch_id)
            deltas = [
                daily_sales_summary(split.rows, split.narrow(self.lookup))
                for split in splits
            ]
            summary.write(merge_daily_summaries(summary.read(), union_sources(deltas)))

    def read(self) -> DataFrame:
        return self.table("summary", DAILY_SALES).read()


class RunningTotalsStream(MicroBatchJob):
    """Maintains each product's revenue and running total per extraction batch.

    The table is partitioned by week. Each product-week has an extra row with a null timestamp that
    holds its opening total, and a separate table holds each product's closing total. A micro-batch
    therefore skips weeks before its earliest sale, recomputes each affected product only from the
    week of that product's earliest new sale, and rewrites only the weeks whose totals change.
    """

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = union_sources(
            [split.rows for split in _prepare_new_sales(self, batch_df, batch_id)]
        )
        min_week = F.min(_week_start()).alias("since")
        affected_df = stage(
            sales_df.groupBy("product_id").agg(min_week), "touched-products"
        )
        first_week = affected_df.agg(F.min("since")).first()[0]
        if first_week is None:
            return
        recent_df = self._totals.read().filter(F.col("week_start") >= first_week)
        recent_df = join_lookup(recent_df, affected_df, ["product_id"])
        is_stale = F.expr("since IS NOT NULL AND week_start >= since")
        totals_df = stage(
            self._recompute(
                recent_df.filter(is_stale), sales_df, affected_df, batch_id
            ),
            "totals",
        )

        weeks = self._totals.partitions_of(totals_df)
        unchanged_df = recent_df.filter(~is_stale & F.col("week_start").isin(weeks))
        output_df = repartition_for_write(
            union_sources([unchanged_df, totals_df]), "week_start", ["product_id"]
        )
        self._totals.replace_partitions(output_df)
        closing_df = totals_df.groupBy("product_id").agg(
            F.max("running_total").alias("running_total")
        )
        self._closing.write(upsert(self._closing.read(), closing_df, ["product_id"]))

    def read(self) -> DataFrame:
        totals_df = self._totals.read().dropna(subset="extraction_timestamp")
        return totals_df.drop("last_delivery", "week_start")

    def _recompute(
        self,
        stored_df: DataFrame,
        sales_df: DataFrame,
        affected_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Merge ``sales_df`` into ``stored_df`` and recompute the affected products' totals."""
        stored_df = stage(
            stored_df.select(_RUNNING_TOTALS_SCHEMA.names), "redone-weeks"
        )
        batch_totals = _merge_batch_totals(
            stored_df.dropna(subset="extraction_timestamp"), sales_df, batch_id
        )
        week_cols = ["product_id", "week_start", F.lit(0.0).alias("batch_revenue")]
        week_markers = [part.select(week_cols).distinct() for part in batch_totals]
        # Running totals never decrease, so the minimum is the opening total of the recomputed weeks.
        closing_df = self._closing.read().join(affected_df, "product_id", "left_semi")
        totals_by_product = union_sources([stored_df, closing_df]).groupBy("product_id")
        opening_df = totals_by_product.agg(
            F.min("running_total").alias("batch_revenue")
        )
        timeline_df = stage(
            union_sources([opening_df, *week_markers, *batch_totals]), "timeline"
        )
        order_by = ["week_start", "extraction_timestamp"]
        num_tasks = compute_task_count(self.spark, timeline_df.count())
        totals_df = running_sum(
            timeline_df,
            ["product_id"],
            order_by,
            num_tasks,
            running_total="batch_revenue",
        )
        return totals_df.dropna(subset="week_start")

    @property
    def _closing(self) -> VersionedTable:
        return self.table("closing", _CLOSING_TOTALS_SCHEMA)

    @property
    def _totals(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/totals", _RUNNING_TOTALS_SCHEMA, "week_start"
        )


def _week_start() -> Column:
    return F.trunc(utc_date("extraction_timestamp"), "week")


def _merge_batch_totals(
    stored_df: DataFrame, sales_df: DataFrame, batch_id: int
) -> list[DataFrame]:
    """Add new sales to the extraction batch totals, skipping any a failed attempt already updated.

    Totals are aggregated in tasks of bounded size and staged in splits with disjoint products.
    """
    key_cols = ["product_id", "extraction_timestamp"]
    combined_df = stored_df.select(
        *key_cols, "batch_revenue", "last_delivery"
    ).unionByName(
        sales_df.select(*key_cols, F.col("total_amount").alias("batch_revenue")),
        allowMissingColumns=True,
    )
    already_merged_total = F.max(
        F.when(F.col("last_delivery") == batch_id, F.col("batch_revenue"))
    )
    agg_exprs = [
        F.coalesce(already_merged_total, F.sum("batch_revenue")).alias("batch_revenue"),
        F.max(F.ifnull("last_delivery", F.lit(batch_id))).alias("last_delivery"),
    ]

    def aggregate_split(split: KeySplit) -> DataFrame:
        totals_df = (
            split.rows.groupBy(key_cols)
            .agg(*agg_exprs)
            .withColumn("week_start", _week_start())
        )
        return split.staged(totals_df, "batches").rows

    return [
        aggregate_split(split) for split in split_by_key_skew(combined_df, "product_id")
    ]


@dataclass(frozen=True, eq=False)
class FactStream(MicroBatchJob):
    """Cleans, validates and enriches each micro-batch, and appends new sales to the fact table.

    Facts record ``name`` and the batch ID in ``created_by``, so streams writing to the same
    warehouse need unique names. A failed quality gate stops the stream before it appends any facts.
    """

    lookup: DataFrame
    warehouse: Warehouse
    name: str = "sales-stream"

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"{self.name}-{batch_id}"
        run_time = now()
        is_first_attempt = HighWaterMark(self.spark, f"{self.root}/begun").advance(
            batch_id + 1
        )
        if not is_first_attempt:
            self.warehouse.sales_fact.discard(F.col("created_by") == batch_label)

        splits = first_arrivals(self, batch_df, batch_id)
        new_df = union_sources([split.rows for split in splits])
        sales_by_split = {
            split: label_sales(standardize_sales(split.rows)) for split in splits
        }
        invalid_df = new_df.filter(~is_valid_sale()).withColumns(
            {"given": F.struct(new_df.columns), "reasons": invalid_reasons()}
        )
        run_concurrently(
            self.spark,
            lambda: enforce(
                quality_gate(union_sources(list(sales_by_split.values())), run_time)
            ),
            lambda: self.warehouse.set_aside(
                SALES_FACT, f"{batch_label}-invalid", invalid_df
            ),
        )
        parts = [
            enrich_products(df, split.narrow(self.lookup))
            for split, df in sales_by_split.items()
        ]
        enriched_df = union_sources(parts).withColumn("created_by", F.lit(batch_label))
        load_sales_fact(
            self.warehouse, enriched_df, run_time, batch=batch_label, skip_loaded=False
        )

    def read(self) -> DataFrame:
        return self.warehouse.sales_fact.read()
