"""Load job: write the transformed sales to the star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.plans.deployment import Deployment
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import DurableJsonValue
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.tables import find_changed_dates
from tallyhouse.warehouse import facts, summaries
from tallyhouse.warehouse.dimensions import PRODUCT_ATTRIBUTES, extend_date_dim
from tallyhouse.warehouse.overlap import against_whole_days, is_superseded
from tallyhouse.warehouse.specs import PRODUCT_DIM, SALES_FACT

logger = logging.getLogger(__name__)

LOAD_JOB = "load-sales-data"


def load_transformed(
    deployment: Deployment,
    run_time: datetime,
    holidays: DataFrame | None = None,
    job_name: str = LOAD_JOB,
    replace_days: Sequence[date] = (),
    only_new: bool = False,
) -> facts.LoadCounts:
    """Load the deployment's transformed sales table using ``run_load``.

    With ``only_new``, read only the date partitions written since the last successful load, whether
    new, backfilled or corrected. If a partition was rewritten as empty, its facts are deleted.
    """
    table = deployment.transformed
    checkpoint = DurableJsonValue(
        deployment.spark, f"{deployment.warehouse_root}/progress/loaded_dates"
    )
    revisions = table.revisions()
    changed_dates = find_changed_dates(
        checkpoint.read() or {}, revisions
    ) & find_changed_dates({}, revisions)
    changed_sales = table.read_partitions(changed_dates)
    emptied_dates = changed_dates - table.partitions_of(changed_sales)
    sales = changed_sales if only_new else table.read()
    counts = run_load(
        deployment, sales, run_time, holidays, job_name, [*replace_days, *emptied_dates]
    )
    checkpoint.write(revisions)
    return counts


def run_load(
    deployment: Deployment,
    sales: DataFrame,
    run_time: datetime,
    holidays: DataFrame | None = None,
    job_name: str = LOAD_JOB,
    replace_days: Sequence[date] = (),
) -> facts.LoadCounts:
    """Load transformed sales into the dimensions, then the fact table and both summaries.

    Previously loaded rows are skipped and invalid rows are quarantined. ``sales`` must be complete
    for each date it covers: if it lacks an existing fact, that date is treated as re-extracted and
    its earlier facts are removed. Earlier facts for ``replace_days`` are also removed.

    Facts and summaries are all validated before any are published. Dimensions and summaries are
    derived solely from the facts, so rerunning recovers from a crashed load.
    """
    spark = deployment.spark
    warehouse = deployment.warehouse
    fact_table = warehouse.sales_fact
    with deployment.job_run(job_name, "load") as run:
        find_overlap = partial(
            against_whole_days, table=fact_table, replace_days=replace_days
        )
        batch = facts.prepare_delivery(warehouse, sales, find_overlap)

        def extend_dates_and_validate_facts() -> None:
            extend_date_dim(warehouse, batch.days, run_time, holidays)
            run.enforce(facts.delivery_report(warehouse, batch), SALES_FACT.name)

        def build_product_summary() -> DataFrame:
            all_facts = facts.facts_after(fact_table.read(), batch)
            days = batch.replace_days
            removed_facts = (
                fact_table.read_partitions(days).filter(is_superseded(days))
                if days
                else None
            )
            return summaries.carry_product_totals(
                warehouse, all_facts, batch.last_key, batch.facts, removed_facts
            )

        def build_daily_summary() -> DataFrame:
            retained_facts = fact_table.read_partitions(batch.days).filter(
                ~is_superseded(batch.replace_days)
            )
            return stage(summaries.summarize_days(retained_facts, batch.totals), "days")

        def build_and_validate_summaries() -> list[DataFrame]:
            summary_dfs = run_concurrently(
                spark, build_daily_summary, build_product_summary
            )
            run.enforce(summaries.summary_report(*summary_dfs), "sales_summaries")
            return summary_dfs

        _, (daily_summary, product_summary) = run_concurrently(
            spark, extend_dates_and_validate_facts, build_and_validate_summaries
        )
        warehouse.upsert(
            PRODUCT_DIM,
            product_summary.select("product_id", *PRODUCT_ATTRIBUTES),
            run_time,
        )
        run_concurrently(
            spark,
            lambda: facts.publish_delivery(warehouse, batch, run_time),
            lambda: summaries.upsert_daily_summary(
                warehouse, daily_summary, run_time, batch.days
            ),
            lambda: summaries.upsert_product_summary(
                warehouse, product_summary, run_time
            ),
        )
        summaries.confirm_product_totals(warehouse)
        run.records_processed = batch.counts.inserted_rows
    logger.info("%s: %s", job_name, batch.counts)
    return batch.counts
