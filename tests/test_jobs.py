"""Test the ETL jobs end to end, including reruns, source outages and crash recovery."""

from __future__ import annotations

from dataclasses import astuple
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.summaries import daily_sales_summary
from tallyhouse.plans import queries, sql
from tallyhouse.plans.deployment import Deployment
from tallyhouse.plans.extract import run_extract
from tallyhouse.plans.handover import run_handover
from tallyhouse.plans.load import load_transformed, run_load
from tallyhouse.plans.restatement import restate_categories
from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.workflow import run_nightly
from tallyhouse.quality.checks import QualityError
from tallyhouse.schemas import API_PAGES, FACT_STAGING, SALES_RECORD
from tallyhouse.sources.gather import api_source, csv_source, table_source
from tallyhouse.storage.tables import VersionedTable
from tallyhouse.warehouse.backfill import backfill_facts
from tallyhouse.warehouse.dimensions import extend_date_dim
from tallyhouse.warehouse.integrity import check_integrity
from tallyhouse.warehouse.specs import (
    DAILY_SUMMARY,
    DATE_DIM,
    PRODUCT_DIM,
    PRODUCT_SUMMARY,
)
from tests import rows
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    crash_at,
    data_files,
    extracted,
    january,
    lookup,
    nightly_run_time,
    sale,
    values,
)

SQL_BY_QUERY = {
    queries.clean_sales: sql.CLEANED_SALES,
    queries.apply_sales_rules: sql.SALES_WITH_RULES,
    queries.enrich_products: sql.ENRICHED_SALES,
    queries.transform_sales_data: sql.TRANSFORMED_SALES,
    queries.daily_sales_summary: sql.DAILY_SALES_SUMMARY,
    queries.product_sales_summary: sql.PRODUCT_SALES_SUMMARY,
    queries.restate_sales_categories: sql.CATEGORY_RESTATEMENTS,
}


def make_sales_source(*sales):
    return table_source(
        lambda spark: extracted(spark, *sales).select(SALES_RECORD.names)
    )


def read_job_statuses(deployment):
    return [
        run[1:]
        for run in values(deployment.logs.jobs.read(), "log_id", "job_type", "status")
    ]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_loaded_facts_match_reference_sql_with_valid_keys_and_hashes(spark, data_dir):
    generated_columns = ["sales_id", "record_hash", "created_by"]
    facts_df = queries.load_sales_data(spark, data_dir)
    facts_pdf = assert_matches_sql(
        facts_df, sql.LOADED_FACTS, data_dir, generated_columns
    ).to_pandas()
    assert facts_pdf.sales_id.is_unique and facts_pdf.sales_id.min() > 0
    hash_columns = [
        "product_id",
        "product_name",
        "price",
        "quantity",
        "extraction_timestamp",
    ]
    hash_counts = facts_pdf.groupby(hash_columns).record_hash.nunique()
    assert hash_counts.max() == 1 and facts_pdf.record_hash.nunique() == len(
        hash_counts
    )


def test_job_log_appends_successful_and_failed_runs(spark, small_dir):
    [expected] = run_sql(
        f"SELECT max(log_id) AS last, (SELECT count(*) FROM ({sql.TRANSFORMED_SALES})) AS rows "
        "FROM etl_job_log",
        small_dir,
    ).to_pylist()
    first, second = sorted(queries.record_job_runs(spark, small_dir).collect())
    assert (first.log_id, first.status) == (expected["last"] + 1, "success")
    assert (first.records_processed, first.error_message) == (expected["rows"], None)
    assert (second.log_id, second.status) == (expected["last"] + 2, "failed")
    assert (
        second.records_processed == 0 and "non_negative_amount" in second.error_message
    )
    assert first.start_timestamp <= first.end_timestamp <= second.start_timestamp


def test_extract_rerun_after_outage_overwrites_only_its_partition(deployment, tmp_path):
    pages = [{"page_id": 1, "body": '{"data": [{"product_id": 3}]}'}, {"page_id": 2}]
    sources = [
        make_sales_source(sale(1), sale(1)),
        csv_source(str(tmp_path / "store.csv")),
        api_source(rows.write_rows(tmp_path / "pages.parquet", pages, API_PAGES)),
    ]
    run_extract(deployment, [make_sales_source(sale(9))], nightly_run_time(1))
    first_day_files = data_files(deployment.extracted.path)

    report = run_extract(deployment, sources, nightly_run_time(2))
    assert (report.rows_read, report.rows_written) == (
        {"sales_db": 2, "sales_api": 1},
        3,
    )
    assert list(report.skipped_sources) == ["sales_csv"]
    assert report.null_counts == {"product_id_nulls": 0, "product_name_nulls": 1}

    (tmp_path / "store.csv").write_text(f"{rows.CSV_HEADER}\n5,2,nut,1,1,x\nbroken\n")
    assert run_extract(deployment, sources, nightly_run_time(2, 9)).rows_written == 4
    extracted_df = deployment.spark.table(deployment.extracted.name)
    expected = [
        *[(product, nightly_run_time(2, 9)) for product in (1, 1, 2, 3)],
        (9, nightly_run_time(1)),
    ]
    assert values(extracted_df, "product_id", "extraction_timestamp") == expected
    assert first_day_files.items() <= data_files(deployment.extracted.path).items()
    assert values(deployment.source_rejects.read(), "reason") == [
        ("field_count",),
        ("no_body",),
    ]


def test_empty_extract_publishes_nothing_and_logs_failure(deployment):
    with pytest.raises(QualityError):
        run_extract(deployment, [make_sales_source()], nightly_run_time(1))
    assert not deployment.extracted.exists()
    assert read_job_statuses(deployment) == [("extract", "failed")]
    assert values(deployment.logs.quality.read(), "check_name", "status") == [
        ("not_empty", "fail")
    ]


def test_transform_publishes_no_tables_when_quality_check_fails(spark, deployment):
    deployment.extracted.append(
        extracted(spark, sale(), sale(extraction_timestamp=None))
    )
    with pytest.raises(QualityError, match="timestamp_present"):
        run_transform(deployment, lookup(spark), nightly_run_time(2))
    assert data_files(deployment.processed_root) == {}


def test_incremental_transform_matches_full_refresh_after_crash(spark, deployment):
    lookup_df = lookup(spark, (1, "A", "x"), (1, "B", "x"))
    initial_batch = [
        sale(1),
        sale(1),
        sale(1, "nut", day=2),
        sale(3, day=2),
        sale(None),
    ]
    new_batch = [
        sale(1, day=3),
        sale(2, day=3),
        sale(3, day=3, extraction_date=january(2)),
    ]
    deployment.extracted.append(extracted(spark, *initial_batch))
    assert astuple(run_transform(deployment, lookup_df, nightly_run_time(2))) == (
        5,
        1,
        1,
        3,
        5,
    )
    first_day_files = data_files(
        f"{deployment.transformed.path}/extraction_date=2024-01-01"
    )

    deployment.extracted.append(extracted(spark, *new_batch))
    with crash_at(VersionedTable, "write"):
        run_transform(deployment, lookup_df, nightly_run_time(3), only_new=True)
    assert (
        run_transform(
            deployment, lookup_df, nightly_run_time(3), only_new=True
        ).rows_written
        == 4
    )
    assert (
        run_transform(
            deployment, lookup_df, nightly_run_time(3), only_new=True
        ).rows_written
        == 0
    )

    full_refresh = Deployment.scratch(spark)
    full_refresh.extracted.append(extracted(spark, *initial_batch, *new_batch))
    run_transform(full_refresh, lookup_df, nightly_run_time(3))
    for table in ("sales_transformed", "daily_sales_summary", "product_sales_summary"):
        results = [
            values(spark.table(f"{target.database}.{table}"))
            for target in (deployment, full_refresh)
        ]
        assert results[0] == results[1]
    assert first_day_files.items() <= data_files(deployment.transformed.path).items()


def test_incremental_transform_reprocesses_reextracted_partition(spark, deployment):
    deployment.extracted.append(extracted(spark, sale(), sale(day=2)))
    run_transform(deployment, lookup(spark), nightly_run_time(2), only_new=True)
    reextracted_sale = sale(price=7, day=2, extraction_timestamp=nightly_run_time(2, 9))
    deployment.extracted.replace_partitions(extracted(spark, reextracted_sale))
    run_transform(deployment, lookup(spark), nightly_run_time(2, 9), only_new=True)
    assert values(deployment.transformed.read(), "running_total") == [(10,), (17,)]


def test_load_replaces_facts_and_summaries_for_reextracted_partition(spark, deployment):
    warehouse = deployment.warehouse
    lookup_rows = [(1, "A", "x"), (2, "B", "x")]
    initial_df = rows.transformed(
        spark, sale(1), sale(1, day=2), sale(2, day=2), listed=lookup_rows
    )
    holidays_df = rows.create_df(spark, "holiday_date date", (january(2),))
    assert astuple(
        run_load(deployment, initial_df, nightly_run_time(2, 3), holidays_df)
    ) == (3, 0, 0)
    max_sales_id = warehouse.sales_fact.read().agg(F.max("sales_id")).first()[0]
    first_day_files = data_files(
        f"{warehouse.sales_fact.path}/extraction_date=2024-01-01"
    )

    reextracted_sale = sale(
        1, price=7, day=2, extraction_timestamp=nightly_run_time(2, 9)
    )
    updated_df = rows.transformed(spark, sale(1), reextracted_sale, listed=lookup_rows)
    assert astuple(run_load(deployment, updated_df, nightly_run_time(2, 10))) == (
        1,
        1,
        0,
    )
    assert astuple(run_load(deployment, updated_df, nightly_run_time(2, 11))) == (
        0,
        2,
        0,
    )

    old_fact, new_fact = values(
        warehouse.sales_fact.read(), "load_timestamp", "price", "sales_id"
    )
    assert (
        old_fact[:2] == (nightly_run_time(2, 3), 10)
        and new_fact[:2] == (nightly_run_time(2, 10), 7)
        and new_fact[2] > max_sales_id
    )
    assert first_day_files.items() <= data_files(warehouse.sales_fact.path).items()
    daily_revenue = values(
        warehouse.table(DAILY_SUMMARY).read(), "category", "daily_revenue"
    )
    assert daily_revenue == [("A", 7), ("A", 10)]
    product_summary_df = warehouse.table(PRODUCT_SUMMARY).read()
    assert values(product_summary_df, "product_id", "product_total_revenue") == [
        (1, 17)
    ]
    assert values(warehouse.table(PRODUCT_DIM).read(), "product_id") == [(1,), (2,)]
    assert warehouse.table(DATE_DIM).read().where("is_holiday").count() == 1


def test_incremental_nightly_run_skips_processed_batches(spark, deployment):
    deployment.extracted.append(extracted(spark, sale(day=1)))
    for day in (2, 3):
        sources = [make_sales_source(sale())]
        reports = run_nightly(
            deployment, sources, lookup(spark), nightly_run_time(day), only_new=True
        )
    assert reports["transform"].input_rows == 1 and astuple(reports["load"]) == (
        1,
        0,
        0,
    )
    assert values(deployment.transformed.read(), "running_total") == [
        (10,),
        (20,),
        (30,),
    ]
    assert check_integrity(deployment.warehouse).where("status <> 'pass'").isEmpty()


def test_integrity_check_passes_after_load_and_detects_manually_inserted_facts(
    spark, deployment
):
    def get_failed_checks():
        failed_df = check_integrity(deployment.warehouse).where("status <> 'pass'")
        return values(failed_df, "table_name", "check_name")

    run_load(
        deployment,
        rows.transformed(spark, sale(1), sale(2, day=2)),
        nightly_run_time(2),
    )
    assert get_failed_checks() == []
    table = deployment.warehouse.sales_fact
    overrides = {
        "product_id": F.lit(3),
        "extraction_date": F.lit("2031-01-01"),
        "price": F.lit(-1),
    }
    table.append(table.read().where("product_id = 1").withColumns(overrides))
    assert get_failed_checks() == [
        ("daily_sales_summary", "differs_from_facts"),
        ("product_sales_summary", "differs_from_facts"),
        ("sales_fact", "broken_rules"),
        ("sales_fact", "repeated_keys"),
        ("sales_fact", "unknown_extraction_date"),
        ("sales_fact", "unknown_product_id"),
    ]


def test_failed_job_stops_downstream_jobs(spark, deployment):
    with pytest.raises(QualityError):
        run_nightly(
            deployment, [make_sales_source()], lookup(spark), nightly_run_time(1)
        )
    assert read_job_statuses(deployment) == [("extract", "failed")]


def test_handover_processes_valid_facts(spark, deployment):
    assert (
        run_handover(
            deployment, rows.transformed(spark, sale(), sale()), nightly_run_time(1)
        )
        == 2
    )
    assert values(deployment.logs.jobs.read(), "records_processed") == [(2,)]


def test_restatement_rewrites_only_partitions_with_category_changes(spark, deployment):
    detail_table = deployment.transformed
    daily_table = deployment.daily_summary
    detail_table.append(
        rows.transformed(spark, sale(1), sale(1, day=2), sale(2, price=5, day=2))
    )
    daily_table.append(daily_sales_summary(detail_table.read()))
    first_day_files = data_files(f"{detail_table.path}/extraction_date=2024-01-01")
    lookup_df = lookup(spark, (1, None, "x"), (2, "b", "x"), (2, "B", "x"))

    assert values(restate_categories(detail_table, daily_table, lookup_df)) == [
        (january(2), "Unknown", "B", 1, 5)
    ]
    assert values(detail_table.read(), "category") == [
        ("B",),
        ("Unknown",),
        ("Unknown",),
    ]
    assert values(daily_table.read()) == values(
        daily_sales_summary(detail_table.read())
    )
    assert first_day_files.items() <= data_files(detail_table.path).items()
    assert restate_categories(detail_table, daily_table, lookup_df).isEmpty()


def read_warehouse_rows(deployment):
    warehouse = deployment.warehouse
    id_columns = ("sales_id", "summary_id")
    audit_columns = ("load_timestamp", "created_timestamp", "updated_timestamp")
    tables = [
        deployment.transformed,
        deployment.daily_summary,
        deployment.product_summary,
    ]
    tables += [
        warehouse.sales_fact,
        *map(warehouse.table, (DAILY_SUMMARY, PRODUCT_SUMMARY)),
    ]
    return [values(table.read().drop(*id_columns, *audit_columns)) for table in tables]


def test_incremental_run_matches_full_refresh_after_backfill_and_corrections(
    spark, deployment
):
    def run_incremental(target):
        run_transform(target, lookup(spark), nightly_run_time(6), only_new=True)
        load_transformed(target, nightly_run_time(6), only_new=True)

    deployment.extracted.append(
        extracted(spark, *[sale(price=100, day=n) for n in (1, 3, 4, 5)])
    )
    run_incremental(deployment)
    tables = (deployment.transformed, deployment.warehouse.sales_fact)
    first_day_files = [
        data_files(f"{table.path}/extraction_date=2024-01-01") for table in tables
    ]

    # A backfilled day, a correction with the same run time, and a day left with no valid rows.
    changes = [sale(2, day=2), sale(price=10, day=3), sale(None, day=5)]
    deployment.extracted.replace_partitions(extracted(spark, *changes))
    run_incremental(deployment)
    full_refresh = Deployment.scratch(spark)
    full_refresh.extracted.append(deployment.extracted.read())
    run_incremental(full_refresh)
    assert read_warehouse_rows(deployment) == read_warehouse_rows(full_refresh)
    assert values(deployment.transformed.read(), "running_total") == [
        (10,),
        (100,),
        (110,),
        (210,),
    ]
    assert all(
        files.items() <= data_files(t.path).items()
        for files, t in zip(first_day_files, tables)
    )


def test_load_skips_other_fact_partitions_and_publishes_nothing_on_overflow(
    spark, deployment
):
    warehouse = deployment.warehouse
    run_load(deployment, rows.transformed(spark, sale()), nightly_run_time(1))
    # Corrupt the first day's fact files so that any attempt to read them fails.
    for path in data_files(warehouse.sales_fact.path):
        Path(path).write_bytes(b"x" * Path(path).stat().st_size)
    run_load(deployment, rows.transformed(spark, sale(day=2)), nightly_run_time(2))
    assert values(warehouse.table(PRODUCT_SUMMARY).read(), "product_total_revenue") == [
        (20,)
    ]

    keyed_tables = map(warehouse.table, (PRODUCT_DIM, DAILY_SUMMARY, PRODUCT_SUMMARY))
    tables = [warehouse.sales_fact, *keyed_tables]
    files_before = [data_files(table.path) for table in tables]
    overflow_sales = [sale(2, price=99_999_999, quantity=100, day=3)] * 1001
    with pytest.raises(QualityError, match="fits_daily_sales_summary"):
        run_load(
            deployment, rows.transformed(spark, *overflow_sales), nightly_run_time(3)
        )
    assert [data_files(table.path) for table in tables] == files_before


def test_schema_evolution_propagates_new_source_columns(spark, deployment, tmp_path):
    run_extract(deployment, [make_sales_source(sale(9))], nightly_run_time(1))
    first_day_files = data_files(deployment.extracted.path)
    schema = "product_id long, product_name string, `Order No` long, category string"
    source_df = rows.create_df(
        spark, schema, (1, "bolt", 5, "own"), (1, "bolt", 6, "own")
    )
    (tmp_path / "a.csv").write_text(
        "till,price,product_name,product_id\nfront,2.5,nut,2\n"
    )
    run_extract(
        deployment,
        [table_source(lambda _: source_df), csv_source(str(tmp_path))],
        nightly_run_time(2),
    )
    run_transform(deployment, lookup(spark), nightly_run_time(2))

    columns = ("product_id", "price", "order_no", "source_category", "till")
    assert values(spark.table(deployment.transformed.name), *columns) == [
        (1, 0, 5, "own", None),
        (1, 0, 6, "own", None),
        (2, 2.5, None, None, "front"),
        (9, 10, None, None, None),
    ]
    assert first_day_files.items() <= data_files(deployment.extracted.path).items()
    incompatible_source = table_source(
        lambda _: source_df.withColumn("Order No", F.lit(1.5))
    )
    with pytest.raises(ValueError, match="order_no is stored as bigint"):
        run_extract(deployment, [incompatible_source], nightly_run_time(3))
