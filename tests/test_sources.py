"""Tests for the CSV, API and database sources, including missing and malformed input."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from tallyhouse.schemas import API_PAGES
from tallyhouse.sources import gather, queries, sql
from tallyhouse.sources.api_pages import read_api_records
from tests.comparison import assert_matches_sql
from tests.rows import CSV_HEADER, create_df, nightly_run_time, values, write_rows

SQL_BY_QUERY = {
    queries.read_sales_api: sql.API_RECORDS,
    queries.extract_changed_transactions: sql.CHANGED_TRANSACTIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_invalid_field_becomes_null_and_truncated_page_is_rejected(spark):
    # Synthetic data; the second page is deliberately truncated.
    pages_df = create_df(
        spark,
        "page_id long, body string",
        (
            1,
            '{"data": [{"price": "9", "product_name": 12, "product_id": 4}, {"price": 1e999}]}',
        ),
        (2, '{"data": [{"product_id": 5}, {"pro'),
        (3, '{"data": []}'),
    )
    records_df, rejects_df = read_api_records(pages_df)
    assert values(records_df) == [
        (1, 1, 4, "12", None, None),
        (1, 2, None, None, None, None),
    ]
    assert values(rejects_df, "source_position", "reason") == [(2, "not_json")]


def test_read_sources_raises_when_api_source_or_all_sources_are_missing(
    spark, tmp_path
):
    missing_path = str(tmp_path / "absent")
    pages_path = write_rows(tmp_path / "pages.parquet", [], API_PAGES)
    with pytest.raises(PySparkException):
        gather.read_sources(
            spark,
            [gather.api_source(path) for path in (pages_path, missing_path)],
            nightly_run_time(1),
        )
    with pytest.raises(gather.NoSourceError):
        gather.read_sources(
            spark, [gather.csv_source(missing_path)], nightly_run_time(1)
        )


def test_non_string_product_name_preserves_json_number_formatting(spark):
    raw_names = [
        "1.50",
        "1e2",
        "12345678901234567890.123",
        "1e999",
        '{"a":[-0.0,"2 \\" 3.10"]}',
    ]
    records_json = ", ".join(
        f'{{"price": 1.50, "product_name": {name}}}' for name in raw_names
    )
    pages_df = create_df(
        spark, "page_id long, body string", (1, f'{{"data": [{records_json}]}}')
    )
    parsed_rows = values(
        read_api_records(pages_df).records, "record_no", "product_name", "price"
    )
    assert parsed_rows == [
        (record_no, name, 1.5) for record_no, name in enumerate(raw_names, start=1)
    ]
