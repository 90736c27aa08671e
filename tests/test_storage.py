"""Tests for exports, partitioned and versioned tables, the catalog and shared scratch storage."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_EXTRACTED
from tallyhouse.storage import catalog, clustering, queries, scratch, sinks, sql
from tallyhouse.storage.files import HighWaterMark
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    INFINITY,
    NAN,
    data_files,
    extracted,
    create_df,
    january,
    nightly_run_time,
    sale,
    values,
    write_rows,
)


def inject_failure(df):
    return df.filter(F.raise_error("lost").isNull())


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    names = [None, "", " ", '""', '"', "a,b", " a\t", "\\", '\\"', "a\r\nb\n"]
    names += ["#a", "null", "𝒳\x00"]
    prices = [NAN, INFINITY, None, -0.0, 0.1 + 0.2, 5e-324]
    timestamp = nightly_run_time(1) + timedelta(microseconds=1)
    sales = [
        sale(i, name, extraction_timestamp=timestamp) for i, name in enumerate(names)
    ]
    sales_df = extracted(
        spark, *sales, *[sale(-i, price=price) for i, price in enumerate(prices, 1)], {}
    )
    sinks.write_files(extracted(spark, sale(99)), str(tmp_path), "csv")
    assert (
        sinks.write_files(sales_df.repartition(2), str(tmp_path), "CSV")
        == sales_df.count()
    )
    reloaded_df = sinks.read_csv_export(spark, str(tmp_path), SALES_EXTRACTED)
    assert_same_rows(reloaded_df.toArrow(), sales_df.toArrow())
    assert all(
        path.read_text().startswith("transaction_id,")
        for path in tmp_path.glob("*.csv")
    )


def test_unsupported_format_raises_before_modifying_output(spark, tmp_path):
    assert sinks.write_files(spark.range(3), str(tmp_path), "Parquet") == 3
    with pytest.raises(ValueError, match="Unsupported file format: xml"):
        sinks.write_files(spark.range(5), str(tmp_path), "xml")
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_daily_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    sinks.write_daily_partition(
        extracted(spark, sale(1), sale(2, day=2)), str(tmp_path)
    )
    first_day_files = data_files(f"{tmp_path}/extraction_date=2024-01-01")
    sinks.write_daily_partition(extracted(spark, sale(3, day=2)), str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path)), "product_id") == [(1,), (3,)]
    assert first_day_files.items() <= data_files(str(tmp_path)).items()


def test_replace_all_drops_stale_partitions_from_catalog(spark, deployment):
    table = deployment.extracted
    table.append(extracted(spark, sale(1), sale(2, day=2)))
    table.replace_all(extracted(spark, sale(3, day=3)))
    catalog_df = catalog.read_table(spark, deployment.database, "sales_extracted")
    assert values(catalog_df, "product_id", "extraction_date") == [(3, january(3))]


def test_failed_overwrite_leaves_partitioned_table_unchanged(spark, deployment):
    table = deployment.extracted
    table.append(extracted(spark, sale(1)))
    for replace in (table.replace_partitions, table.replace_all):
        with pytest.raises(Exception, match="lost"):
            replace(inject_failure(extracted(spark, sale(2)).repartition(2)))
        assert values(table.read(), "product_id") == [(1,)]


def test_discard_rewrites_only_affected_partitions(spark, tmp_path):
    df = create_df(spark, "v int, part int", (1, 1), (None, 1), (1, 2), (2, 3))
    table = PartitionedTable(spark, str(tmp_path), df.schema, "part")
    table.append(df)
    unaffected_files = data_files(f"{tmp_path}/part=3")
    table.discard(F.col("v") == 1)
    assert values(table.read()) == [(None, 1), (2, 3)]
    assert data_files(f"{tmp_path}/part=3") == unaffected_files


def test_versioned_table_supports_self_overwrite_and_survives_failed_write(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), spark.range(1).schema)
    assert table.read().isEmpty()
    table.write(spark.range(1))
    for _ in range(4):
        table.write(table.read().selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="lost"):
        table.write(inject_failure(table.read()))
    assert (table.version(), values(table.read())) == (5, [(4,)])


def test_catalog_table_supports_append_and_rejects_unknown_columns(
    spark, deployment, tmp_path
):
    database = deployment.warehouse.database
    path = str(tmp_path / "it's here")
    catalog.write_table(
        create_df(spark, "a int, b int", (1, 2)), database, "pairs", path, "b"
    )
    table_name = catalog.table_name(database, "pairs")
    catalog.append_to_table(create_df(spark, "b int", (3,)), table_name)
    with pytest.raises(ValueError, match="no column named c"):
        catalog.append_to_table(create_df(spark, "c int", (4,)), table_name)
    assert values(catalog.read_table(spark, database, "pairs")) == [(None, 3), (1, 2)]


def test_high_water_mark_only_increases(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path / "mark"))
    assert [high_water_mark.advance(value) for value in (0, 9, 10, 10, 2)] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert high_water_mark.value() == 10


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.stage(spark.range(1), "kept")
    with scratch.scratch_scope(spark):
        scoped_files = scratch.stage(spark.range(1), "own").inputFiles()
    assert scoped_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in scoped_files
    )
    assert not any(Path(path.removeprefix("file://")).exists() for path in scoped_files)
    assert unscoped_df.count() == 1


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_clustered_sales_match_reference_sql(spark, data_dir):
    stats_df = queries.write_clustered_sales(spark, data_dir)
    assert_matches_sql(stats_df, sql.CLUSTERED_DAYS, data_dir, ["file_count"])


def test_clustered_files_are_sorted_bounded_and_pruned_by_date(spark, tmp_path):
    product_ids = [None, *[7] * 60, *range(30)]
    sales_df = extracted(
        spark,
        *[sale(product_id, day=day) for product_id in product_ids for day in (1, 2)],
    )
    clustering.write_clustered(sales_df, str(tmp_path), rows_per_file=10)
    for path in data_files(str(tmp_path)):
        ids = pq.ParquetFile(path).read()["product_id"].fill_null(-1).to_pylist()
        assert ids == sorted(ids) and len(ids) <= 10
    stored_df = spark.read.parquet(str(tmp_path))
    assert values(stored_df) == values(sales_df)
    file_paths_df = stored_df.filter("extraction_date = '2024-01-02'").select(
        "_metadata.file_path"
    )
    assert all("=2024-01-02/" in path for (path,) in file_paths_df.collect())


def test_duplicate_rows_from_one_file_are_written_by_multiple_tasks(spark, tmp_path):
    source_path = write_rows(
        tmp_path / "copies.parquet", [sale()] * 4000, SALES_EXTRACTED
    )
    clustering.write_clustered(
        spark.read.parquet(source_path), f"{tmp_path}/out", from_files=True
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in data_files(f"{tmp_path}/out")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) < 1000


def test_overlapping_files_are_counted(spark, tmp_path):
    for product_ids in ([1, 5], [3, 9], [4], [5], [9, 12], [None]):
        extracted(spark, *map(sale, product_ids)).write.parquet(
            str(tmp_path), mode="append"
        )
    stats_df = clustering.describe_clustering(spark.read.parquet(str(tmp_path)))
    assert values(stats_df, "file_count", "overlapping_files") == [(6, 4)]
