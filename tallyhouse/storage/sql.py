"""DuckDB reference queries that compute the storage jobs' expected results for tests."""

# The file count is omitted because it depends on the cluster.
CLUSTERED_DAYS = """
SELECT extraction_date, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
    min(product_id) AS min_product_id, max(product_id) AS max_product_id,
    CAST(0 AS BIGINT) AS overlapping_files
FROM sales_extracted GROUP BY extraction_date
"""
