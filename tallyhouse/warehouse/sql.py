"""Reference DuckDB SQL that the tests use to verify the output of the warehouse jobs."""

from tallyhouse.plans.sql import PRODUCT_SALES_SUMMARY
from tallyhouse.sql import (
    LOAD_TIME,
    PRICE_CATEGORY,
    STAGE_CTES,
    cents,
    parse_strict_date,
    rounded_quotient,
)

_DATE_RANGE_PREDICATE = "BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"

# One fact row per product, used as the source of its dimension attributes.
REPRESENTATIVE_PRODUCT_FACTS = """
SELECT * FROM facts
QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY product_name IN ('', 'UNKNOWN PRODUCT'), extraction_timestamp DESC, product_name DESC,
        category DESC, supplier DESC, price_category DESC) = 1
"""


def _build_conform_sql(staging_relation: str) -> str:
    conformed_columns = (
        "extraction_date",
        "price",
        "product_name",
        "quantity",
        "total_amount",
    )
    bad_column_exprs = [
        f"if(given.{c} IS NOT NULL AND {c} IS NULL, '{c}', NULL)"
        for c in conformed_columns
    ]
    return f"""
SELECT * EXCLUDE (given), {LOAD_TIME} AS load_timestamp, true AS is_active,
    concat_ws(',', {", ".join(bad_column_exprs)}) AS bad_columns
FROM (
    SELECT s.* REPLACE (
        if(length(product_name) <= 255, product_name, NULL) AS product_name,
        {cents("price", 10)} AS price, TRY_CAST(quantity AS INT) AS quantity,
        {cents("total_amount")} AS total_amount,
        {parse_strict_date("extraction_date")} AS extraction_date), s AS given
    FROM {staging_relation} s)
"""


CONFORMED_FACTS = _build_conform_sql("fact_staging")

BACKFILLED_FACTS = f"""
SELECT * EXCLUDE (bad_columns) FROM ({_build_conform_sql("(SELECT DISTINCT * FROM fact_staging)")})
WHERE COLUMNS(*) IS NOT NULL AND price >= 0 AND quantity >= 0 AND total_amount >= 0
    AND extraction_date {_DATE_RANGE_PREDICATE}
QUALIFY count(*) OVER (PARTITION BY sales_id) = 1
"""

CONSTRAINT_VIOLATIONS = """
WITH nulls AS (SELECT sales_id AS id, COLUMNS(*) IS NULL FROM fact_staging),
negatives AS (
    SELECT sales_id AS id, COLUMNS(['price', 'quantity', 'total_amount']) < 0 FROM fact_staging),
verdicts AS (
    SELECT *, 'not_null' AS rule_name
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE is_broken)
    UNION ALL
    SELECT *, 'non_negative' FROM (UNPIVOT negatives ON COLUMNS(* EXCLUDE (id))))
SELECT id AS sales_id, column_name, rule_name, count(*) AS violating_rows
FROM verdicts WHERE is_broken GROUP BY ALL
"""

DUPLICATE_KEYS = f"WITH product_sales_summary AS ({PRODUCT_SALES_SUMMARY})" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
    count(DISTINCT t) AS distinct_rows
FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
"""
    for table, key in (
        ("fact_staging", "sales_id"),
        ("product_lookup", "product_id"),
        ("product_sales_summary", "product_id"),
    )
)

ORPHAN_KEYS = f"""
SELECT 'extraction_date' AS column_name, extraction_date AS key_value, count(*) AS row_count,
    true AS blocks_load
FROM fact_staging
WHERE extraction_date IS NOT NULL AND ({parse_strict_date("extraction_date")} {_DATE_RANGE_PREDICATE}) IS NOT TRUE
GROUP BY extraction_date
UNION ALL
SELECT 'product_id', CAST(product_id AS VARCHAR), count(*), false
FROM fact_staging ANTI JOIN product_dim USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

DATE_DIMENSION = """
WITH days AS (
    SELECT CAST(unnest(generate_series(make_date(year(min(extraction_date)), 1, 1),
        make_date(year(max(extraction_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
    FROM sales_extracted)
SELECT d AS date_key, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
    CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter, monthname(d) AS month_name,
    CAST(isodow(d) AS INT) AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
    d IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday
FROM days
"""

SEEDED_PRODUCTS = f"""
SELECT * FROM product_dim
UNION ALL
SELECT product_id, product_name, category, supplier, price_category, {LOAD_TIME}, {LOAD_TIME}, true
FROM product_submissions ANTI JOIN product_dim USING (product_id)
WHERE product_id IS NOT NULL AND length(product_name) <= 255
    AND (length(supplier) > 255 OR length(category) > 100 OR length(price_category) > 50)
        IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY entry_no) = 1
"""

REFRESHED_PRODUCTS = f"""
WITH {STAGE_CTES}, sold AS ({REPRESENTATIVE_PRODUCT_FACTS})
SELECT * FROM product_dim ANTI JOIN sold USING (product_id)
UNION ALL
SELECT s.product_id, s.product_name, s.category, s.supplier, s.price_category,
    if(d.product_id IS NULL, {LOAD_TIME}, created_timestamp),
    if((s.product_name, s.category, s.supplier, s.price_category)
        IS DISTINCT FROM (d.product_name, d.category, d.supplier, d.price_category),
        {LOAD_TIME}, updated_timestamp),
    if(d.product_id IS NULL, true, is_active)
FROM sold s LEFT JOIN product_dim d ON s.product_id = d.product_id
"""

FACT_KEYS = f"""
WITH {STAGE_CTES}
SELECT (SELECT coalesce(max(sales_id), 0) FROM fact_staging) + row_number() OVER (
        ORDER BY extraction_timestamp, product_id, product_name, price, quantity) AS sales_id,
    extraction_timestamp, product_id, product_name, price, quantity
FROM sales
"""

PRICE_HISTORY = f"""
WITH {STAGE_CTES},
daily AS (
    SELECT product_id, extraction_date AS valid_from, price FROM priced
    GROUP BY product_id, extraction_date, price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, extraction_date ORDER BY count(*) DESC, price) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, CAST(row_number() OVER in_order AS INT) AS version_no, price,
    {PRICE_CATEGORY} AS price_category, valid_from, lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from)
"""


def _build_summary_comparison_ctes(fact_table: str) -> str:
    """Build CTEs that reconcile both stored summaries against ``fact_table``.

    The ``due`` CTE holds the expected aggregates, in the same schema as ``stored``.
    """
    avg_expr = rounded_quotient("sum(amount)", "count(*)")
    return f"""
summed AS (
    SELECT *, coalesce(total_amount, 0) AS amount, coalesce(category, 'Unknown') AS label
    FROM {fact_table}),
due(table_name, key_id, key_date, key_category, revenue, facts, mean, largest) AS (
    SELECT 'stored_daily_summary', NULL, extraction_date, label, sum(amount), count(*), {avg_expr},
        max(amount)
    FROM summed GROUP BY extraction_date, label
    UNION ALL
    SELECT 'stored_product_summary', product_id, NULL, NULL, sum(amount), count(*), {avg_expr}, 0
    FROM summed GROUP BY product_id),
stored(table_name, key_id, key_date, key_category, revenue, facts, mean, largest) AS (
    SELECT 'stored_daily_summary', NULL, extraction_date, category, daily_revenue,
        daily_transaction_count, daily_avg_transaction, daily_max_transaction
    FROM stored_daily_summary
    UNION ALL
    SELECT 'stored_product_summary', product_id, NULL, NULL, product_total_revenue,
        product_transaction_count, product_avg_transaction, 0
    FROM stored_product_summary),
compared AS (
    SELECT table_name, key_id, key_date, key_category,
        count(*) FILTER (side = 'stored') AS row_count,
        count(*) FILTER (side = 'wrong') AS wrong_rows, max(facts) FILTER (side = 'due') AS facts,
        max(revenue) FILTER (side = 'due') AS revenue
    FROM (SELECT *, 'stored' AS side FROM stored UNION ALL SELECT *, 'due' FROM due
        UNION ALL SELECT *, 'wrong' FROM (FROM stored EXCEPT FROM due))
    GROUP BY ALL)"""


_LEADING_COLUMNS_CTE = """
first_columns(table_name, key_id, key_date) AS (
    SELECT 'stored_sales_fact', sales_id, NULL FROM stored_sales_fact
    UNION ALL SELECT 'stored_product_dim', product_id, NULL FROM stored_product_dim
    UNION ALL SELECT 'stored_date_dim', NULL, date_key FROM stored_date_dim
    UNION ALL SELECT 'stored_daily_summary', summary_id, NULL FROM stored_daily_summary
    UNION ALL SELECT 'stored_product_summary', summary_id, NULL FROM stored_product_summary)"""

WAREHOUSE_VIOLATIONS = f"""
WITH {_build_summary_comparison_ctes("stored_sales_fact")}, {_LEADING_COLUMNS_CTE}
SELECT table_name,
    CASE WHEN row_count = 0 THEN 'missing_row' WHEN facts IS NULL THEN 'extra_row'
        ELSE 'wrong_values' END AS check_name,
    key_id, key_date, key_category, row_count, coalesce(facts, 0) AS fact_count,
    CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS fact_revenue
FROM compared WHERE row_count = 0 OR wrong_rows > 0
UNION ALL
SELECT table_name, 'unique_key', key_id, key_date, key_category, row_count, NULL, NULL
FROM compared WHERE row_count > 1
UNION ALL
SELECT table_name, 'primary_key', key_id, key_date, NULL, count(*), NULL, NULL
FROM first_columns GROUP BY ALL HAVING count(*) > 1 OR (key_id IS NULL AND key_date IS NULL)
UNION ALL
SELECT 'stored_sales_fact', 'orphan_date', NULL, extraction_date, NULL, count(*), NULL, NULL
FROM stored_sales_fact ANTI JOIN stored_date_dim ON extraction_date = date_key
WHERE extraction_date IS NOT NULL GROUP BY extraction_date
UNION ALL
SELECT 'stored_sales_fact', 'orphan_product', product_id, NULL, NULL, count(*), NULL, NULL
FROM stored_sales_fact ANTI JOIN stored_product_dim USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

WAREHOUSE_REPAIRS = f"""
WITH remaining AS (
    FROM (SELECT DISTINCT * FROM stored_sales_fact)
    WHERE COLUMNS('^(sales_id|product_.*|extraction_.*|record_hash)$') IS NOT NULL
        AND price >= 0 AND quantity >= 0 AND total_amount >= 0
    QUALIFY count(*) OVER (PARTITION BY sales_id) = 1),
{_build_summary_comparison_ctes("remaining")}, {_LEADING_COLUMNS_CTE},
kept(table_name, key_id, key_date) AS (
    SELECT 'stored_sales_fact', sales_id, NULL FROM remaining
    UNION SELECT 'stored_product_dim', product_id, NULL FROM remaining
    UNION SELECT 'stored_date_dim', NULL, extraction_date FROM remaining
    UNION FROM first_columns
    WHERE table_name LIKE '%dim' AND (key_id IS NOT NULL OR key_date IS NOT NULL))
SELECT table_name, key_id, key_date, key_category, row_count AS rows_before,
    CAST(facts IS NOT NULL AS BIGINT) AS rows_after, CAST(revenue AS DECIMAL(15, 2)) AS revenue,
    facts AS transaction_count
FROM compared WHERE row_count <> 1 OR wrong_rows > 0
UNION ALL
SELECT table_name, key_id, key_date, NULL, count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS rows_after, NULL, NULL
FROM (SELECT *, true AS is_old FROM first_columns WHERE table_name NOT LIKE '%summary'
    UNION ALL SELECT *, false FROM kept)
GROUP BY ALL HAVING rows_before <> rows_after
"""
