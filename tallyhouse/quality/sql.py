"""DuckDB reference queries that compute the expected results for the data quality job tests."""

from tallyhouse.sql import EXTRACT_TIME, STAGE_CTES, date_spine

DAILY_VALIDATION = f"""
WITH counts AS (
    SELECT day, count(extraction_date) AS row_count,
        count(extraction_date) - count(product_id) AS id_nulls,
        count(extraction_date) - count(product_name) AS name_nulls
    FROM ({date_spine("sales_extracted")}) LEFT JOIN sales_extracted ON day = extraction_date
    GROUP BY day),
with_rows AS (SELECT * FROM counts WHERE row_count > 0)
SELECT day AS extraction_date, 'not_empty' AS check_name, 'count' AS check_type,
    row_count AS actual_value, if(row_count > 0, 'pass', 'fail') AS status
FROM counts
UNION ALL
SELECT day, 'required_columns', 'business_rule', 0, 'pass' FROM with_rows
UNION ALL
SELECT day, 'product_id_nulls', 'null_check', id_nulls, if(id_nulls > 0, 'warning', 'pass')
FROM with_rows
UNION ALL
SELECT day, 'product_name_nulls', 'null_check', name_nulls, if(name_nulls > 0, 'warning', 'pass')
FROM with_rows
"""

CLEANING_AUDIT = f"""
WITH {STAGE_CTES},
counts AS (
    SELECT extraction_date, source_system, count(*) FILTER (stage = 1) AS input_rows,
        count(*) FILTER (stage = 2) AS different_rows, count(*) FILTER (stage = 3) AS kept_rows
    FROM (SELECT extraction_date, source_system, 1 AS stage FROM sales_extracted
        UNION ALL SELECT extraction_date, source_system, 2 FROM distinct_rows
        UNION ALL SELECT extraction_date, source_system, 3 FROM sales)
    GROUP BY ALL)
SELECT extraction_date, source_system, input_rows, input_rows - different_rows AS duplicate_rows,
    different_rows - kept_rows AS invalid_rows, kept_rows
FROM counts
"""

GATE_REPORT = f"""
WITH counts AS (
    SELECT count(*) FILTER (total_amount < 0) AS non_negative_amount,
        count(*) FILTER (abs(total_amount - price * quantity) > 0.01) AS amount_consistency,
        count(*) FILTER (extraction_timestamp IS NULL) AS timestamp_present,
        count(*) FILTER (extraction_timestamp < {EXTRACT_TIME} - INTERVAL 168 HOUR) AS freshness
    FROM fact_staging),
report AS (
    SELECT check_name,
        if(check_name = 'timestamp_present', 'null_check', 'business_rule') AS check_type,
        violations,
        if(violations = 0, 'pass', if(check_name = 'freshness', 'warning', 'fail')) AS status
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations))
SELECT *, bool_and(status <> 'fail') OVER () AS gate_passed FROM report
"""

_BLANK_CONDITIONS = {
    "transaction_id": "false",
    "product_id": "false",
    "product_name": "trim(product_name, ' ') = ''",
    "price": "isnan(price)",
    "quantity": "false",
    "date_created": "trim(date_created, ' ') = ''",
}

COLUMN_PROFILES = " UNION ALL ".join(f"""
SELECT source_system, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(*) FILTER ({is_blank}) AS blank_count,
    count(DISTINCT {column}) AS distinct_count
FROM sales_extracted GROUP BY source_system
""" for column, is_blank in _BLANK_CONDITIONS.items())

VOLUME_ALERTS = f"""
WITH counts AS (
    SELECT s.source_system, day AS extraction_date, count(e.extraction_date) AS row_count
    FROM (SELECT DISTINCT source_system FROM sales_extracted) s
    JOIN ({date_spine("sales_extracted")}) ON true
    LEFT JOIN sales_extracted e ON e.source_system = s.source_system AND e.extraction_date = day
    GROUP BY s.source_system, day),
compared AS (
    SELECT *, if(count(*) OVER week = 7, quantile_disc(row_count, 0.5) OVER week, NULL)
        AS usual_rows
    FROM counts
    WINDOW week AS (PARTITION BY source_system ORDER BY extraction_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < usual_rows THEN 'low'
    WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM compared
"""

LOOKUP_GAPS = f"""
WITH {STAGE_CTES},
entries AS (
    SELECT product_id, count(*) AS listed, count(DISTINCT (category, supplier)) AS variants,
        bool_or(category IS NULL OR supplier IS NULL) AS has_null
    FROM product_lookup GROUP BY product_id)
SELECT product_id, CASE WHEN listed IS NULL THEN 'missing' WHEN variants > 1 THEN 'conflicting'
        WHEN listed > 1 THEN 'repeated' WHEN has_null THEN 'incomplete' END AS issue,
    coalesce(listed, 0) AS lookup_rows, count(*) AS transaction_count, sum(total_amount) AS revenue
FROM sales LEFT JOIN entries USING (product_id) WHERE issue IS NOT NULL GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {STAGE_CTES},
medians AS (
    SELECT product_id, quantile_disc(price, 0.5) AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT transaction_id, product_id, extraction_timestamp, price, median_price,
    if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE price > 5 * median_price OR price * 5 < median_price
"""

UNPRICED_REVENUE = f"""
WITH {STAGE_CTES},
unpriced AS (
    SELECT product_id, extraction_date, count(*) AS unpriced_rows,
        CAST(sum(quantity) AS BIGINT) AS unpriced_units
    FROM distinct_rows
    WHERE product_id IS NOT NULL AND quantity > 0 AND (price IS NULL OR isnan(price)) GROUP BY ALL),
medians AS (
    SELECT product_id, extraction_date AS price_date, quantile_disc(price, 0.5) AS estimated_price
    FROM priced GROUP BY ALL)
SELECT u.*, price_date, estimated_price, estimated_price * unpriced_units AS estimated_revenue
FROM unpriced u
ASOF LEFT JOIN medians m ON u.product_id = m.product_id AND u.extraction_date >= m.price_date
"""


def _daily_measure_subquery(measure: str, stage: str) -> str:
    same_day = f"{stage}.extraction_date = e.extraction_date"
    return f"(SELECT coalesce({measure}, 0) FROM {stage} WHERE {same_day})"


STAGE_RECONCILIATION = f"""
WITH {STAGE_CTES}
SELECT *, {_daily_measure_subquery("count(*)", "sales")} AS clean_rows,
    {_daily_measure_subquery("count(*)", "enriched")} AS transformed_rows,
    {_daily_measure_subquery("count(*)", "facts")} AS loaded_rows,
    {_daily_measure_subquery("count(*)", "enriched")} - {_daily_measure_subquery("count(*)", "facts")} AS rejected_rows,
    {_daily_measure_subquery("sum(total_amount)", "sales")} AS clean_revenue,
    {_daily_measure_subquery("sum(total_amount)", "enriched")} AS transformed_revenue,
    CAST({_daily_measure_subquery("sum(total_amount)", "facts")} AS DECIMAL(18, 2)) AS loaded_revenue
FROM (SELECT extraction_date, count(*) AS extracted_rows FROM sales_extracted GROUP BY ALL) e
"""

DOUBLE_COUNTED_SALES = f"""
WITH {STAGE_CTES},
marked AS (
    SELECT *, transaction_id IS NOT NULL AND extraction_timestamp > min(extraction_timestamp) OVER (
        PARTITION BY source_system, transaction_id) AS is_repeat
    FROM sales)
SELECT extraction_date, source_system, count(*) AS transaction_count, sum(total_amount) AS revenue,
    count(*) FILTER (is_repeat) AS repeated_count,
    sum(if(is_repeat, total_amount, 0)) AS repeated_revenue
FROM marked GROUP BY ALL
"""
