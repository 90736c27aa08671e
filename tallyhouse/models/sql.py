"""DuckDB reference queries for testing model outputs, excluding the predictions."""

from tallyhouse.sql import STAGE_CTES, seconds_between

_IS_TRAINING = "start_timestamp < TIMESTAMPTZ '2024-02-19 00:00:00+00'"

PRICE_ELASTICITY = f"""
WITH {STAGE_CTES},
centred AS (
    SELECT category, product_id, ln(price) - avg(ln(price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y, price > min(price) OVER product AS rose
    FROM enriched WHERE isfinite(price) AND price > 0 AND quantity > 0
    WINDOW product AS (PARTITION BY category, product_id))
SELECT category, count(*) AS transaction_count, count(DISTINCT product_id) AS product_count,
    if(bool_or(rose), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY category
"""

FORECAST_DAYS = f"""
WITH {STAGE_CTES},
finite AS (SELECT * FROM enriched WHERE isfinite(total_amount)),
days AS (
    SELECT category, CAST(unnest(range(14)) AS INT) AS ahead
    FROM (SELECT DISTINCT category FROM finite WHERE extraction_date <= DATE '2024-02-18'))
SELECT category, DATE '2024-02-19' + ahead AS forecast_date,
    sum(if(extraction_date = DATE '2024-02-19' + ahead, total_amount, 0)) AS actual_revenue,
    sum(if(extraction_date = DATE '2024-02-12' + ahead % 7, total_amount, 0)) AS baseline_revenue
FROM days JOIN finite USING (category) GROUP BY category, ahead
"""

CATEGORY_LABELS = """
WITH known AS (
    SELECT product_id, min(category) AS known_category FROM product_lookup
    WHERE category <> 'Unknown' GROUP BY product_id HAVING count(DISTINCT category) = 1)
SELECT DISTINCT product_id, known_category, CASE WHEN known_category IS NULL THEN 'unlabelled'
    WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
FROM sales_extracted LEFT JOIN known USING (product_id) WHERE product_id IS NOT NULL
"""

PRODUCT_MEASURES = f"""
WITH {STAGE_CTES}
SELECT product_id, sum(total_amount) AS revenue, count(*) AS transaction_count,
    avg(price) AS avg_price
FROM sales WHERE isfinite(total_amount) GROUP BY product_id
"""

RUN_DURATIONS = f"""
WITH runs AS (
    SELECT *, {seconds_between("start_timestamp", "end_timestamp")} AS actual_seconds FROM etl_job_log
    WHERE status = 'success' AND records_processed > 0 AND end_timestamp > start_timestamp),
baselines AS (
    SELECT job_type, environment, exp(avg(ln(actual_seconds))) AS baseline_seconds
    FROM runs WHERE {_IS_TRAINING} GROUP BY ALL)
SELECT log_id, actual_seconds, baseline_seconds
FROM runs LEFT JOIN baselines USING (job_type, environment) WHERE NOT {_IS_TRAINING}
"""

RUN_OUTCOMES = f"""
SELECT log_id, status = 'failed' AS is_failed
FROM etl_job_log WHERE status IN ('success', 'failed') AND NOT {_IS_TRAINING}
"""
