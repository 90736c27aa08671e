"""DuckDB reference queries that compute the expected results for the report tests."""

from tallyhouse.sql import (
    STAGE_CTES,
    cents,
    date_spine,
    parse_strict_date,
    rounded_quotient,
)

_MONTH = "CAST(date_trunc('month', extraction_date) AS DATE)"
_REVENUE = "CAST(sum(amount) AS DECIMAL(18, 2))"


def _rounded_amount_subquery(stage: str) -> str:
    return f"(SELECT *, {cents('total_amount')} AS amount FROM {stage} WHERE amount IS NOT NULL)"


TOP_PRODUCTS = f"""
WITH {STAGE_CTES}
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, product_id, product_name, category)
        AS INT) AS revenue_rank,
    product_id, product_name, category, {_REVENUE} AS product_total_revenue,
    count(*) AS product_transaction_count
FROM {_rounded_amount_subquery("enriched")} GROUP BY product_id, product_name, category
QUALIFY revenue_rank <= 100
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH {STAGE_CTES},
totals AS (
    SELECT {_MONTH} AS month_start, category, product_id, {_REVENUE} AS revenue
    FROM {_rounded_amount_subquery("enriched")} GROUP BY ALL)
SELECT month_start, category, CAST(row_number() OVER (
        PARTITION BY month_start, category ORDER BY revenue DESC, product_id) AS INT)
        AS revenue_rank,
    product_id, revenue,
    CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY month_start, category), 0)
        AS revenue_share
FROM totals QUALIFY revenue_rank <= 5
"""

ABC_CLASSES = f"""
WITH {STAGE_CTES},
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        CAST(sum(revenue) OVER best_first AS DECIMAL(18, 2)) AS cumulative_revenue,
        sum(revenue) OVER best_first - revenue AS ahead, sum(revenue) OVER () AS total
    FROM (SELECT product_id, {_REVENUE} AS revenue FROM {_rounded_amount_subquery("sales")} GROUP BY product_id)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id))
SELECT * EXCLUDE (ahead, total),
    CASE WHEN ahead < 0.80 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
"""

CALENDAR_ROLLUP = f"""
WITH {STAGE_CTES},
levels AS (SELECT *, unnest(['month', 'quarter', 'year', NULL]) AS level FROM enriched),
periods AS (
    SELECT *, coalesce(level, 'all') AS period_level,
        CAST(date_trunc(level, extraction_date) AS DATE) AS period_start
    FROM levels)
SELECT period_level, period_start, category, sum(total_amount) AS revenue,
    count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS units,
    count(DISTINCT product_id) AS product_count
FROM periods GROUP BY period_level, period_start, ROLLUP (category)
"""

SUPPLIER_MONTHS = f"""
WITH {STAGE_CTES},
totals AS (
    SELECT supplier, {_MONTH} AS month_start, sum(total_amount) AS revenue,
        count(DISTINCT product_id) AS product_count
    FROM enriched GROUP BY ALL)
SELECT t.*, t.revenue / nullif(sum(t.revenue) OVER (PARTITION BY t.month_start), 0)
        AS revenue_share,
    p.revenue AS previous_revenue, t.revenue / nullif(p.revenue, 0) AS growth_ratio
FROM totals t
LEFT JOIN totals p ON p.supplier = t.supplier AND p.month_start = t.month_start - INTERVAL 1 MONTH
"""

REVENUE_TREND = f"""
WITH {STAGE_CTES},
series AS (
    SELECT c.category, day AS extraction_date, coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT DISTINCT category FROM enriched) c JOIN ({date_spine("sales")}) ON true
    LEFT JOIN enriched e ON e.category = c.category AND e.extraction_date = day
    GROUP BY c.category, day)
SELECT *,
    avg(revenue) OVER (PARTITION BY category ORDER BY extraction_date ROWS 6 PRECEDING)
        AS average_7d,
    lag(revenue, 7) OVER (PARTITION BY category ORDER BY extraction_date) AS week_before_revenue,
    sum(revenue) OVER (PARTITION BY category, {_MONTH} ORDER BY extraction_date) AS month_to_date
FROM series
"""

DAY_TYPES = f"""
WITH {STAGE_CTES},
days AS (
    SELECT day, CASE WHEN day IN (SELECT holiday_date FROM holiday_calendar) THEN 'holiday'
        WHEN isodow(day) > 5 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM ({date_spine("sales")})),
counted AS (SELECT *, CAST(count(*) OVER (PARTITION BY day_type) AS INT) AS n FROM days)
SELECT category, day_type, count(*) AS transaction_count, sum(total_amount) AS revenue,
    n AS calendar_days, sum(total_amount) / n AS avg_daily_revenue
FROM enriched JOIN counted ON day = extraction_date GROUP BY category, day_type, n
"""

LATE_SALES = f"""
WITH {STAGE_CTES},
dated AS (
    SELECT *, {parse_strict_date("date_created")} AS written,
        if(written <= extraction_date, written, NULL) AS sale_date,
        CAST(extraction_date - sale_date AS INT) AS delay
    FROM sales)
SELECT source_system, sale_date, count(*) AS transaction_count, sum(total_amount) AS revenue,
    count(*) FILTER (delay > 1) AS late_count,
    coalesce(sum(total_amount) FILTER (delay > 1), 0) AS late_revenue, max(delay) AS max_delay_days
FROM dated GROUP BY ALL
"""

TIER_MIX = f"""
WITH {STAGE_CTES}
SELECT category, price_category,
    count(*) FILTER (discount_tier = 'Basic') AS basic_count,
    count(*) FILTER (discount_tier = 'Standard') AS standard_count,
    count(*) FILTER (discount_tier = 'Premium') AS premium_count,
    sum(if(discount_tier = 'Basic', total_amount, 0)) AS basic_revenue,
    sum(if(discount_tier = 'Standard', total_amount, 0)) AS standard_revenue,
    sum(if(discount_tier = 'Premium', total_amount, 0)) AS premium_revenue
FROM enriched GROUP BY ALL
"""

REVENUE_BRIDGE = f"""
WITH {STAGE_CTES},
products AS (
    SELECT category,
        sum(amount) FILTER (month(extraction_date) = 1) AS january,
        sum(amount) FILTER (month(extraction_date) = 2) AS february,
        CAST(sum(quantity) FILTER (month(extraction_date) = 1) AS BIGINT) AS old_units,
        CAST(sum(quantity) FILTER (month(extraction_date) = 2) AS BIGINT) AS new_units,
        {rounded_quotient("(new_units - old_units) * january", "old_units", 18)} AS volume
    FROM {_rounded_amount_subquery("enriched")}
    WHERE quantity > 0 AND extraction_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    GROUP BY category, product_id),
sums AS (
    SELECT category, sum(january) AS old_revenue, sum(february) AS new_revenue,
        sum(february) FILTER (january IS NULL) AS gained_revenue,
        sum(january) FILTER (february IS NULL) AS lost_revenue,
        sum(volume) AS volume_effect, sum(february - january - volume) AS price_effect
    FROM products GROUP BY category)
SELECT category, CAST(coalesce(COLUMNS(* EXCLUDE (category)), 0) AS DECIMAL(18, 2)) FROM sums
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {STAGE_CTES},
names AS (
    SELECT DISTINCT product_id, product_name FROM sales
    WHERE product_name NOT IN ('', 'UNKNOWN PRODUCT')),
spokes AS (SELECT product_id, min(product_id) OVER (PARTITION BY product_name) AS hub FROM names),
links (a, b) AS (SELECT hub, product_id FROM spokes UNION SELECT product_id, hub FROM spokes),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM sales
    UNION
    SELECT b, origin FROM reached JOIN links ON a = product_id WHERE origin < b)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(revenue) OVER (PARTITION BY group_id) AS group_revenue
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
JOIN (SELECT product_id, sum(total_amount) AS revenue FROM sales GROUP BY ALL) USING (product_id)
"""

# Exact counts used to validate the distinct-product and frequent-product estimates.
DISTINCT_PRODUCTS = """
SELECT period_level, CAST(date_trunc(period_level, extraction_date) AS DATE) AS period_start,
    source_system, count(*) AS row_count, count(DISTINCT product_id) AS products
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_level FROM sales_extracted)
WHERE product_id IS NOT NULL GROUP BY period_level, period_start, ROLLUP (source_system)
"""

PRODUCT_MONTHS = f"""
SELECT *, CAST(sum(product_rows) OVER (PARTITION BY month_start) AS BIGINT) AS month_rows
FROM (
    SELECT {_MONTH} AS month_start, product_id, count(*) AS product_rows
    FROM sales_extracted WHERE product_id IS NOT NULL GROUP BY ALL)
"""
