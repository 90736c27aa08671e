"""DuckDB reference queries for testing the output of the transform and load jobs."""

from tallyhouse.sql import LOAD_TIME, STAGE_CTES, build_stage_ctes, utc_day

_NON_RULE_COLUMNS = "* EXCLUDE (total_amount, price_category, discount_tier)"

CLEANED_SALES = f"WITH {STAGE_CTES} SELECT {_NON_RULE_COLUMNS} FROM sales"

ENRICHED_SALES = f"WITH {STAGE_CTES} SELECT {_NON_RULE_COLUMNS} FROM enriched"

_SALES_RULES_SELECT = f"""
SELECT * EXCLUDE (stamped),
    sum(total_amount) OVER (PARTITION BY product_id ORDER BY extraction_timestamp) AS running_total,
    CAST(year(stamped) AS INT) AS extraction_year, CAST(month(stamped) AS INT) AS extraction_month,
    CAST(day(stamped) AS INT) AS extraction_day
FROM (SELECT *, {utc_day("extraction_timestamp")} AS stamped FROM sales)
"""

SALES_WITH_RULES = f"WITH {STAGE_CTES} {_SALES_RULES_SELECT}"


def transformed(extracted_table: str) -> str:
    """Build the reference query for the transform's output on ``extracted_table``."""
    return f"""
WITH {build_stage_ctes(extracted_table)}
SELECT ruled.*, coalesce(category, 'Unknown') AS category, coalesce(supplier, 'Unknown') AS supplier
FROM ({_SALES_RULES_SELECT}) ruled LEFT JOIN product_lookup USING (product_id)
"""


TRANSFORMED_SALES = transformed("sales_extracted")

DAILY_SALES_SUMMARY = f"""
WITH {STAGE_CTES}
SELECT extraction_date, category, sum(total_amount) AS daily_revenue,
    count(*) AS daily_transaction_count, avg(total_amount) AS daily_avg_transaction,
    max(total_amount) AS daily_max_transaction, 'daily' AS aggregation_level
FROM enriched GROUP BY extraction_date, category
"""

PRODUCT_SALES_SUMMARY = f"""
WITH {STAGE_CTES}
SELECT product_id, product_name, category, sum(total_amount) AS product_total_revenue,
    count(*) AS product_transaction_count, avg(total_amount) AS product_avg_transaction,
    'product' AS aggregation_level
FROM enriched GROUP BY product_id, product_name, category
"""

# Excludes the key, hash and author columns, whose values are implementation details of the load.
LOADED_FACTS = f"""
WITH {STAGE_CTES}
SELECT product_id, product_name, price, quantity, total_amount, extraction_timestamp,
    extraction_date, {LOAD_TIME} AS load_timestamp, true AS is_active,
    price_category, discount_tier, category, supplier
FROM facts
"""

CATEGORY_RESTATEMENTS = f"""
WITH {STAGE_CTES},
restated AS (
    SELECT extraction_date, total_amount, coalesce(d.category, 'Unknown') AS old_category,
        (SELECT min(category) FROM product_lookup l WHERE l.product_id = s.product_id)
            AS new_category
    FROM sales s LEFT JOIN product_dim d USING (product_id))
SELECT extraction_date, old_category, new_category, count(*) AS transaction_count,
    sum(total_amount) AS revenue
FROM restated WHERE new_category <> old_category GROUP BY ALL
"""
