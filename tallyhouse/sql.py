"""DuckDB reference SQL for the sales pipeline stages, shared by each package's ``sql`` module.

The SQL defines each query's expected result, favouring clarity over scalability. The tests run
it on views named after the input tables and compare the results with the Spark jobs' output.
"""


def cents(expr: str, precision: int = 12) -> str:
    """Build SQL to round a double's shortest decimal form half up to cents; null on overflow."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL({precision}, 2))"


def rounded_quotient(dividend: str, count: str, precision: int = 12) -> str:
    """Build SQL to divide a decimal by a positive count at scale 2, rounding half away from zero."""
    dividend_cents = f"CAST(abs({dividend}) * CAST(100 AS DECIMAL(20, 0)) AS HUGEINT)"
    quotient_cents = (
        f"sign({dividend}) * ((2 * {dividend_cents} + {count}) // (2 * {count}))"
    )
    return f"TRY_CAST(CAST({quotient_cents} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL({precision}, 2))"


def parse_strict_date(expr: str) -> str:
    """Build SQL to parse a date in exactly ``yyyy-MM-dd`` format; null for anything else."""
    parsed = f"TRY_CAST({expr} AS DATE)"
    return f"CASE WHEN length({expr}) = 10 AND CAST({parsed} AS VARCHAR) = {expr} THEN {parsed} END"


def utc_day(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the time from ``start`` to ``end`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def date_spine(table: str) -> str:
    """Build a query for every ``day`` from a table's earliest to its latest extraction date."""
    series = (
        "generate_series(min(extraction_date), max(extraction_date), INTERVAL 1 DAY)"
    )
    return f"SELECT CAST(unnest({series}) AS DATE) AS day FROM {table}"


EXTRACT_TIME = "TIMESTAMPTZ '2024-03-04 02:00:00+00'"
LOAD_TIME = "TIMESTAMPTZ '2024-03-04 03:00:00+00'"

PRICE_CATEGORY = (
    "CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END"
)
DISCOUNT_TIER = """CASE WHEN total_amount > 1000 THEN 'Premium'
    WHEN total_amount > 500 THEN 'Standard' ELSE 'Basic' END"""


def build_stage_ctes(extracted_table: str = "sales_extracted") -> str:
    """Build the CTEs that transform a table of extracted rows into fact rows."""
    return f"""
distinct_rows AS (SELECT DISTINCT * FROM {extracted_table}),
priced AS (
    SELECT * FROM distinct_rows
    WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0 AND coalesce(quantity, 0) >= 0),
filled AS (
    SELECT * REPLACE (
        trim(upper(coalesce(product_name, 'Unknown Product')), ' ') AS product_name,
        CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS price,
        coalesce(quantity, 0) AS quantity)
    FROM distinct_rows),
sales AS (
    SELECT *, price * quantity AS total_amount,
        {PRICE_CATEGORY} AS price_category, {DISCOUNT_TIER} AS discount_tier
    FROM filled WHERE product_id IS NOT NULL AND price >= 0 AND quantity >= 0),
enriched AS (
    SELECT sales.*, coalesce(l.category, 'Unknown') AS category,
        coalesce(l.supplier, 'Unknown') AS supplier
    FROM sales LEFT JOIN product_lookup l USING (product_id)),
facts AS (
    SELECT * FROM (
        SELECT * REPLACE ({cents("price", 10)} AS price, {cents("total_amount")} AS total_amount)
        FROM enriched)
    WHERE price IS NOT NULL AND total_amount IS NOT NULL
        AND length(product_name) <= 255 AND length(supplier) <= 255 AND length(category) <= 100)"""


STAGE_CTES = build_stage_ctes()
