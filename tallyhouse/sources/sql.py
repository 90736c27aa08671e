"""DuckDB reference SQL used to test the source jobs."""

from tallyhouse.sql import parse_strict_date

_NUMBER_PATTERN = r"'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _is_null_or_integer(expr: str, sql_type: str) -> str:
    is_castable = f"TRY_CAST({expr} AS {sql_type}) IS NOT NULL"
    return f"({expr} IS NULL OR regexp_full_match({expr}, '[+-]?[0-9]+') AND {is_castable})"


CSV_STAGE_CTES = f"""
csv_fields AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(field, '"')
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"')
            ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS f
    FROM sales_csv_lines WHERE line_no <> 1 AND line_text <> ''),
csv_records AS (
    SELECT *, CASE
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN NOT {_is_null_or_integer("f[1]", "BIGINT")} THEN 'bad_transaction_id'
        WHEN NOT {_is_null_or_integer("f[2]", "BIGINT")} THEN 'bad_product_id'
        WHEN NOT regexp_full_match(f[4], {_NUMBER_PATTERN}) THEN 'bad_price'
        WHEN NOT {_is_null_or_integer("f[5]", "INT")} THEN 'bad_quantity' END AS reason
    FROM csv_fields),
csv_sales AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS transaction_id, TRY_CAST(f[2] AS BIGINT) AS product_id,
        f[3] AS product_name, TRY_CAST(f[4] AS DOUBLE) AS price, TRY_CAST(f[5] AS INT) AS quantity,
        f[6] AS date_created, file_name
    FROM csv_records WHERE reason IS NULL)"""

API_STAGE_CTES = """
api_pages AS (
    SELECT page_id, body, CASE WHEN json_valid(body) THEN body END AS parsed, CASE
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN parsed IS NULL THEN 'not_json'
        WHEN json_type(parsed, '$.data') IS DISTINCT FROM 'ARRAY'
            OR len([t FOR t IN json_type(parsed, '$.data[*]') IF t <> 'OBJECT']) > 0
            THEN 'no_data' END AS reason
    FROM sales_api_pages),
api_elements AS (
    SELECT page_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
    FROM (SELECT *, json_extract(parsed, '$.data[*]') AS elements FROM api_pages)
    WHERE reason IS NULL),
api_sales AS (
    SELECT page_id, CAST(position AS INT) AS record_no,
        CASE WHEN json_type(element, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(element ->> 'product_id' AS BIGINT) END AS product_id,
        element ->> 'product_name' AS product_name,
        CASE WHEN json_type(element, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(element ->> 'price' AS DOUBLE) END AS price,
        element ->> 'date_created' AS date_created
    FROM api_elements)"""

API_RECORDS = f"WITH {API_STAGE_CTES} SELECT * FROM api_sales"

SOURCE_REJECTS = f"""
WITH {CSV_STAGE_CTES}, {API_STAGE_CTES}
SELECT 'sales_csv' AS source_system, file_name, line_no AS source_position, reason,
    line_text AS raw_text
FROM csv_records WHERE reason IS NOT NULL
UNION ALL
SELECT 'sales_api', NULL, page_id, reason, body FROM api_pages WHERE reason IS NOT NULL
"""

CSV_COLUMN_TYPES = f"""
WITH {CSV_STAGE_CTES},
cells AS (
    SELECT file_name, unnest(f) AS text, unnest(['transaction_id', 'product_id', 'product_name',
        'price', 'quantity', 'date_created']) AS column_name
    FROM csv_fields WHERE len(f) = 6),
inferred AS (
    SELECT file_name, column_name, count(text) AS value_count, CASE
        WHEN count(text) = 0 THEN NULL
        WHEN bool_and({_is_null_or_integer("text", "INT")}) THEN 'int'
        WHEN bool_and({_is_null_or_integer("text", "BIGINT")}) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, {_NUMBER_PATTERN})) THEN 'double'
        WHEN count({parse_strict_date("text")}) = count(text) THEN 'date'
        ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_name, column_name)
SELECT *, inferred_type IS NULL OR CASE
    WHEN column_name IN ('transaction_id', 'product_id') THEN inferred_type IN ('int', 'bigint')
    WHEN column_name = 'quantity' THEN inferred_type = 'int'
    WHEN column_name = 'price' THEN inferred_type NOT IN ('date', 'string')
    ELSE true END AS fits_schema
FROM inferred
"""

CSV_MANIFEST = f"""
WITH {CSV_STAGE_CTES},
files AS (
    SELECT file_name, min(l.arrived_at) AS arrived_at, count(*) AS line_count,
        count(f) - count(reason) AS good_records, count(reason) AS bad_records,
        list(l.line_text ORDER BY line_no) AS content
    FROM sales_csv_lines l LEFT JOIN csv_records USING (file_name, line_no) GROUP BY file_name)
SELECT * EXCLUDE (content), nullif(
    first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name), file_name)
    AS copy_of
FROM files
"""

CHANGED_TRANSACTIONS = """
WITH history AS (SELECT * FROM sales_extracted WHERE source_system = 'sales_db'),
dated AS (
    SELECT *, (SELECT max(extraction_timestamp) FROM history h
        WHERE h.transaction_id = t.transaction_id) AS last_extracted
    FROM sales_transactions t)
SELECT * EXCLUDE (last_extracted),
    CASE WHEN last_extracted IS NULL THEN 'new' ELSE 'changed' END AS change_type, last_extracted
FROM dated t
WHERE NOT EXISTS (
    SELECT 1 FROM history h
    WHERE h.transaction_id = t.transaction_id AND h.extraction_timestamp = t.last_extracted
        AND (h.product_id, h.product_name, h.price, h.quantity, h.date_created)
        IS NOT DISTINCT FROM (t.product_id, t.product_name, t.price, t.quantity, t.date_created))
"""
