"""DuckDB reference queries that give the expected results of the monitoring jobs in tests."""

from tallyhouse.quality.sql import DAILY_VALIDATION
from tallyhouse.sql import EXTRACT_TIME, rounded_quotient, seconds_between, utc_day

_RUN_DAY = utc_day("start_timestamp")
_PASSED_COUNT = "count(*) FILTER (status = 'pass')"

OUTCOME_COUNTS = f"""count(*) AS total_checks, {_PASSED_COUNT} AS passed_checks,
    count(*) FILTER (status = 'fail') AS failed_checks,
    count(*) FILTER (status = 'warning') AS warning_checks,
    {rounded_quotient(f"100 * {_PASSED_COUNT}", "count(*)", 5)} AS pass_rate_percent"""

JOB_STATUS_SUMMARY = f"""
SELECT job_name, environment, count(*) AS total_runs,
    count(*) FILTER (status = 'success') AS successful_runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    avg({seconds_between("start_timestamp", "end_timestamp")}) AS avg_duration_seconds,
    max(start_timestamp) AS last_run_time,
    max(start_timestamp) FILTER (status = 'success') AS last_successful_run
FROM etl_job_log WHERE start_timestamp >= TIMESTAMPTZ '2024-02-03 00:00:00+00' GROUP BY ALL
"""

DATA_QUALITY_SUMMARY = f"""
SELECT table_name, check_type, environment, {OUTCOME_COUNTS}
FROM data_quality_log WHERE check_timestamp >= TIMESTAMPTZ '2024-02-26 00:00:00+00' GROUP BY ALL
"""

RECORDED_RESULTS = f"""
SELECT (SELECT coalesce(max(quality_id), 0) FROM data_quality_log) + row_number() OVER (
        ORDER BY extraction_date, list_position(['not_empty', 'required_columns',
            'product_id_nulls', 'product_name_nulls'], check_name)) AS quality_id,
    'extract-sales-data' AS job_name, 'sales_extracted' AS table_name, check_name, check_type,
    if(check_name = 'not_empty', '>0', '0') AS expected_value,
    CAST(actual_value AS VARCHAR) AS actual_value, status,
    CAST(extraction_date || ' 02:00:00+00' AS TIMESTAMPTZ) AS check_timestamp, 'prod' AS environment
FROM ({DAILY_VALIDATION})
"""

PERFORMANCE_METRICS = f"""
SELECT log_id, job_name, environment, {_RUN_DAY} AS execution_date,
    CAST(trunc({seconds_between("start_timestamp", "end_timestamp")}) AS BIGINT) AS duration_seconds,
    if(duration_seconds > 0, {rounded_quotient("records_processed", "duration_seconds", 10)}, NULL)
        AS records_per_second,
    CAST(NULL AS DECIMAL(5, 2)) AS cpu_usage_percent, CAST(NULL AS INT) AS memory_usage_mb
FROM etl_job_log WHERE end_timestamp IS NOT NULL
"""

SLOW_RUNS = f"""
SELECT log_id, job_name, environment, status,
    {seconds_between("start_timestamp", f"coalesce(end_timestamp, {EXTRACT_TIME})")} AS duration_seconds,
    CASE environment WHEN 'dev' THEN 1800 WHEN 'prod' THEN 7200 ELSE 3600 END AS threshold_seconds,
    end_timestamp IS NULL AS is_open
FROM etl_job_log WHERE duration_seconds > threshold_seconds
"""

WORKER_HOURS = f"""
WITH runs AS (
    SELECT *, {seconds_between("start_timestamp", "end_timestamp")} / 3600
        * CASE environment WHEN 'prod' THEN 10 WHEN 'staging' THEN 4 ELSE 2 END
        * if(job_type = 'transform', 2, 1) AS used
    FROM etl_job_log WHERE end_timestamp > start_timestamp)
SELECT CAST(date_trunc('month', {_RUN_DAY}) AS DATE) AS month_start, job_name, environment,
    count(*) AS finished_runs, sum(used) AS worker_hours,
    sum(if(status = 'failed', used, 0)) AS failed_worker_hours
FROM runs GROUP BY ALL
"""

FAILURE_SIGNATURES = """
SELECT job_type, regexp_replace(regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
        '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g') AS signature,
    count(*) AS failed_runs, count(DISTINCT job_name) AS job_count,
    min(start_timestamp) AS first_seen, max(start_timestamp) AS last_seen
FROM etl_job_log WHERE status = 'failed' GROUP BY ALL
"""


def _upstream_run_sql(job_type: str, downstream_alias: str) -> str:
    return f"""LATERAL (
    SELECT * FROM runs r
    WHERE r.job_type = '{job_type}' AND r.feed = {downstream_alias}.feed
        AND r.environment = {downstream_alias}.environment AND r.end_timestamp <= {downstream_alias}.start_timestamp
    ORDER BY r.end_timestamp DESC, r.log_id DESC LIMIT 1)"""


WORKFLOW_LATENCY = f"""
WITH runs AS (
    SELECT *, substr(job_name, instr(job_name, '-') + 1) AS feed
    FROM etl_job_log WHERE status = 'success' AND end_timestamp IS NOT NULL)
SELECT l.log_id AS load_log_id, l.feed, l.environment, t.log_id AS transform_log_id,
    e.log_id AS extract_log_id, {seconds_between("e.start_timestamp", "l.end_timestamp")} AS latency_seconds
FROM runs l
LEFT JOIN {_upstream_run_sql("transform", "l")} t ON true
LEFT JOIN {_upstream_run_sql("extract", "t")} e ON true
WHERE l.job_type = 'load'
"""

JOB_OUTAGES = f"""
WITH runs AS (
    SELECT *, row_number() OVER in_order AS place, lag(status) OVER in_order AS status_before,
        count(*) OVER (PARTITION BY job_name, environment) AS run_count
    FROM etl_job_log WHERE status IN ('success', 'failed')
    WINDOW in_order AS (PARTITION BY job_name, environment ORDER BY start_timestamp, log_id))
SELECT f.log_id AS first_log_id, f.job_name, f.environment, f.start_timestamp AS outage_start,
    coalesce(s.place, f.run_count + 1) - f.place AS failed_runs, s.log_id AS recovery_log_id,
    {seconds_between("f.start_timestamp", "s.end_timestamp")} AS recovery_seconds
FROM runs f ASOF LEFT JOIN (SELECT * FROM runs WHERE status = 'success') s
    ON f.job_name = s.job_name AND f.environment = s.environment AND f.place < s.place
WHERE f.status = 'failed' AND f.status_before IS DISTINCT FROM 'failed'
"""

MISSED_DAYS = f"""
WITH runs AS (SELECT *, {_RUN_DAY} AS day FROM etl_job_log WHERE environment = 'prod'),
due AS (
    SELECT job_name, CAST(unnest(generate_series(min(day), DATE '2024-03-03', INTERVAL 1 DAY))
        AS DATE) AS run_date
    FROM runs GROUP BY job_name)
SELECT job_name, run_date, count(*) FILTER (day = run_date) AS attempts,
    max(day) FILTER (status = 'success' AND day <= run_date) AS last_success_date
FROM due JOIN runs USING (job_name) GROUP BY job_name, run_date
HAVING last_success_date IS DISTINCT FROM run_date
"""

PEAK_RUNS = f"""
WITH runs AS (SELECT * FROM etl_job_log WHERE end_timestamp > start_timestamp),
starts AS (
    SELECT *, (
        SELECT count(*) FROM runs other
        WHERE other.environment = r.environment AND other.start_timestamp <= r.start_timestamp
            AND r.start_timestamp < other.end_timestamp) AS active
    FROM runs r)
SELECT environment, {_RUN_DAY} AS run_date, count(*) AS started_runs, max(active) AS peak_runs,
    first(start_timestamp ORDER BY active DESC, start_timestamp) AS peak_at
FROM starts GROUP BY ALL
"""

CHECKS_PER_RUN = """
WITH owned AS (
    SELECT r.log_id, c.status AS outcome, c.check_timestamp
    FROM data_quality_log c JOIN etl_job_log r USING (job_name, environment)
    WHERE r.start_timestamp <= c.check_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY quality_id ORDER BY r.start_timestamp DESC, r.log_id DESC) = 1)
SELECT log_id, job_name, environment, status, count(outcome) AS total_checks,
    count(*) FILTER (outcome = 'fail') AS failed_checks,
    count(*) FILTER (outcome = 'warning') AS warning_checks,
    count(*) FILTER (check_timestamp > end_timestamp) AS late_checks
FROM etl_job_log LEFT JOIN owned USING (log_id) GROUP BY ALL
"""

QUALITY_REGRESSIONS = """
WITH checks AS (
    SELECT *, check_timestamp >= TIMESTAMPTZ '2024-02-26 00:00:00+00' AS is_recent
    FROM data_quality_log WHERE check_timestamp >= TIMESTAMPTZ '2024-01-29 00:00:00+00'),
counts AS (
    SELECT table_name, check_name, environment,
        count(*) FILTER (NOT is_recent) AS earlier_checks,
        count(*) FILTER (is_recent) AS recent_checks,
        count(*) FILTER (NOT is_recent AND status = 'pass') AS earlier_passes,
        count(*) FILTER (is_recent AND status = 'pass') AS recent_passes
    FROM checks GROUP BY ALL)
SELECT * EXCLUDE (earlier_passes, recent_passes),
    earlier_passes / earlier_checks AS earlier_pass_rate,
    recent_passes / recent_checks AS recent_pass_rate
FROM counts
WHERE earlier_checks >= 5 AND recent_checks >= 5
    AND 5 * (earlier_passes * recent_checks - recent_passes * earlier_checks)
        >= earlier_checks * recent_checks
"""
