"""Generate a snapshot of edge-case values. All data is synthetic and malformed text is intentional.

Each column is sampled from a small set of values, so ties, duplicates and hot keys are common.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tallyhouse.functions.times import as_utc, utc
from tests.rows import CSV_HEADER, INFINITY, NAN, write_snapshot

PRODUCT_IDS = [None, 1, 1, 1, 1, 2, 3, 5, 8, 10, -5, 0, 2**40]
NAMES = [
    None,
    "",
    " ",
    "bolt",
    " Bolt ",
    "bolt\t",
    "nut",
    "unknown product",
    "é",
    "～",
    "𝒳",
]
NAMES += ['a, "b"\\\nc', "x" * 255, "x" * 256, "𝒳" * 255]
PRICES = [
    None,
    NAN,
    0.0,
    -0.0,
    -1.0,
    0.004,
    1.005,
    2.5,
    2.5,
    2.675,
    49.999,
    50.0,
    100.0,
    200.0,
]
PRICES += [99_999_999.994, 99_999_999.995]
QUANTITIES = [None, -1, 0, 1, 1, 1, 3, 5, 10, 101]
DATE_STRINGS = [
    None,
    "",
    "2024-01-30",
    "2024-02-11",
    "2024-02-30",
    "2024-1-5",
    "2031-01-01",
]
DATE_STRINGS += [" 2024-01-30", "2022-12-31", "30/01/2024"]
CATEGORIES = [
    None,
    "",
    "Tools",
    "Tools",
    "Tools ",
    "tools",
    "Toys",
    "Unknown",
    "c" * 101,
]
SUPPLIERS = [None, "", "Acme", "Acme", "Bolts & Co", "s" * 256]
DAYS = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 3, 3), date(2024, 3, 4)]
DAYS += [date(2024, 2, day) for day in (1, 12, 18, 19, 26)]

CSV_LINES = [
    "1,2,plain,3.5,4,2024-01-30",
    '2,3,"a, ""quoted"" name",1e2,+5,2024-02-30',
    '3,4," padded \\",NaN,-1,',
    ',"",,"",,""',
    '4,5,5" nail,.5,007,"unclosed, to the end',
    '5,6,"unclosed,1.0,1,x',
    "9223372036854775807,1,é,5.,2147483647,7",
    "9223372036854775808,1,too large,1,1,x",
    "6,1.0,id with a point,1,1,x",
    "7,1,spaced price, 1,1,x",
    "8,1,infinite price,Infinity,1,x",
    "9,1,suffixed price,1d,1,x",
    "10,1,large quantity,1,2147483648,x",
    "too,few",
    "1,2,3,4,5,6,7",
    " ",
    "",
    CSV_HEADER,
]

API_RECORDS = [
    {
        "product_id": 1,
        "product_name": "bolt",
        "price": 2.5,
        "date_created": "2024-03-03",
    },
    {"price": 3, "extra": {"product_id": 9}, "product_id": 2, "product_name": ' é"\n'},
    {"product_id": "3", "product_name": 12, "price": "4.5", "date_created": True},
    {
        "product_id": 2**63,
        "product_name": {"en": "nut"},
        "price": "NaN",
        "date_created": [1, 2],
    },
    {
        "product_id": 1.5,
        "product_name": None,
        "price": {"amount": 1},
        "date_created": "",
    },
    {"product_id": [1], "price": "", "product_name": "after a wrong type"},
    {},
]

MALFORMED_PAGES = [
    None,
    "",
    " ",
    "<html>502</html>",
    '{"data": [{"product_id": 1}, {"product_id"',
    '{"data": [{"product_id": 1}]} trailing',
    '{"data": []},{"data": []}',
    "{'data': []}",
    '{"error": "busy"}',
    '{"data": null}',
    '{"data": {"product_id": 1}}',
    '{"data": [{"product_id": 1}, 2]}',
    '{"data": [null]}',
    '{"data": [[{"product_id": 1}]]}',
    '[{"data": [{"product_id": 1}]}]',
    "null",
    "17",
]

JOB_NAMES = ["extract-a", "transform-a", "load-a", "load-a", "load-b-c", "a"]
ENVIRONMENTS = ["prod", "prod", "prod", "prod", "dev", "staging", "Prod"]
LOG_DAYS = [
    utc(2024, 1, 29),
    utc(2024, 2, 3),
    utc(2024, 2, 19),
    utc(2024, 2, 26),
    utc(2024, 3, 4),
]
LOG_SECONDS = [-7200, -3600, -0.000001, 0, 0, 1800, 3599.999999, 7200, 86400]
DURATIONS = [None, -1.5, 0, 0.5, 8, 1800, 1800.000001, 3600, 7200.5, 40_000_000]
MESSAGES = [
    None,
    "",
    "No 'a1' in 'b'\nat 7",
    "No 'c' in 'd'",
    "it's 12 of 345\r\nx",
    "٣ left",
]


def _generate_random_rows(rng: Random, num_rows: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in choices.items()}
        for _ in range(num_rows)
    ]


def _assign_ids(rng: Random, rows: list[dict], id_column: str) -> list[dict]:
    ids = rng.sample(range(1, 3 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)


def _generate_sales(rng: Random, num_rows: int, **overrides: list) -> list[dict]:
    column_choices = {
        "product_name": NAMES,
        "price": PRICES,
        "quantity": QUANTITIES,
        **overrides,
    }
    return _generate_random_rows(
        rng,
        num_rows,
        product_id=PRODUCT_IDS,
        date_created=DATE_STRINGS,
        **column_choices,
    )


def _generate_extracted_sales(rng: Random) -> list[dict]:
    rows = _generate_sales(
        rng,
        500,
        transaction_id=[None, *range(1, 40)],
        extraction_job=["extract-sales-data"],
        source_system=["sales_db", "sales_db", "sales_csv", "sales_api"],
        extraction_date=DAYS,
    )
    # Build a chain of products, each of which shares a name with the next.
    for i, row in enumerate(rows[-40:]):
        row.update(product_id=100 + i // 2, product_name=f"link {(i + 1) // 2}")
    for row in rows:
        offset = timedelta(hours=rng.choice([-1, 0, 2, 2]))
        row["extraction_timestamp"] = as_utc(row["extraction_date"]) + offset
    return _add_duplicates(rng, rows)


def _generate_csv_lines(rng: Random) -> list[dict]:
    sampled_lines = rng.choices(CSV_LINES, k=12)
    lines_by_file = {
        "all.csv": CSV_LINES,
        "007": CSV_LINES[:1],
        "mixed 100%+é.csv": sampled_lines,
        "_copy.csv": sampled_lines,
        "reordered.csv": sampled_lines[::-1],
        "bare.csv": [],
        "bare_too.csv": [],
    }
    arrival_times = [utc(2024, 2, 29), *[utc(2024, 3, 1)] * 12]
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "arrived_at": rng.choice(arrival_times),
            "line_text": text,
        }
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate([CSV_HEADER, *file_lines], start=1)
    ]
    return [{**rows[0], "arrived_at": arrival_times[0]}, *rows[1:]]


def _generate_api_pages(rng: Random) -> list[dict]:
    page_records = [API_RECORDS, API_RECORDS, [], rng.choices(API_RECORDS, k=3)]
    valid_bodies = [
        json.dumps({"page": 1, "data": data}, separators=(",", ":"))
        for data in page_records
    ]
    pages = [
        {"fetched_at": utc(2024, 3, 3), "body": body}
        for body in valid_bodies + MALFORMED_PAGES
    ]
    return _assign_ids(rng, pages, "page_id")


def _generate_log_timestamps() -> list:
    return [
        day + timedelta(seconds=seconds) for day in LOG_DAYS for seconds in LOG_SECONDS
    ]


def _generate_job_log(rng: Random) -> list[dict]:
    runs = _generate_random_rows(
        rng,
        400,
        job_name=JOB_NAMES,
        job_type=["extract", "transform", "load"],
        start_timestamp=_generate_log_timestamps(),
        status=["success", "success", "failed", "failed", "running", "SUCCESS"],
        records_processed=[None, -1, 0, 1, 1001, 2**31 - 1],
        error_message=MESSAGES,
        environment=ENVIRONMENTS,
    )
    for run in runs:
        duration_seconds = rng.choice(DURATIONS)
        if duration_seconds is not None:
            run["end_timestamp"] = run["start_timestamp"] + timedelta(
                seconds=duration_seconds
            )
    return _assign_ids(rng, runs, "log_id")


def _generate_quality_log(rng: Random) -> list[dict]:
    checks = _generate_random_rows(
        rng,
        400,
        job_name=JOB_NAMES,
        table_name=["sales_fact", "sales_extracted"],
        check_name=["not_empty", "freshness", "rows_lost", "repeated_keys"],
        check_type=["count", "business_rule"],
        expected_value=[None, "0", ">0"],
        actual_value=[None, "0", "12", "n/a", "NaN"],
        status=["pass", "pass", "fail", "warning", "PASS"],
        check_timestamp=[None, *_generate_log_timestamps()],
        environment=ENVIRONMENTS,
    )
    return _assign_ids(rng, checks, "quality_id")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    sales_history = _generate_extracted_sales(rng)
    attribute_choices = {"category": CATEGORIES, "supplier": SUPPLIERS}
    product_choices = {
        **attribute_choices,
        "product_name": NAMES,
        "price_category": [None, "Low", "p" * 51],
    }
    sorted_history = sorted(sales_history, key=lambda row: row["extraction_timestamp"])
    latest_by_transaction = {
        row["transaction_id"]: row for row in sorted_history if row["transaction_id"]
    }
    staging_rows = _generate_sales(
        rng,
        600,
        sales_id=[None, 7, 7, 7, *range(1, 60)],
        price=[*PRICES, INFINITY, -0.004, -0.005],
        quantity=[*QUANTITIES, 2**31],
        total_amount=[*PRICES, 500.0, 1000.0, 9_999_999_999.995],
        extraction_timestamp=[
            None,
            utc(2024, 1, 31),
            utc(2024, 2, 1),
            utc(2024, 2, 26, 2),
        ],
        extraction_date=[*DATE_STRINGS, *["2024-12-31"] * 5],
    )
    dimension_rows = _generate_random_rows(
        rng,
        4,
        **attribute_choices,
        product_name=NAMES[1:],
        is_active=[None, True, False],
    )
    lookup_rows = _generate_random_rows(
        rng, 24, product_id=[*PRODUCT_IDS, *range(100, 110)], **attribute_choices
    )
    return {
        "sales_extracted": sales_history,
        "sales_transactions": [
            *latest_by_transaction.values(),
            {"transaction_id": 2**62, "price": NAN},
        ],
        "sales_csv_lines": _generate_csv_lines(rng),
        "sales_api_pages": _generate_api_pages(rng),
        "product_lookup": _add_duplicates(rng, lookup_rows),
        "product_dim": _assign_ids(rng, dimension_rows, "product_id"),
        "product_submissions": _assign_ids(
            rng,
            _generate_random_rows(rng, 40, product_id=PRODUCT_IDS, **product_choices),
            "entry_no",
        ),
        "fact_staging": _add_duplicates(rng, staging_rows),
        "etl_job_log": _generate_job_log(rng),
        "data_quality_log": _generate_quality_log(rng),
        "holiday_calendar": _generate_random_rows(
            rng, 5, holiday_date=DAYS, holiday_name=[None, "Fair"]
        ),
    }


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    """Write the edge-case tables to a folder and return its path."""
    return write_snapshot(folder, **generate_edge_case_tables(seed))
