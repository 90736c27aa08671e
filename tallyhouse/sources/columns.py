"""Name normalization for source columns that pass through the jobs."""

from __future__ import annotations

import re

from tallyhouse.schemas import SALES_RECORD, SALES_TRANSFORMED
from tallyhouse.warehouse.specs import SALES_FACT

# Columns populated by the readers and jobs, including intermediate ones.
_INTERNAL_COLUMNS = "copies delivery field_count file_name line_no line_text opening raw_text reason run_no"
_RESERVED_COLUMNS = {
    *SALES_TRANSFORMED.names,
    *SALES_FACT.schema.names,
    *_INTERNAL_COLUMNS.split(),
}


def passing_name(column: str) -> str:
    """Normalize a column name to a lowercase identifier, leaving sales columns unchanged.

    Reserved names, such as ``category``, and invalid identifiers get a ``source_`` prefix.
    """
    if column.lower() in SALES_RECORD.names:
        return column
    name = re.sub(r"\W+", "_", column).strip("_").lower()
    return (
        name
        if name.isidentifier() and name not in _RESERVED_COLUMNS
        else f"source_{name}"
    )
