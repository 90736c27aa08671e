"""Parse landed API responses into typed records and rejected pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tallyhouse.functions import with_columns_no_pushdown
from tallyhouse.functions.money import is_finite
from tallyhouse.schemas import schema_of
from tallyhouse.sources.intake import IngestResult, select_rejects
from tallyhouse.storage.scratch import stage

API_SOURCE = "sales_api"

API_RECORD = schema_of(
    product_id="long", product_name="string", price="double", date_created="string"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures everything before the next JSON number, including strings; group 2 the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def _is_single_json_value(body: Column) -> Column:
    """Check for exactly one JSON value, using a sentinel because Spark ignores trailing content."""
    sentinel = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    trailing_values = F.slice(F.from_json(wrapped, "array<string>", _STRICT_JSON), 2, 2)
    return F.coalesce(trailing_values == F.array(sentinel), F.lit(False))


def _parse_preserving_number_text(body: Column, schema: StructType) -> Column:
    """Reparse the records if a string field holds a non-string, as Spark would read 1.50 as 1.5.

    Each number is first quoted and wrapped in a sentinel that cannot occur in the body.
    """
    string_schema = StructType(
        [field for field in schema if isinstance(field.dataType, StringType)]
    )
    sentinel = F.md5(body)
    replacement = F.concat(F.lit('$1"'), sentinel, F.lit("$2 "), sentinel, F.lit('"'))
    page_schema = StructType([StructField("data", ArrayType(string_schema))])
    parsed = F.from_json(
        F.regexp_replace(body, _NEXT_NUMBER_PATTERN, replacement),
        page_schema,
        _STRICT_JSON,
    )
    needs_reparse = body.rlike(rf'"(?:{"|".join(string_schema.names)})"\s*+:\s*+[^"n]')
    return F.when(
        needs_reparse, F.struct(sentinel.alias("seal"), parsed["data"].alias("data"))
    )


def _extract_field(field: StructField) -> Column:
    """Extract a record field. Doubles that overflow parse as infinity and are returned as null."""
    value = F.col("_record.plain")[field.name]
    if isinstance(field.dataType, StringType):
        pattern = F.concat(F.lit('"?'), "_seal", F.lit(r"(\S+) "), "_seal", F.lit('"?'))
        return F.ifnull(
            F.regexp_replace(F.col("_record.written")[field.name], pattern, "$1"), value
        )
    return (
        F.when(is_finite(value), value)
        if isinstance(field.dataType, DoubleType)
        else value
    )


def validate_pages(pages_df: DataFrame, schema: StructType = API_RECORD) -> DataFrame:
    """Return one row per record for valid pages, and one row with a ``reason`` per invalid page.

    A page is valid if its ``body`` is a complete JSON object whose ``data`` is an array of objects.
    A field of the wrong type becomes null without affecting the rest of the record.
    """
    body, data = F.col("body"), F.col("_data")
    page_schema = StructType([StructField("data", ArrayType(schema))])
    parsed_df = with_columns_no_pushdown(
        pages_df.select("page_id", "body"),
        _is_json=_is_single_json_value(body),
        _data=F.from_json(body, page_schema, _STRICT_JSON)["data"],
        _written=_parse_preserving_number_text(body, schema),
    )
    reparsed_data = F.coalesce("_written.data", F.array())
    records = F.arrays_zip(data.alias("plain"), reparsed_data.alias("written"))
    reason = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(~F.col("_is_json"), "not_json")
        .when(data.isNull() | F.exists(data, lambda record: record.isNull()), "no_data")
    )
    is_rejected = F.col("reason").isNotNull()
    return (
        parsed_df.withColumns({"reason": reason, "_seal": F.col("_written.seal")})
        .select(
            "*",
            F.posexplode_outer(F.when(~is_rejected, records)).alias(
                "_index", "_record"
            ),
        )
        .filter(is_rejected | F.col("_index").isNotNull())
        .select(
            "page_id",
            (F.col("_index") + 1).alias("record_no"),
            *[_extract_field(field).alias(field.name) for field in schema],
            "reason",
            F.when(is_rejected, body).alias("raw_text"),
        )
    )


def split_records_and_rejects(validated_df: DataFrame) -> IngestResult:
    """Split validated pages into records (with ``page_id`` and ``record_no``) and rejects."""
    records_df = validated_df.filter(F.col("reason").isNull()).drop(
        "reason", "raw_text"
    )
    return IngestResult(records_df, select_rejects(validated_df, API_SOURCE, "page_id"))


def read_api_records(
    pages_df: DataFrame, schema: StructType = API_RECORD
) -> IngestResult:
    """Parse API responses (``page_id``, ``body``) in one pass, using the given record schema."""
    return split_records_and_rejects(
        stage(validate_pages(pages_df, schema), "api-records")
    )
