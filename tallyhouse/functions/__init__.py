"""Column expressions shared by the jobs. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import quoted


def as_column(col: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive columns filtered on later.

    Spark pushes a filter below a projection by inlining the expressions, once per reference. It
    can't do that with the output of a generator, so these values are computed exactly once.
    """
    if not columns:
        return rows
    temp_names = {name: f"_new_{name}" for name in columns}
    generator = F.inline_outer(F.array(F.struct(*columns.values()))).alias(
        *temp_names.values()
    )
    output_names = dict.fromkeys([*rows.columns, *columns])
    exprs = [
        f"{quoted(temp_names.get(name, name))} AS {quoted(name)}"
        for name in output_names
    ]
    return rows.select("*", generator).selectExpr(*exprs)
