"""Monetary arithmetic. Jobs use doubles; the warehouse and rankings use exact cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column
from tallyhouse.schemas import quoted

AMOUNT_DIGITS = 12
AMOUNT_TYPE = f"decimal({AMOUNT_DIGITS},2)"
REVENUE_DIGITS = 18
REVENUE_TYPE = f"decimal({REVENUE_DIGITS},2)"


def is_finite(col: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(col) < float("inf")


def to_cents(amount_col: str, digits: int = AMOUNT_DIGITS) -> Column:
    """Convert a double to integer cents, or null if the result exceeds ``digits`` digits.

    Ties in the shortest decimal representation round away from zero, so 1.005 becomes 101.
    Comparing against the double nearest to the half cent achieves this without a cast to string.
    """
    magnitude = f"abs({quoted(amount_col)})"
    sign = f"bigint(sign({quoted(amount_col)}))"
    floor_cents = f"floor({magnitude} * 100)"
    cents = f"{floor_cents} + int({magnitude} >= ({floor_cents} + 0.5D) / 100)"
    return F.expr(
        f"IF({magnitude} < (1E{digits} - 0.5D) / 100, {sign} * ({cents}), NULL)"
    )


def from_cents(cents: Column | str, digits: int = REVENUE_DIGITS) -> Column:
    """Convert integer cents to a decimal amount with scale 2."""
    amount = as_column(cents).cast(f"decimal({digits},0)") * Decimal("0.01")
    return amount.cast(f"decimal({digits},2)")


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_half_up(dividend: Column | str, count: Column | str) -> Column:
    """Divide an integer by a count, rounding ties away from zero; null unless ``count > 0``.

    Integer arithmetic avoids the double rounding that decimal division would introduce.
    """
    dividend = as_column(dividend).cast("decimal(35,0)")
    count = as_column(count).cast("decimal(20,0)")
    rounding_offset = F.when(dividend < 0, -count).otherwise(count)
    return F.when(
        count > 0, divide_truncated(dividend * 2 + rounding_offset, count * 2)
    )


def divide_to_cents(dividend: Column | str, count: Column | str) -> Column:
    """Divide a value of scale 2 or less by a count, rounding to scale 2 with ``divide_half_up``."""
    hundredths = as_column(dividend).cast("decimal(32,2)") * 100
    return from_cents(divide_half_up(hundredths, count), digits=20)
