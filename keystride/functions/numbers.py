"""Exact integer arithmetic that avoids floating-point conversion."""

import json
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, from_json, lit

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def whole(value: int) -> Column:
    """Return a literal for a Python integer, using a decimal if it exceeds 64 bits."""
    return lit(value if LONG_MIN <= value <= LONG_MAX else Decimal(value))


def long_array(values: Iterable[int]) -> Column:
    """A constant ``array<bigint>``, sent to Spark as one text however many elements it has."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to a decimal so that sums and differences cannot overflow."""
    return value.cast("decimal(20,0)")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers exactly. The product always fits in 38 digits."""
    return (widen_to_decimal(left) * widen_to_decimal(right)).cast("decimal(38,0)")


def exact_sum(value: Column) -> Column:
    """Aggregate function: sum 64-bit integers as a 38-digit decimal."""
    return F.sum(value.cast("decimal(38,0)"))


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward positive infinity. The divisor must be positive."""
    return div(dividend, divisor) + (dividend % divisor > 0).cast("long")
