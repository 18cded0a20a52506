"""Repair of order-line measures that disagree with each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _abs(col: Column) -> Column:
    # NULL instead of an overflow error for the one value with no positive twin.
    return F.when(col >= 0, col).otherwise(F.try_multiply(col, F.lit(-1)))


def repair_sales_amount(sales: Column, qty: Column, price: Column) -> Column:
    """``qty * |price|`` when sales is NULL, not positive or differs from it; otherwise sales.

    A comparison with NULL is false, so a line with no quantity keeps its sales.
    The product is 64-bit and NULL on overflow.
    """
    expected = F.try_multiply(qty, _abs(price))
    bad = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(bad, expected).otherwise(sales)


def derive_unit_price(sales: Column, qty: Column, price: Column) -> Column:
    """When price is NULL or not positive, the original sales divided by quantity truncated toward zero.

    NULL when sales is NULL or quantity is 0 or NULL; otherwise the price is kept.
    Both repairs read the original values, so compute them in one ``select``.
    """
    divisor = F.nullif(qty, F.lit(0))
    quotient = F.when(qty == -1, F.try_multiply(sales, F.lit(-1))).otherwise(
        F.call_function("div", sales, divisor)
    )
    return F.when(price.isNull() | (price <= 0), quotient).otherwise(price)
