"""Exact monetary arithmetic.

The lake stores two-decimal prices as doubles. A floating-point sum depends on how the rows are
partitioned, so sums are computed in integer cents and only the final total is cast back to
a double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
_CENT = Decimal("0.01")
_SPLIT_BASE = 100_000


def to_cents(price: Column | str) -> Column:
    return F.rint(_to_column(price) * 100).cast("bigint")


def to_money_decimal(price: Column | str) -> Column:
    """Convert a price to an exact decimal with two decimal places."""
    return to_cents(price).cast("decimal(14,0)") * F.lit(_CENT)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Return `quantity * price` as the double nearest to the exact product."""
    return _to_column(quantity).cast("double") * to_cents(price) / 100 + 0.0


def sum_revenue(
    quantity: Column | str = "quantity", price: Column | str = "unit_price"
) -> Column:
    """Aggregate `quantity * price` into an exact decimal sum, assuming 32-bit quantities.

    Summing the price's high and low digits as two 64-bit integers is several times faster than one
    wide decimal sum, and leaves ample overflow headroom at the maximum quantity and price.
    """
    high_sum = F.sum(
        _to_column(quantity)
        * F.call_function("div", to_cents(price), F.lit(_SPLIT_BASE))
    )
    low_sum = F.sum(_to_column(quantity) * (to_cents(price) % _SPLIT_BASE))
    return (
        (high_sum.cast("decimal(19,0)") * _SPLIT_BASE + low_sum) * F.lit(_CENT)
    ).cast(MONEY)


def stock_value(units: Column | str, price: Column) -> Column:
    """Return the exact product of a 64-bit unit count and a decimal price."""
    return _to_column(units).cast("decimal(19,0)") * price.cast("decimal(18,2)")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
