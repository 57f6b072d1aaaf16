"""The two-price balancing rule as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_negative_zero(value: Column) -> Column:
    """The same double with -0.0 written as 0.0."""
    return value + F.lit(0.0)


def balancing_cost(quantity: Column | str, system: Column | str, price: Column | str, counter: Column | str) -> Column:
    """Cost of a deviation `quantity` under the two-price rule.

    It pays `price` when its sign equals the sign of the system imbalance and
    `counter` otherwise; a zero system counts as a different sign, and a zero
    quantity costs nothing.
    """
    q = _col(quantity)
    same_side = F.signum(q) == F.signum(_col(system))
    return without_negative_zero(q * F.when(same_side, _col(price)).otherwise(_col(counter)))


def at_counter_price(quantity: Column | str, system: Column | str) -> Column:
    """True for a non-zero quantity that settles at the counter price."""
    q = _col(quantity)
    return (q != 0) & (F.signum(q) != F.signum(_col(system)))
