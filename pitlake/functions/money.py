"""Deterministic money arithmetic that does not depend on row order.

Amounts are stored as doubles, summed as decimal cents, and converted back once. Totals are
therefore exact within double precision, which means to the cent up to 90 trillion reais. Ties round
away from zero.

Only individual amounts of 1e26 reais or more overflow the decimal type. These data entry errors are
summed as doubles, so they show up in the total instead of failing the job or being dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    pmod,
    rint,
    try_divide,
    when,
    zeroifnull,
)

_DECIMAL = "decimal(30,17)"
_DECIMAL_LIMIT = 1e13
_CENTS, _CENTS_LIMIT = "decimal(28,0)", 1e28
# Wide enough for any double with a fractional part.
_FRACTIONAL = "decimal(33,17)"
_FRACTIONAL_LIMIT = 2.0**52


def cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to whole cents."""
    return rint(_to_column(amount) * 100)


def to_decimal_cents(whole_cents: Column) -> Column:
    """Cast whole cents to decimal; null beyond 28 digits. Casting via bigint is the fast path."""
    return coalesce(
        whole_cents.try_cast("bigint").cast(_CENTS), whole_cents.try_cast(_CENTS)
    )


def split_cents(whole_cents: Column | str) -> tuple[Column, Column]:
    """Split whole cents into an exact decimal part and a double overflow part, one of which is 0.

    Running sums and differences stay exact if computed per part and merged with ``combine_cents``.
    """
    exact = to_decimal_cents(_to_column(whole_cents))
    return zeroifnull(exact), when(exact.isNull(), _to_column(whole_cents)).otherwise(
        0.0
    )


def combine_cents(exact: Column, overflow: Column) -> Column:
    """Combine the two parts returned by ``split_cents`` into whole cents."""
    return exact.cast("double") + overflow


def sum_cents(whole_cents: Column | str) -> Column:
    """Return the exact sum of whole cents, or null if there are no values."""
    whole_cents = _to_column(whole_cents)
    return _add_overflow_sum(F.sum(to_decimal_cents(whole_cents)), whole_cents)


def total_cents(amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts in cents, or null if there are no values."""
    return sum_cents(cents(amount))


def cents_to_reais(whole_cents: Column | str) -> Column:
    """Convert whole cents to reais, treating null as 0."""
    return zeroifnull(whole_cents) / 100


def total(amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts, or null if there are no values."""
    return total_cents(amount) / 100


def sum_amount_where(condition: Column, amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts matching a condition, or 0 if there are none."""
    return cents_to_reais(sum_cents(when(condition, cents(amount))))


def mean(amount: Column | str) -> Column:
    """Return the mean of two-decimal amounts rounded to the cent, or null if there are none."""
    return mean_of_cents(total_cents(amount), F.count(amount))


def mean_of_cents(whole_cents: Column, count: Column) -> Column:
    """Return the mean in reais from a sum of cents, rounded to the cent; null if ``count`` is 0."""
    return rounded_ratio(whole_cents, count, places=0) / 100


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round to ``places`` decimal places; null if the denominator is 0.

    Scaling before dividing makes every tie an exact half, so it rounds reliably.
    """
    scale = 10**places
    return F.round(try_divide(numerator * scale, denominator)) / scale


def rounded_total(*amounts: Column) -> Column:
    """Sum amounts with any number of decimal places, rounding once; null if there are no values.

    Rows with any null amount are skipped. Amounts with more than two decimals take a slower path.
    """
    whole_cents = reduce(
        add,
        (
            when(_has_fractional_cents(amount), 0.0).otherwise(cents(amount))
            for amount in amounts
        ),
    )
    fractional_cents = reduce(
        add,
        (
            when(_has_fractional_cents(amount), _to_fractional_cents(amount)).otherwise(
                0
            )
            for amount in amounts
        ),
    )
    fractional_sum = F.sum(when(whole_cents.isNotNull(), fractional_cents))
    floor = F.sum(to_decimal_cents(whole_cents)) + F.floor(fractional_sum)
    twice_remainder = pmod(fractional_sum, 1) * 2
    rounds_up = (twice_remainder > 1) | (twice_remainder == 1) & (floor >= 0)
    return _add_overflow_sum(floor + rounds_up.cast("int"), whole_cents) / 100


def rounded_sum(first: Column, second: Column) -> Column:
    """Add two amounts and round to the cent. Doubles of 1e16 or more have no cents to round."""
    exact = first.try_cast(_FRACTIONAL) + second.try_cast(_FRACTIONAL)
    return coalesce(
        when(
            ~_has_fractional_cents(first) & ~_has_fractional_cents(second),
            (cents(first) + cents(second)) / 100,
        ),
        F.round(exact, 2).cast("double"),
        first + second,
    )


def margin_percent(cost: Column, price: Column) -> Column:
    """Return the markup of a price over a positive cost, as a percentage with two decimals."""
    approx_pct = (price - cost) / cost * 100
    exact_cost = as_decimal(cost)
    profit = as_decimal(price) - as_decimal(cost)
    # Integer division rounds once; a decimal quotient would be rounded to six places first.
    basis_points = call_function("div", profit * 20_000 + exact_cost, exact_cost * 2)
    in_range = (exact_cost > 0) & (approx_pct < _DECIMAL_LIMIT)
    return coalesce(when(in_range, basis_points / 100), F.round(approx_pct, 2))


def exceeds_multiple(amount: Column, multiplier: int, base: Column) -> Column:
    """Check whether ``amount`` is strictly above ``base * multiplier``, compared as decimals."""
    return coalesce(
        as_decimal(amount) > as_decimal(base) * multiplier, amount > base * multiplier
    )


def as_decimal(amount: Column) -> Column:
    """Cast a double back to the decimal it was parsed from; null for ten trillion or more."""
    return amount.try_cast(_DECIMAL)


def _add_overflow_sum(exact_sum: Column, whole_cents: Column) -> Column:
    overflow_sum = F.sum(when(F.abs(whole_cents) >= _CENTS_LIMIT, whole_cents))
    return coalesce(exact_sum.cast("double") + zeroifnull(overflow_sum), overflow_sum)


def _has_fractional_cents(amount: Column) -> Column:
    return (cents(amount) / 100 != amount) & (F.abs(amount) < _FRACTIONAL_LIMIT)


def _to_fractional_cents(amount: Column) -> Column:
    return (amount.cast(_FRACTIONAL) * 100).cast("decimal(33,15)")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
