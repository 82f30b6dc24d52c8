"""Fixed-point arithmetic and rounding that is unaffected by floating-point error.

Prices have two decimal places and percentages four. Both are scaled to integers, which sum exactly,
and divided once at the end. A mean that falls on half a cent is then an exact tie and rounds half
to even, regardless of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = 100
PCT_UNITS = 10_000
# Scale factor for sub-cent prices, which can appear in delivered records.
FRACTIONS_PER_CENT = 1_000_000

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return F.rint(price.cast("double") * CENTS).cast("long")


def cent_fraction(price: Column) -> Column:
    """Return a price's signed offset from its nearest cent.

    The offset is scaled by `FRACTIONS_PER_CENT` and rounded to an integer-valued double.
    """
    cents = F.rint(price * CENTS)
    fraction = F.rint((price * CENTS - cents) * FRACTIONS_PER_CENT)
    return F.when(price == cents / CENTS, 0.0).otherwise(fraction)


def to_pct_units(pct: Column) -> Column:
    """Convert a percentage to integer ten-thousandths of a percent."""
    return F.rint(pct.cast("double") * PCT_UNITS).cast("long")


def from_units(units: Column, scale_factor: int) -> Column:
    """Round `units` half to even and divide by `scale_factor`. Adding 0 clears a negative zero."""
    return F.rint(units) / scale_factor + 0.0


def nearest_cents(raw_price: Column) -> Column:
    """Round the exact binary value of a double to a whole number of cents, half to even."""
    product = raw_price * CENTS
    # The product is itself rounded, which can create a false tie, as for 2.675. Scaling by powers
    # of two is exact and 100 = 128 - 32 + 4, so this recovers the exact rounding error.
    error = raw_price * 128 - product - raw_price * 32 + raw_price * 4
    is_tie = F.abs(product - F.rint(product)) == 0.5
    return F.rint(F.when(is_tie, product + F.signum(error) / 2).otherwise(product))


def percent_change(start_price: Column, end_price: Column) -> Column:
    """Return the unrounded percent change between two prices; null if `start_price` is 0."""
    start_cents = F.rint(start_price * CENTS)
    return F.try_divide((F.rint(end_price * CENTS) - start_cents) * 100, start_cents)


def rounded_percent_change(start_price: Column, end_price: Column) -> Column:
    """Return the percent change rounded to four decimal places; null if `start_price` is 0."""
    start_cents = F.rint(start_price * CENTS)
    change_cents = F.rint(end_price * CENTS) - start_cents
    return from_units(
        F.try_divide(change_cents * (100 * PCT_UNITS), start_cents), PCT_UNITS
    )


def price_difference(start_price: Column, end_price: Column) -> Column:
    """Return `end_price` minus `start_price`, exact to the cent."""
    return from_units(F.rint(end_price * CENTS) - F.rint(start_price * CENTS), CENTS)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def to_wide_decimal(units: Column) -> Column:
    """Cast integer units to a decimal type that keeps products and large sums exact."""
    return units.cast("decimal(18,0)")


def scaled_covariance(
    count: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Compute `n * sum(xy) - sum(x) * sum(y)` for integers: n(n-1) times their sample covariance.

    The terms are subtracted as decimals to avoid catastrophic cancellation, falling back to
    doubles only when they overflow 38 digits.
    """
    exact = F.try_subtract(
        F.try_multiply(count.cast(_INTEGER_DECIMAL_TYPE), sum_xy),
        F.try_multiply(
            sum_x.cast(_INTEGER_DECIMAL_TYPE), sum_y.cast(_INTEGER_DECIMAL_TYPE)
        ),
    )
    return F.coalesce(
        exact.cast("double"),
        count * sum_xy.cast("double") - sum_x.cast("double") * sum_y,
    )
