"""Deterministic arithmetic that is independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, signum, try_divide, when

# Tolerance for order-dependent floating-point error when summing doubles that cancel out.
EPSILON = 1e-9

# Far above any valid monetary amount, yet ten million such values still fit in an exact sum.
AMOUNT_LIMIT = 1e18

# Decimal places that remain accurate after a few floating-point operations on percentages.
_RELIABLE_DECIMAL_PLACES = 11

# Eight trillion limbs in this base can be summed without overflowing a 64-bit integer.
_BASE = 2**20


def fixed_point_sum(value: Column, places: int) -> Column:
    """Round doubles to integer units of ``10**-places`` and return the exact sum in those units.

    Spark sums high-precision decimals as Java objects, ten times slower than integers. Each value
    is therefore split into three integer limbs, and only the limb sums are converted to decimals.
    """
    scaled = value * float(10**places)
    high = (scaled / _BASE**2).cast("bigint")
    remainder = scaled - high * float(_BASE**2)
    middle = (remainder / _BASE).cast("bigint")
    low = (remainder - middle * _BASE + signum(remainder) / 2).cast("bigint")
    total = (F.sum(high).cast("decimal(19,0)") * _BASE + F.sum(middle)) * _BASE + F.sum(
        low
    )
    return total.cast("decimal(31,0)")


def money_sum(amount: Column) -> Column:
    """Sum amounts to six decimal places, returning a decimal that is independent of row order.

    Amounts with a magnitude of ``AMOUNT_LIMIT`` or more are data entry errors and count as zero.
    """
    valid_amount = when(F.abs(amount) >= AMOUNT_LIMIT, 0.0).otherwise(amount)
    return fixed_point_sum(valid_amount, 6) * expr("0.000001BD")


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two decimals or integers exactly, round half away from zero and return a double.

    Dividing first would round twice, because Spark keeps only six decimal places of a
    high-precision quotient. Returns null if the divisor is zero.
    """
    scale = 10**places
    denominator = nullif(F.abs(divisor) * 2, lit(0))
    numerator = F.abs(dividend) * (2 * scale) + F.abs(divisor)
    scaled_quotient = ((numerator - numerator % denominator) / denominator).cast(
        "double"
    )
    return signum(dividend) * signum(divisor) * scaled_quotient / scale


def round_half_away(value: Column, places: int) -> Column:
    """Round half away from zero, correcting float error: 99.07499999999999 is treated as 99.075."""
    return F.round(F.round(value, _RELIABLE_DECIMAL_PLACES), places)


def percent_change(new: Column, old: Column, places: int) -> Column:
    """Return the exactly rounded percent change from ``old`` to ``new``; null if ``old`` is 0."""
    new_decimal, old_decimal = (value.try_cast("decimal(24,6)") for value in (new, old))
    exact = rounded_quotient((new_decimal - old_decimal) * 100, old_decimal, places)
    approximate = round_half_away(try_divide(new - old, old) * 100, places)
    return (
        when((new_decimal == new) & (old_decimal == old), exact).otherwise(approximate)
        + 0.0
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0.0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
