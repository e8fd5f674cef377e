"""Money arithmetic that does not depend on row order.

Amounts are stored as doubles, so the last digits of a sum vary with the partitioning. That is harmless
in a total but not in a ranking or before rounding, so those cases sum integer micros (millionths) instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    log2,
    signum,
    when,
)

MICROS_PER_UNIT = 1_000_000

_MAX_LONG_AMOUNT = 9e12


def to_micros(amount: Column) -> Column:
    """Round an amount to integer micros, as a decimal wide enough to sum without overflow."""
    scaled = amount * MICROS_PER_UNIT
    # Spark casts a double to a decimal via a string; going through a long is several times faster.
    fast_path = (scaled + signum(scaled) * 0.5).cast("long").cast("decimal(38,0)")
    return when(F.abs(amount) < _MAX_LONG_AMOUNT, fast_path).otherwise(
        scaled.cast("decimal(38,0)")
    )


def to_scaled_units(amount: Column) -> tuple[Column, Column]:
    """Split an amount into a unit and a unit count that fits in a long, so that sums per unit are exact.

    The unit is one micro, or a power of two if the amount is too large to express in micros. An infinite amount is
    its own unit, and a null amount has a null unit.
    """
    fits_in_long = F.abs(amount) < _MAX_LONG_AMOUNT
    is_infinite = F.abs(amount) == math.inf
    power_of_two = F.pow(2.0, floor(log2(F.abs(amount))) - 56)
    unit = (
        when(fits_in_long, 1 / MICROS_PER_UNIT)
        .when(is_infinite, amount)
        .otherwise(power_of_two)
    )
    unit_count = when(fits_in_long, to_micros(amount).cast("long")).when(is_infinite, 1)
    return unit, unit_count.otherwise((amount / power_of_two).cast("long"))


def from_scaled_units(unit: Column, unit_count: Column) -> Column:
    """Convert a unit and a summed unit count back to a double amount."""
    return when(unit == 1 / MICROS_PER_UNIT, from_micros(unit_count)).otherwise(
        unit_count.cast("double") * unit
    )


def from_micros(micros: Column) -> Column:
    """Convert micros to a double amount."""
    return micros.cast("double") / MICROS_PER_UNIT


def ratio_to_cents(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to two decimals, half away from zero; null if ``denominator`` is 0.

    Uses integer division to avoid double rounding: a decimal quotient would be rounded to six places first,
    which could turn it into a tie.
    """
    dividend = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(38,0)")
    cents = call_function("div", F.abs(dividend) * 200 + divisor, divisor * 2)
    return when(divisor > 0, signum(dividend) * cents / 100)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
