"""Numeric expressions for missing values, unit conversions, sums, ratios and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, as_column, is_true, value_if

KW_PER_MW = 1000
QUARTERS_PER_HOUR = 4
VAT_RATE = 0.19

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Aggregates ignore nulls, whereas one NaN propagates to the result."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite; false for null."""
    return is_true(F.abs(value) < math.inf)


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values smaller in magnitude than ``EPSILON`` with 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def kw_to_mw(kw: ColumnOrName) -> Column:
    """Convert kW to MW."""
    return as_column(kw) / KW_PER_MW


def quarter_hour_mwh(kw: ColumnOrName) -> Column:
    """Convert power in kW sustained over a quarter-hour to energy in MWh."""
    return as_column(kw) / (KW_PER_MW * QUARTERS_PER_HOUR)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, otherwise: float | None = None
) -> Column:
    """Divide where the denominator is positive; return ``otherwise`` elsewhere."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator)).otherwise(
        otherwise
    )


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def round_half_even(
    value: ColumnOrName, decimals: int, tolerance: float = EPSILON
) -> Column:
    """Round half to even, treating values within ``tolerance`` of a midpoint as ties.

    Decimal midpoints such as 2.675 have no exact binary representation, and a distributed sum may
    fall on either side of them. The tolerance makes the result independent of both effects.
    """
    scale = 10.0**decimals
    scaled = as_column(value) * scale
    nearest_half = F.rint(scaled * 2) * 0.5
    is_half = F.abs(scaled - nearest_half) <= tolerance * scale
    # Adding 0 turns -0.0 into 0.0.
    return F.rint(F.when(is_half, nearest_half).otherwise(scaled)) / scale + 0.0


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum values, optionally filtered by ``where``; return 0 instead of null if there are none."""
    return F.zeroifnull(F.sum(value if where is None else value_if(where, value)))


def exact_sum(value: ColumnOrName, decimals: int) -> Column:
    """Sum already rounded values as scaled integers to avoid accumulating floating-point error."""
    scale = 10.0**decimals
    return F.sum(F.rint(as_column(value) * scale)) / scale


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean of rows with both inputs non-null; null if the weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def root_mean_square(value: ColumnOrName) -> Column:
    """Compute the root mean square (RMS)."""
    return F.sqrt(F.avg(F.pow(value, 2)))


def approx_quantiles(value: ColumnOrName, **quantiles: float) -> list[Column]:
    """Compute named quantiles from a single mergeable sketch with a rank error of about 0.1%."""
    sketch = F.percentile_approx(value, list(quantiles.values()), accuracy=1000)
    return [sketch[i].alias(name) for i, name in enumerate(quantiles)]
