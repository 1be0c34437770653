"""Rate, rounding and aggregate expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    expr,
    greatest,
    rint,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

RATE_BASE = 100_000

# Compare values to nine decimal places; further digits are floating-point noise from summation order.
COMPARISON_SCALE = 1e9

# Relative tolerance below which a difference is treated as floating-point rounding error.
FLOAT_TOLERANCE = 1e-13


def per_100k(count: Column | str, population: Column | str = "population") -> Column:
    """Return the rate per 100,000 people, or null if either input is null or the population is zero."""
    return try_divide(count, population) * RATE_BASE


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, ties to even. Unlike ``bround``, this avoids allocating a decimal per row."""
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value) + 0.0


def round_for_comparison(value: Column) -> Column:
    """Round ``value`` to nine decimal places for tie detection."""
    return rint(value * COMPARISON_SCALE) / COMPARISON_SCALE


def has_variance(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate: check whether values differ beyond rounding error, which alone can produce a nonzero variance."""
    low, high = (
        agg_fn(value) if window is None else agg_fn(value).over(window)
        for agg_fn in (F.min, F.max)
    )
    return high - low > FLOAT_TOLERANCE * greatest(F.abs(low), F.abs(high))


def exact_mean(name: str) -> Column:
    """Aggregate: return a column's mean, aliased to its name. Unlike ``avg``, this is exact for constant values."""
    return expr(f"if(min({name}) = max({name}), min({name}), avg({name})) AS {name}")


def root_mean_square(value: Column) -> Column:
    """Aggregate: return the root mean square of ``value``."""
    return sqrt(avg(value * value))


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: return the correlation of complete pairs, or null if a column is constant (where ``corr`` fails)."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variance(x) & has_variance(y),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr),
    )
