"""Column expressions for revenue and rate metrics.

Revenue is summed in integer micros (millionths of a dollar), so that totals do not depend on
the order in which partial aggregates are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DOLLAR = 1_000_000

# Each rate of the stats report as (scale, numerator, denominator).
STATS_RATES = {
    "eCPM": (1000, "revenue", "impressions"),
    "clickThroughRate": (100, "clicks", "impressions"),
    "adSourceAvailabilityRate": (100, "adSourceResponses", "adSourceChecks"),
}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def micros(dollars: Column | str = "revenue") -> Column:
    """Convert dollars to integer micros, rounding half away from zero and treating null as 0."""
    scaled = null_to_zero(dollars) * MICROS_PER_DOLLAR
    # trunc(2x) - trunc(x) equals round(x) and avoids allocating a BigDecimal for every row.
    return (scaled * 2).cast("long") - scaled.cast("long")


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(name).alias(name) for name in names]


def revenue_micros() -> Column:
    """Sum the ``revenue`` column, given in dollars, into ``revenue_micros``."""
    return total(micros()).alias("revenue_micros")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, else null."""
    return F.when(_to_column(denominator) > 0, F.try_divide(numerator, denominator))


def ecpm(earned_micros: Column | str, impressions: Column | str) -> Column:
    """Compute revenue in dollars per thousand impressions, or 0 if there are no impressions."""
    return ratio_or_zero(_to_column(earned_micros) / 1000, impressions)


def rounded_rate(scale: int, numerator: str, denominator: str) -> Column:
    """Compute ``scale * numerator / denominator`` to two decimals, or 0 on division by zero.

    Rounds half away from zero. Integer division of decimals resolves ties exactly, whereas a
    floating-point quotient such as 1.005 can round either way.
    """
    hundredths = F.col(numerator).cast("decimal(28,9)") * (scale * 100)
    divisor = F.nullif(F.col(denominator).cast("decimal(28,9)"), F.lit(0))
    doubled_quotient = F.call_function("div", hundredths * 2, divisor)
    return null_to_zero(
        (doubled_quotient - F.call_function("div", hundredths, divisor)) / 100
    )


def array_median(values: Column | str) -> Column:
    """Return the median of a numeric array, averaging the middle two values for even lengths."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def log_scale(value: Column | str) -> Column:
    """Apply ln(1 + x) to a heavy-tailed count or amount, treating negatives and nulls as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
