"""Price arithmetic. Division by zero returns null instead of raising an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.columns import as_column

PERCENT = 100.0
BASIS_POINTS = 10_000.0
CENTS = 100

# Relative tolerance for equality, since means of equal values can differ by floating-point error.
FLOAT_TOLERANCE = 1e-13


def fast_round(value: Column, digits: int) -> Column:
    """Round like `F.round`, using its slow decimal conversion only near ties or for huge values."""
    scaled = value * 10**digits
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.4) & (F.abs(scaled) < 1e14)
    # Adding zero normalizes -0.0 to 0.0, matching `F.round`.
    return F.when(use_fast_path, rounded / 10**digits + 0.0).otherwise(
        F.round(value, digits)
    )


def spread() -> Column:
    """Return the bid-ask spread, rounded to four decimal places."""
    return fast_round(F.col("ask") - F.col("bid"), 4)


def trade_value() -> Column:
    """Return price times volume, rounded to two decimal places."""
    return fast_round(F.col("ltp") * F.col("volume"), 2)


def to_cents(price: Column | str) -> Column:
    """Convert a two-decimal tick price to whole cents, which a double represents exactly."""
    return F.rint(as_column(price) * CENTS)


def mid_price(bid_col: str = "bid", ask_col: str = "ask") -> Column:
    """Return the midpoint of the bid and ask."""
    return (F.col(bid_col) + F.col(ask_col)) / 2


def traded_volume() -> Column:
    """Return the volume if positive, otherwise null."""
    return F.when(F.col("volume") > 0, F.col("volume"))


def relative_change(
    base: Column | str, value: Column | str, scale: float = PERCENT
) -> Column:
    """Return the relative change from `base` to `value`, times `scale` (percent by default)."""
    return F.try_divide(as_column(value) - as_column(base), as_column(base)) * scale


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the weighted mean of `value`, or null if weights sum to zero."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def clamp_mean(mean: Column, low_col: str, high_col: str) -> Column:
    """Clamp a mean price to [`low_col`, `high_col`] to correct for floating-point error."""
    return F.when(mean.isNotNull(), F.greatest(low_col, F.least(high_col, mean)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum `value` over rows matching `condition`, defaulting to zero."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def has_variation(value: Column | str) -> Column:
    """Aggregate function: return whether `value` varies beyond floating-point tolerance."""
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * FLOAT_TOLERANCE


def to_decimal(price: Column | str) -> Column:
    """Cast a price to the decimal matching its printed value, or null beyond 18 integer digits."""
    return as_column(price).try_cast("decimal(30,12)")


def differs_by_more_than(
    threshold_pct: float, base: Column | str, value: Column | str
) -> Column:
    """Return whether `value` deviates from a positive `base` by more than `threshold_pct` percent.

    Uses doubles except near the threshold, where floating-point error could flip the result, so
    it falls back to slower decimal arithmetic.
    """
    excess = F.abs(relative_change(base, value)) - threshold_pct
    decimal_check = F.abs(to_decimal(value) - to_decimal(base)) * 100 > to_decimal(
        base
    ) * Decimal(str(threshold_pct))
    return F.coalesce(F.when(F.abs(excess) < 1e-6, decimal_check), excess > 0)
