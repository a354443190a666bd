"""Column expressions shared by the operators: NaN cleaning, rounding, shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so means and sums skip it and comparisons treat it as unknown.

    Spark orders NaN above every number, so an unconverted NaN would count as a
    win ratio of at least 1 or land in the top bin.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_up(col: str | Column, digits: int) -> Column:
    """Round halves away from zero for non-negative values: floor(x * 10^d + 0.5) / 10^d.

    Evaluated in doubles, so it gives the same digits as the SQL that states
    the expected results.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    scaled = c.cast("double") * F.lit(scale)
    # Beyond 2^52 a double holds no fractional digits, so rounding is the identity there;
    # this also keeps floor's BIGINT result from overflowing on very large sums.
    rounded = (F.floor(scaled + F.lit(0.5)) / F.lit(scale)).cast("double")
    return F.when(F.abs(scaled) < F.lit(4503599627370496.0), rounded).otherwise(c.cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL instead of an error."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """100 * num / den, optionally rounded half up; NULL when den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    value = F.try_divide(F.lit(100.0) * n.cast("double"), d.cast("double"))
    return value if digits is None else round_half_up(value, digits)


def count_where(cond: Column) -> Column:
    """Rows where cond is true; NULL conditions do not count. Always a BIGINT."""
    return F.count(F.when(cond, F.lit(1)))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp, ignoring the time of day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)
