"""Column expressions shared by the analyses (all built-in, JVM-side functions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(col(ts))


def month_start(ts) -> Column:
    """First day of the calendar month, as a ``date``."""
    return F.trunc(F.to_date(col(ts)), "MM")


def days_between(later, earlier) -> Column:
    """Whole days between the calendar dates of two timestamps (``later - earlier``)."""
    return F.datediff(day_of(later), day_of(earlier))


def month_index(d) -> Column:
    """Months since year 0: ``year * 12 + month``; differences count calendar boundaries."""
    return F.year(col(d)) * 12 + F.month(col(d))


def pct(num, den) -> Column:
    """``num / den * 100`` as double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double") * 100.0, col(den).cast("double"))


def ratio(num, den) -> Column:
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_even(c, digits: int = 2) -> Column:
    """Round half to even."""
    return F.bround(col(c).cast("double"), digits)


def round_away(c, digits: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(col(c).cast("double"), digits)


def right_closed_tier(value, tiers: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the first tier ``(lo, hi]`` holding the value; null when none does."""
    v = col(value)
    expr = None
    for lo, hi, label in tiers:
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def exact_mean(c) -> Column:
    """Mean of a decimal column as double: the decimal sum is exact, so the result does not
    depend on the order rows are added in (unlike a double average)."""
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def as_double(c) -> Column:
    return col(c).cast("double")


def first_rule(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """``CASE WHEN`` chain: the label of the first condition that holds."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


DECIMAL_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def parse_decimal_text(c) -> Column:
    """Number written as plain decimal text; null for anything else ('-', '…', '***', '')."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
