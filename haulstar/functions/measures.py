"""Column expressions for the carrier's shared business formulas.

All of them are plain built-in Spark expressions, so they stay inside
whole-stage code generation. A ratio ``a ÷ b`` is NULL when ``b`` is zero or
NULL; above trip grain a ratio is a sum over a sum, each sum skipping its own
NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulstar.config import DETENTION_GRACE_MINUTES, DETENTION_RATE_PER_MINUTE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: str | Column, b: str | Column) -> Column:
    """a ÷ b as a double; NULL when b is 0 or NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def total_revenue(revenue="revenue", surcharge="fuel_surcharge", accessorial="accessorial_charges") -> Column:
    """Line-haul revenue plus fuel surcharge plus accessorials; NULL if any is."""
    return col(revenue) + col(surcharge) + col(accessorial)


def effective_miles(actual="actual_distance_miles", typical="typical_distance_miles") -> Column:
    """Actual miles, or the route's typical miles when actual is unknown."""
    return F.coalesce(col(actual), col(typical))


def detention_cost(minutes: str | Column) -> Column:
    """Billable detention: 1.25 per minute beyond the 120-minute grace; NULL minutes cost 0."""
    billable = F.greatest(F.coalesce(col(minutes), F.lit(0)) - F.lit(DETENTION_GRACE_MINUTES), F.lit(0))
    return billable.cast("double") * F.lit(DETENTION_RATE_PER_MINUTE)


def flag_as_int(flag: str | Column) -> Column:
    """A boolean as 1/0, NULL staying NULL."""
    return col(flag).cast("long")


def sum_if(cond: Column, value: str | Column) -> Column:
    """SUM(value) FILTER (WHERE cond): NULL when no row qualifies."""
    return F.sum(F.when(cond, col(value)))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(col(d), "month")


def year_span(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-year difference (not completed years), as a long."""
    return (F.year(col(later)) - F.year(col(earlier))).cast("long")


def days_between(first: str | Column, last: str | Column) -> Column:
    """Days from first to last, no +1."""
    return F.datediff(col(last), col(first)).cast("long")
