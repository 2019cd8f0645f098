"""Column helpers shared by the panels and analyses.

All money arithmetic stays in exact decimals. Spark keeps a limited number of
fractional digits in a decimal quotient, and that number shrinks as operand
precision grows, so the helpers cast operands to ``DECIMAL(20, s)`` first: the
quotient then keeps about 18 fractional digits, far more than any half-way
decision at 0 or 2 places needs. ``round`` on a decimal rounds half away from
zero. A zero or NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def decimal(places: int, precision: int = 18) -> T.DecimalType:
    """The decimal type with ``places`` fractional digits used for outputs."""
    return T.DecimalType(precision, places)


def div_round(num: Column | str, den: Column | str, places: int, scale: int = 2,
              precision: int = 18) -> Column:
    """``round(num / den, places)``, half away from zero, NULL on a zero divisor."""
    q = F.try_divide(col(num).cast(T.DecimalType(20, scale)), col(den).cast(T.DecimalType(20, scale)))
    return F.round(q, places).cast(T.DecimalType(precision, places))


def staged_mean(value: Column | str, counted: Column | str, places: int) -> Column:
    """Aggregate: sum of ``value`` over the number of non-NULL ``counted``.

    This is the mean the panels are built with: a NULL value adds nothing but
    its row is still counted, so it acts as zero. A group of NULL values, or
    one whose counted column is NULL, gets NULL.
    """
    return div_round(F.sum(col(value)), F.count(col(counted)), places)


def mean(value: Column | str, places: int) -> Column:
    """Aggregate: NULL-skipping mean of ``value``, rounded to ``places``."""
    v = col(value)
    return div_round(F.sum(v), F.count(v), places)


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """Percentage change from ``prev`` to ``cur``, to two places."""
    c, p = col(cur), col(prev)
    return div_round((c.cast(T.DecimalType(20, 2)) - p) * 100, p, 2)


def growth_of_means(sum_cur: Column, n_cur: Column, sum_prev: Column, n_prev: Column) -> Column:
    """Percentage growth between two unrounded means ``sum / n``, to two places.

    Cross-multiplied so that the only division is the final one: the result is
    exact however many rows each mean covers. NULL when either mean is
    missing or the earlier mean is zero.
    """
    num = (sum_cur * n_prev - sum_prev * n_cur) * 100
    den = sum_prev * n_cur
    ok = (n_cur > 0) & (n_prev > 0)
    return F.when(ok, div_round(num, den, 2, scale=0))


DAY_SECONDS = 86400


def utc_day_start(date: Column | str, plus_days: int = 0) -> Column:
    """The instant a calendar day starts in UTC, ``plus_days`` later; independent of the session time zone."""
    return F.timestamp_seconds((F.unix_date(col(date)).cast("long") + plus_days) * DAY_SECONDS)


def utc_days_after(ts: Column | str, date: Column | str) -> Column:
    """Whole days from the UTC start of ``date`` to the instant ``ts``."""
    return F.floor((F.unix_seconds(col(ts)) - F.unix_date(col(date)).cast("long") * DAY_SECONDS) / DAY_SECONDS).cast("int")


def trend_label(change: Column | str) -> Column:
    """'Increase', 'No change' or 'Decrease' by the sign of a rounded change."""
    c = col(change)
    return (F.when(c > 0, "Increase")
            .when(c == 0, "No change")
            .when(c < 0, "Decrease"))


def equals_ignore_case(c: Column | str, text: str) -> Column:
    """Match a text literal ignoring letter case."""
    return F.lower(col(c)) == F.lower(F.lit(text))


def contains_none(c: Column | str, patterns) -> Column:
    """True when ``c`` is non-NULL and contains none of ``patterns``, ignoring case."""
    v = col(c)
    cond = v.isNotNull()
    for p in patterns:
        cond = cond & ~v.ilike(f"%{p}%")
    return cond
