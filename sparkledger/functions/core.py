"""Column helpers shared by every report: dates, rounding, matching, top-k.

All helpers build native Spark expressions, so reports stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as dt
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ledger timestamps count seconds from this instant (UTC).
EPOCH = dt.date(2001, 1, 1)
RATE = T.DecimalType(19, 12)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often lambda functions in it read the value."""
    return F.transform(F.array(value), use)[0]


def to_date(value) -> dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day."""
    y, m = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m + 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return min(d.replace(year=y, month=m, day=1) + dt.timedelta(days=d.day - 1),
               nxt - dt.timedelta(days=1))


def epoch_date(c) -> Column:
    """Seconds since 2001-01-01 UTC to the calendar day, free of time zones."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_add(F.lit(EPOCH), F.floor(c / F.lit(86400)).cast("int"))


def epoch_between(c: str, start: dt.date, end: dt.date) -> Column:
    """Whether a raw timestamp lies on a day from ``start`` to ``end``, as bounds on the raw seconds that a scan can use."""
    first, after = ((d - EPOCH).days * 86400.0 for d in (start, end + dt.timedelta(days=1)))
    return (F.col(c) >= first) & (F.col(c) < after)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted: the deletion count is exactly 0 (NULL is not live)."""
    return df.where(F.col("z_deletioncount") == 0)


def ascii_upper(c) -> Column:
    """Upper-case ASCII letters only, leaving every other character as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def icontains(c, pattern: str) -> Column:
    """Substring match that ignores ASCII case; NULL never matches."""
    pat = pattern.translate(str.maketrans(string.ascii_lowercase, string.ascii_uppercase))
    return F.coalesce(F.instr(ascii_upper(c), pat) > 0, F.lit(False))


def istarts(c, prefix: str) -> Column:
    """Prefix test that ignores ASCII case; NULL gives False."""
    pat = prefix.translate(str.maketrans(string.ascii_lowercase, string.ascii_uppercase))
    return F.coalesce(ascii_upper(c).startswith(pat), F.lit(False))


def rnd(c, scale: int, precision: int = 18) -> Column:
    """Round half away from zero and fix the decimal type of the result."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).cast(T.DecimalType(precision, scale))


def pct(num, den, scale: int) -> Column:
    """100 * num / den rounded half away from zero, as a double; NULL for a zero divisor."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.round(F.try_divide(num * F.lit(100), den), scale).cast("double")


def month_text(c) -> Column:
    return F.date_format(c, "yyyy-MM")


def year_text(c) -> Column:
    return F.date_format(c, "yyyy")


def top_k(df: DataFrame, k: int, order: list[Column], partition=("book_id",)) -> DataFrame:
    """Keep the first ``k`` rows per book under ``order``.

    Written as ``row_number() <= k`` so Spark plans a partial group limit
    before the shuffle: each task forwards at most ``k`` rows per book, and a
    book holding a third of all rows never lands whole in one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def sorted_join(values: Column, sep: str) -> Column:
    """Sort an array of strings by code point and join it; NULL when empty."""
    joined = F.array_join(F.array_sort(values), sep)
    return F.when(F.size(values) > 0, joined)
