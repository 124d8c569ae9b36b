"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts that ``parse_day`` accepts, each with the regular expression the
# text must match in full before it is parsed.
_DAY_LAYOUTS = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def parse_day(col: Column, fmt: str = "yyyyMMdd") -> Column:
    """Parse day text of exactly the given layout into a date; anything else is null.

    No trimming or guessing: ``2021-05-07`` is not a ``yyyyMMdd`` day, and an
    impossible date such as ``20210230`` is null.
    """
    pattern = _DAY_LAYOUTS[fmt]
    return F.when(col.rlike(pattern), F.try_to_date(col, fmt))


def nan_to_null(col: Column) -> Column:
    """Missing readings may be stored as NaN; Spark orders NaN above every number, so make it null."""
    return F.nanvl(col, F.lit(None).cast("double"))


def log1p_or_null(col: Column) -> Column:
    """ln(1 + x); null when x is null, NaN or at most -1 (the -1 sentinel gives null)."""
    return F.when((col > -1) & ~F.isnan(col), F.log1p(col))


def entity_id(*cols: str) -> Column:
    """Display id of an entity: the key parts joined by '_' (``A_1_disk_7``)."""
    return F.concat_ws("_", *[F.col(c).cast("string") for c in cols])


def serial_int(col: Column) -> Column:
    """The serial's text after the first '_' as an integer (``disk_007`` gives 7); null if not digits."""
    tail = F.regexp_extract(col, r"^[^_]*_(.*)$", 1)
    return F.when(tail.rlike(r"^[0-9]+$"), tail.try_cast("bigint"))


def month_cosine(day: Column) -> Column:
    """Season as cos(month * pi / 6); there is no sine term, so May and July coincide."""
    return F.cos(F.month(day) * F.lit(math.pi) / F.lit(6.0))


def days_to_next(day: Column, calendar: Column) -> Column:
    """Days until the first calendar day strictly after ``day``; null if there is none."""
    nxt = F.array_min(F.filter(calendar, lambda h: h > day))
    return F.datediff(nxt, day)


def days_since_last(day: Column, calendar: Column) -> Column:
    """Days since the last calendar day strictly before ``day``; null if there is none."""
    last = F.array_max(F.filter(calendar, lambda h: h < day))
    return F.datediff(day, last)


def position_between(since_last: Column, to_next: Column) -> Column:
    """Relative position of a day between its two neighbouring holidays, in (0, 1)."""
    return since_last / (since_last + to_next)


def iso_weekday(day: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(day)


def period_of(day: Column) -> Column:
    """Month of a day as ``yyyyMM`` text."""
    return F.date_format(day, "yyyyMM")
