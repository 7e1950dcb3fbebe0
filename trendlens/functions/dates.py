"""Date expressions for list days, weeks, months and anchored N-day slices.

List days arrive as text in ``yy.dd.MM`` order: ``17.30.11`` is
30 November 2017. Only text of exactly that shape that names a real calendar
date parses; everything else gives null, so callers can set such rows aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two digits, a dot, two digits, a dot, two digits: year, day of month, month.
LIST_DAY_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"
LIST_DAY_FORMAT = "yy.dd.MM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_day(c: str | Column = "trending_date") -> Column:
    """Parse ``yy.dd.MM`` text into a date (year 20yy); null when not a real date."""
    text = _col(c)
    return F.when(text.rlike(LIST_DAY_PATTERN), F.try_to_date(text, LIST_DAY_FORMAT))


def list_day_text_key(c: str | Column = "trending_date") -> Column:
    """An integer that orders ``yy.dd.MM`` text exactly as comparing the text does.

    The text is fixed-width digits and dots, so dropping the dots keeps the
    order. Used where reports rank rows by the date text rather than the date.
    """
    return F.regexp_replace(_col(c), r"\.", "").cast("int")


def week_start(day: str | Column) -> Column:
    """The Sunday on or before ``day`` (Spark's ``dayofweek`` is 1 on Sunday)."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(day: str | Column) -> Column:
    """The Saturday after ``week_start(day)``."""
    return F.date_add(week_start(day), 6)


def month_start(day: str | Column) -> Column:
    return F.trunc(_col(day), "month")


def month_end(day: str | Column) -> Column:
    return F.last_day(_col(day))


def slice_start(day: str | Column, anchor: Column, days: int) -> Column:
    """Start of the ``days``-long slice holding ``day``; slice 0 starts on ``anchor``.

    ``anchor`` is usually a scalar subquery (``df.select(F.min("day")).scalar()``),
    which Spark evaluates once and folds into the plan.
    """
    d = _col(day)
    index = F.floor(F.datediff(d, anchor) / F.lit(days)).cast("int")
    return F.date_add(anchor, index * F.lit(days))


def iso(day: str | Column) -> Column:
    """Render a date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(day), "yyyy-MM-dd")
