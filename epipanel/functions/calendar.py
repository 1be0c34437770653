"""Epidemiological calendar functions.

An epi-week runs from Sunday to Saturday. It belongs to the year of its Wednesday and is numbered by that
Wednesday's ordinal within the year. Epi-weeks differ from ISO weeks, so ``weekofyear`` does not apply.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_sub,
    dayofyear,
    lit,
    make_date,
    month,
    next_day,
    trunc,
)


def week_ending(day: Column | str) -> Column:
    """Return the Saturday on or after ``day``."""
    return next_day(date_sub(day, 1), "Sat")


def epi_week_midpoint(day: Column | str) -> Column:
    """Return the Wednesday of the epi-week containing ``day``."""
    return next_day(date_sub(day, 4), "Wed")


def epi_year(day: Column | str) -> Column:
    """Return the year of the epi-week containing ``day``."""
    return F.year(epi_week_midpoint(day))


def epi_week(day: Column | str) -> Column:
    """Return the epi-week number (1 to 53) of ``day``."""
    return ceil(dayofyear(epi_week_midpoint(day)) / 7).cast("int")


def month_start(day: Column | str) -> Column:
    """Return the first day of the calendar month containing ``day``."""
    return trunc(day, "month")


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the calendar quarter containing ``day``."""
    return trunc(day, "quarter")


def first_epi_week_end(year: Column) -> Column:
    """Return the Saturday that ends week 1 of an epi-year. Week 1 always contains 4 January."""
    return week_ending(make_date(year, lit(1), lit(4)))


def calendar_keys(day: Column | str) -> dict[str, Column]:
    """Return the ``epi_year``, ``epi_week`` and calendar ``month`` of ``day`` as a mapping for ``withColumns``."""
    return {"epi_year": epi_year(day), "epi_week": epi_week(day), "month": month(day)}


def week_ending_date(day: date) -> date:
    """Compute ``week_ending`` for a Python date."""
    return day + timedelta(days=(5 - day.weekday()) % 7)


def epi_year_of(day: date) -> int:
    """Compute ``epi_year`` for a Python date."""
    return (week_ending_date(day) - timedelta(days=3)).year


def epi_year_start(year: int) -> date:
    """Return the Sunday on which an epi-year begins."""
    return week_ending_date(date(year, 1, 4)) - timedelta(days=6)


def in_epi_years(date_col: str, first_year: int, last_year: int) -> Column:
    """Check whether ``date_col`` is within the given epi-years, using a date range to allow predicate pushdown."""
    return col(date_col).between(
        epi_year_start(first_year), epi_year_start(last_year + 1) - timedelta(days=1)
    )
