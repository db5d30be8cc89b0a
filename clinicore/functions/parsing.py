"""Strict parsers for raw date, time and number text, plus calendar helpers.

The raw extracts mix many spellings. Each parser accepts one documented shape,
checked by a regular expression, and turns everything else into null instead of
guessing. All are built-in Spark expressions; ``try_*`` functions keep them safe
under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicore.functions.text import _col, strip_unicode

# year-month-day with a four-digit year and one- or two-digit month and day
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# optional sign; digits with an optional fraction, or a point and digits; optional exponent
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# hours and minutes with optional seconds; or hours and minutes with AM or PM, without seconds
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
TIME_OF_HALF_DAY = r"^(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]$"
LARGEST_EXACT = 1e20

DEFAULT_AS_OF = _dt.date(2026, 1, 1)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def parse_date(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed ``yyyy-M-d`` text naming a real calendar date, else null.

    ``'2023-02-30'``, ``'09/08/2023'`` and ``'2023-08-09 00:00:00'`` all give null.
    Pass ``trimmed=True`` when white space was already stripped.
    """
    s = _col(c) if trimmed else strip_unicode(c)
    return F.when(s.rlike(DATE_SHAPE), s.try_cast("date"))


def parse_time(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed ``H:mm[:ss]`` (24-hour) or ``h:mm AM|PM`` text, written ``HH:mm:ss``; else null.

    ``H`` takes one or two digits 0-23, ``h`` 1-12, ``mm`` and ``ss`` two digits up to 59,
    AM or PM in any case follows exactly one space; ``'25:00'``, ``'9.30'`` and ``'noon'``
    give null.
    """
    s = _col(c) if trimmed else strip_unicode(c)
    padded = F.lpad(s, F.when(F.length(s) > 5, 8).otherwise(5), "0")
    by_day = F.rpad(padded, 8, ":00")
    by_half_day = F.date_format(F.try_to_timestamp(s, F.lit("h:mm a")), "HH:mm:ss")
    return F.when(s.rlike(TIME_OF_DAY), by_day).when(s.rlike(TIME_OF_HALF_DAY), by_half_day)


def parse_number(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed decimal or exponent text as a double, else null.

    ``'ERROR'``, ``'unknown'``, ``'$12.00'``, ``'1,234.50'``, ``'12 yrs'`` and ``'inf'``
    give null; negative values stay.
    """
    s = _col(c) if trimmed else strip_unicode(c)
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double"))


def month_label(c: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name of a date (``Monday`` ... ``Sunday``)."""
    return F.date_format(_col(c), "EEEE")


def hour_of_time(c: Column | str) -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` time string."""
    return F.substring(_col(c), 1, 2).cast("int")


def age_years(dob: Column | str, as_of: _dt.date | str | None = None, lo: float = 0.0, hi: float = 120.0) -> Column:
    """Whole days from ``dob`` to ``as_of`` over 365.25, rounded to one decimal.

    Null unless the rounded age lies within ``[lo, hi]``. ``as_of`` defaults to
    2026-01-01 so that results do not move with the wall clock.
    """
    as_of = as_of or DEFAULT_AS_OF
    age = F.round(F.datediff(F.lit(as_of).cast("date"), _col(dob)) / F.lit(365.25), 1)
    return mask_out_of_range(age, lo, hi)


def mask_out_of_range(c: Column | str, lo: float, hi: float) -> Column:
    """Null a value outside the inclusive range ``[lo, hi]``; the row is kept."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def exact_money(c: Column | str) -> Column:
    """A money value as ``decimal(38,3)``, so sums are exact whatever the partitioning."""
    return _col(c).cast("decimal(38,3)")


def sum_money(c: Column | str) -> Column:
    """Sum of a money column as double; exact over all amounts that a decimal can hold.

    Larger amounts, which are valid numbers too, are added as doubles.
    """
    c = _col(c)
    huge = F.sum(F.when(F.abs(c) >= LARGEST_EXACT, c))
    exact = F.sum(F.when(F.abs(c) < LARGEST_EXACT, exact_money(c))).cast("double")
    return F.when(huge.isNull(), exact).otherwise(huge + F.coalesce(exact, F.lit(0.0)))
