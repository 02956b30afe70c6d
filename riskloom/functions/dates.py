"""Parsing of the hand-typed date columns.

Both parsers are pure Catalyst expressions: a shape check with a regular
expression, then ``try_to_date`` on a normalised ISO string, so that impossible
calendar dates (30 February, month 13) give null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# application date: m/d/yyyy, month and day one or two digits, four-digit year
APP_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# date of birth: m/d/yy, year one or two digits read as 1900 + yy
DOB_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{1,2})\z"


def _parts_to_date(text: Column, shape: str, year_offset: int) -> Column:
    m = F.regexp_extract(text, shape, 1)
    d = F.regexp_extract(text, shape, 2)
    y = F.regexp_extract(text, shape, 3)
    year = y.cast("int") + F.lit(year_offset)
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    ok = text.rlike(shape) & (year >= 1)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def parse_app_date(text: Column) -> Column:
    """``m/d/yyyy`` text to DATE; null when the shape is wrong or the date does not exist."""
    return F.when(text.rlike(APP_DATE_SHAPE) & ~text.endswith("/0000"), F.try_to_date(text, "M/d/yyyy"))


def parse_dob(text: Column) -> Column:
    """``m/d/yy`` text to DATE with the century forced to 19xx; null when malformed or impossible."""
    return _parts_to_date(text, DOB_SHAPE, 1900)


def epoch_day(date_col: Column) -> Column:
    """Days since 1970-01-01 as INT, the integer axis of all day windows."""
    return F.unix_date(date_col)


def week_from_jan1(date_col: Column) -> Column:
    """Week of the year counted from 1 January in blocks of seven days (not ISO weeks)."""
    return (F.floor((F.dayofyear(date_col) - 1) / 7) + 1).cast("int")
