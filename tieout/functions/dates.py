"""Dates and times carried as text by the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from year, month and day texts; null when the date does not exist."""
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def network_file_date(file_name: Column | str) -> Column:
    """Business date from a network file name: the ``yyyyMMdd`` run of eight digits."""
    digits = F.regexp_extract(_col(file_name), r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def ledger_file_date(file_name: Column | str) -> Column:
    """Business date from a ledger file name: the ``yyyy_MM_dd`` part."""
    pat = r"(?<![0-9])([0-9]{4})_([0-9]{2})_([0-9]{2})(?![0-9])"
    fn = _col(file_name)
    y = F.regexp_extract(fn, pat, 1)
    return F.when(y != "", _ymd(y, F.regexp_extract(fn, pat, 2), F.regexp_extract(fn, pat, 3)))


def parse_settlement_date(text: Column | str) -> Column:
    """Read a settlement date written ``y/M/d``, ``M/d/yyyy`` or ``M/d/yy`` (``-`` counts as ``/``).

    Months and days may have one or two digits; a two-digit year is 20yy. The whole
    text must match one of the forms, else the result is null.
    """
    t = F.replace(_col(text), F.lit("-"), F.lit("/"))
    ymd = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
    mdy4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    mdy2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
    return (
        F.when(t.rlike(ymd), _ymd(F.regexp_extract(t, ymd, 1), F.regexp_extract(t, ymd, 2),
                                  F.regexp_extract(t, ymd, 3)))
        .when(t.rlike(mdy4), _ymd(F.regexp_extract(t, mdy4, 3), F.regexp_extract(t, mdy4, 1),
                                  F.regexp_extract(t, mdy4, 2)))
        .when(t.rlike(mdy2), _ymd(F.concat(F.lit("20"), F.regexp_extract(t, mdy2, 3)),
                                  F.regexp_extract(t, mdy2, 1), F.regexp_extract(t, mdy2, 2)))
    )


def report_date_text(d: Column | str) -> Column:
    """Render a date as the report's ``M/d/yy`` text without zero padding (2/3/25)."""
    return F.date_format(_col(d), "M/d/yy")


def time_of_day_seconds(t: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; null when it does not read."""
    pat = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
    c = _col(t)
    return F.when(
        c.rlike(pat),
        F.regexp_extract(c, pat, 1).cast("int") * 3600
        + F.regexp_extract(c, pat, 2).cast("int") * 60
        + F.regexp_extract(c, pat, 3).cast("int"),
    )


def local_date_before(business_date: Column | str, month_day: Column | str) -> Column:
    """The local date of an ``MM/dd`` text on or before ``business_date``.

    Uses the business date's year, or the year before when that would fall after the
    business date. Null when the text does not give a valid month and day.
    """
    bd = _col(business_date)
    md = F.substring(_col(month_day), 1, 5)
    pat = r"^([0-9]{2})/([0-9]{2})\z"
    m = F.regexp_extract(md, pat, 1)
    d = F.regexp_extract(md, pat, 2)
    this_year = _ymd(F.year(bd).cast("string"), m, d)
    last_year = _ymd((F.year(bd) - 1).cast("string"), m, d)
    return F.when(md.rlike(pat), F.when(this_year > bd, last_year).otherwise(this_year))


def hour_of_time(t: Column | str) -> Column:
    """Hour 0-23 from the first two characters of a time text, else null."""
    h = F.substring(_col(t), 1, 2)
    return F.when(h.rlike(r"^([01][0-9]|2[0-3])$"), h.cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")
