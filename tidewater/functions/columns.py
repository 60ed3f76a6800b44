"""Scalar column expressions shared by the jobs.

All are compositions of built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written day/month/year: one or two digits for day and month, four for the year.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# A time of day written HH:mm:ss.
CLOCK_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed from text fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def hour_of_day(ts) -> Column:
    """Pickup hour as two digits, ``00`` to ``23``, read from the wall-clock value.

    ``hour`` reads a timestamp without time zone directly; formatting would pass it through
    the session time zone, which shifts wall-clock times that fall in a daylight-saving gap.
    """
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def hour_label(hour) -> Column:
    """``18`` becomes ``18:00`` and ``9`` becomes ``09:00``."""
    return F.concat(F.lpad(_col(hour).cast("string"), 2, "0"), F.lit(":00"))


def percent_label(p) -> Column:
    """0.827 becomes ``82.7%``: 100 * p with one decimal and a percent sign."""
    return F.concat(F.format_string("%.1f", _col(p) * F.lit(100.0)), F.lit("%"))


def _date_parts(part: Column) -> tuple[Column, Column, Column, Column]:
    """(valid shape, day, month, year) of a day/month/year text; one pattern test, then a split."""
    pieces = F.split(part, "/")
    # get and try_cast give NULL instead of failing on texts of another shape.
    return (part.rlike(DAY_FIRST_DATE), *[F.get(pieces, i).try_cast("int") for i in range(3)])


def day_first_date(text, allow_time: bool = True) -> Column:
    """Date from text like ``7/1/2020`` or `` 31/3/2020 17:56:53``; NULL unless it is valid.

    The trimmed text (with ``allow_time``, only its part before the first space) must be
    day/month/year with one or two digits for day and month and four for the year, and name
    a real calendar day.
    """
    t = strip_ws(text)
    part = F.substring_index(t, " ", 1) if allow_time else t
    ok, d, m, y = _date_parts(part)
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts.cast("date"))


def day_first_timestamp(text) -> Column:
    """Timestamp from ``d/M/yyyy HH:mm:ss``; NULL when the date or the time is missing or invalid."""
    t = strip_ws(text)
    part = F.substring_index(t, " ", 1)
    rest = strip_ws(F.substring(t, F.length(part) + 2, 1 << 30))
    ok_date, d, m, y = _date_parts(part)
    clock = F.split(rest, ":")
    hh, mm, ss = [F.get(clock, i).try_cast("int") for i in range(3)]
    # make_timestamp reads 60 seconds as the next minute; a written time stops at :59.
    ok = ok_date & rest.rlike(CLOCK_TIME) & (ss < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, hh, mm, ss))


def fraction_parts(p: float) -> tuple[int, int]:
    """A probability as an exact ratio of integers, from its shortest decimal form."""
    frac = Fraction(repr(float(p)))
    return frac.numerator, frac.denominator


def account_key(key) -> Column:
    """A Kafka ``Long`` key (8 bytes, big-endian, signed) as a bigint; NULL when not 8 bytes."""
    k = _col(key)
    return F.when(F.octet_length(k) == 8, F.conv(F.hex(k), 16, -10).cast("long"))


def key_bytes(account_id) -> Column:
    """The inverse of :func:`account_key`: a bigint as its 8-byte big-endian form."""
    # hex() of a bigint gives its 64-bit two's complement digits.
    return F.unhex(F.lpad(F.hex(_col(account_id).cast("long")), 16, "0"))
