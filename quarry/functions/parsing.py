"""Column expressions for turning raw text into typed values.

Every parser here is total: text that does not read as the requested type becomes NULL and the row
is kept, so one malformed record never fails a job, whatever the session's ANSI setting. All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An integer as written in fixed-width records: optional sign, digits, leading zeros allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_text(c: ColumnOrName, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based); a line cut short yields what remains."""
    return F.substring(_col(c), start, length)


def parse_int(c: ColumnOrName) -> Column:
    """Integer text (sign and leading zeros allowed) as ``int``; anything else, or overflow, is NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_scaled(c: ColumnOrName, divisor: int | None = None) -> Column:
    """Integer text read as a 32-bit float, then divided by ``divisor`` (giving a double) if given.

    Letters, empty text, decimals and the words NaN/Infinity are NULL, like in ``parse_int``.
    """
    text = _col(c)
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("float"))
    return value if divisor is None else value / F.lit(divisor)


def _format_regex(fmt: str) -> str:
    """A regex that text must match to be read with a numeric datetime pattern such as MM/dd/yyyy.

    Pattern letters become one digit each (``a`` becomes AM or PM), everything else is literal. It
    keeps the reading strict: two-digit fields need two digits and nothing may trail the text.
    """
    parts = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "a":
            parts.append("(AM|PM|am|pm)")
        elif ch.isalpha():
            parts.append("[0-9]")
        elif ch == "'":
            j = fmt.index("'", i + 1)
            parts.append(re.escape(fmt[i + 1 : j]))
            i = j
        else:
            parts.append(re.escape(ch))
        i += 1
    return "^" + "".join(parts) + "$"


def parse_date(c: ColumnOrName, fmt: str = "MM/dd/yyyy") -> Column:
    """Date from text in a numeric pattern; only real calendar dates in exactly that shape, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_format_regex(fmt)), F.try_to_date(text, fmt))


def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Timestamp (session time zone) from text in a pattern; anything else NULL."""
    text = _col(c)
    return F.when(text.rlike(_format_regex(fmt)), F.try_to_timestamp(text, F.lit(fmt)))


def hour_of_12h_clock(c: ColumnOrName) -> Column:
    """Hour 0-23 of ``MM/dd/yyyy hh:mm:ss a`` text, computed from the text so no time zone applies.

    The text must first read as a real date and time; 12 AM is hour 0 and 12 PM hour 12.
    """
    text = _col(c)
    fmt = "MM/dd/yyyy hh:mm:ss a"
    valid = parse_timestamp(text, fmt).isNotNull()
    hh = F.substring(text, 12, 2).try_cast("int")
    pm = F.upper(F.substring(text, 21, 2)) == F.lit("PM")
    return F.when(valid, (hh % 12) + F.when(pm, 12).otherwise(0))


def month_day_time(c: ColumnOrName, year: int | Column) -> Column:
    """``MMddHHmm`` text as a ``timestamp_ntz`` in the given year; impossible times are NULL.

    Built field by field, so no time zone or daylight-saving gap can shift the result.
    """
    text = _col(c)
    digits = text.rlike(r"^[0-9]{8}$")
    year_col = year if isinstance(year, Column) else F.lit(year)
    ts = F.try_make_timestamp_ntz(
        years=year_col,
        months=F.substring(text, 1, 2).try_cast("int"),
        days=F.substring(text, 3, 2).try_cast("int"),
        hours=F.substring(text, 5, 2).try_cast("int"),
        mins=F.substring(text, 7, 2).try_cast("int"),
        secs=F.lit(0),
    )
    return F.when(digits, ts)


def parse_epoch(c: ColumnOrName, fmt: str = "MMddHHmm") -> Column:
    """Text to epoch seconds in the session time zone; a pattern without a year reads as 1970."""
    return F.unix_seconds(parse_timestamp(c, fmt))


def format_epoch(c: ColumnOrName, fmt: str = "MM-dd HH:mm") -> Column:
    """Epoch seconds shown as text in the session time zone."""
    return F.from_unixtime(_col(c), fmt)


def month_day_text(c: ColumnOrName) -> Column:
    """``MMddHHmm`` text re-shown as ``MM-dd HH:mm``, read as a time in 1970; invalid text is NULL."""
    return F.date_format(month_day_time(c, 1970), "MM-dd HH:mm")


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """Round halves away from zero, on the value's shortest decimal text (1.005 gives 1.01)."""
    return F.round(_col(c), digits)
