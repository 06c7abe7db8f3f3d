"""Date expressions: mixed-format parsing, calendar parts and seasons."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_DAY = "yyyy-M-d"
ISO_DAY_SHAPE = r"^[1-9]\d{3}-\d{1,2}-\d{1,2}\z"
# The values that a one- or two-digit month or day can have.
FIELD_VALUES = {"M": r"(?:0?[1-9]|1[0-2])", "d": r"(?:0?[1-9]|[12]\d|3[01])"}


def pattern_shape(fmt: str) -> str:
    """A regular expression for the text a date-time pattern can parse.

    Runs of pattern letters become digit or letter classes (four-digit years, one- or
    two-digit numeric fields, months and days within their range, three-letter or full month
    names); quoted text and other characters stand for themselves.
    """
    out = []
    for match in re.finditer(r"'([^']*)'|(([a-zA-Z])\3*)|(.)", fmt):
        quoted, run, _, other = match.groups()
        if quoted is not None:
            out.append(re.escape(quoted))
        elif run is not None:
            letter, width = run[0], len(run)
            if letter == "y":
                out.append(r"\d{4}")
            elif letter == "M" and width == 3:
                out.append("[A-Za-z]{3}")
            elif letter == "M" and width > 3:
                out.append("[A-Za-z]+")
            elif width == 1 and letter in FIELD_VALUES:
                out.append(FIELD_VALUES[letter])
            else:
                out.append(r"\d{1,2}" if width == 1 else r"\d{%d}" % width)
        else:
            out.append(re.escape(other))
    return "^" + "".join(out) + "$"


def parse_mixed_dates(col: Column, formats: Iterable[str]) -> Column:
    """Date-time (without zone) from text whose format varies by row.

    Patterns are tried in order and the first that parses the whole text wins; text
    that matches none gives null. Each pattern is tried only on text of its shape, since
    a failed parse is far more expensive than a regular-expression test. Parsing runs in
    the session zone and the result is cast to a zone-less date-time, so the wall-clock
    value is kept as written. Where plain ISO days come first, they are cast, which is faster.
    The text is named once for each pattern, so pass a column rather than a long expression.
    """
    formats = list(formats)
    parsed = [F.when(col.rlike(pattern_shape(fmt)), F.try_to_timestamp(col, F.lit(fmt))) for fmt in formats]
    first = (parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)).cast("timestamp_ntz")
    if formats[0] != ISO_DAY:
        return first
    return F.when(col.rlike(ISO_DAY_SHAPE), col.try_cast("date").cast("timestamp_ntz")).otherwise(first)


def date_status(text: Column, parsed: Column) -> Column:
    """'missing' for null text, 'invalid' for text no pattern parses, else 'ok'."""
    return F.when(text.isNull(), F.lit("missing")).when(parsed.isNull(), F.lit("invalid")).otherwise(F.lit("ok"))


def season_of(month: Column) -> Column:
    """Northern-hemisphere season of a month number: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def date_parts(day: Column) -> dict[str, Column]:
    """Year, month, day of month, quarter and season of a date."""
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "season": season_of(F.month(day)),
    }
