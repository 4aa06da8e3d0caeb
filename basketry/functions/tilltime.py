"""Till-log time stamps: ``dd/MM/yyyy HH:mm`` local text without a zone.

Tills write day, month and hour with or without zero padding, sometimes with
trailing seconds or notes. A stamp is valid when the text begins, after optional
spaces, with day/month/year, spaces, hour:minute, naming a real calendar date
(years 1 to 9999) with hour 0-23 and minute 0-59; anything after the minutes is
ignored. No time zone is applied, so a time in a daylight-saving gap is kept as
written.

The day and time are built from the parsed fields rather than through a
date formatter, which would shift times in the session zone's gap.

The historical export rendered the day with the pattern ``YYYY-MM-DD`` and the
time with ``HH:MM:SS``, which really mean week-year, month, day-of-year and
hour, month, milliseconds. :func:`legacy_day` and :func:`legacy_time` reproduce
those renderings for consumers that still compare against old files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp is rewritten to ISO text 'yyyy-M-d H:m:00' and cast to a zone-less
# timestamp; the cast validates the calendar, hours and minutes. Leading zeros
# of every field are dropped by the patterns; the year must be 1 to 9999 and is
# padded to four digits, one pattern per year length. A '#' is put in front of
# the text first and only a matching pattern removes it, so text that matches
# none keeps it and fails the cast; the patterns after a match fail on their
# first character. The minute may not run on into further digits.
_STAMP_PATTERN = "^# *0*([0-9]{{1,2}})/0*([0-9]{{1,2}})/0*({year}) +0*([0-9]{{1,2}}):0*([0-9]{{1,2}})(?![0-9])(?s).*$"
_YEAR_FORMS = [("[1-9][0-9]{3}", ""), ("[1-9][0-9]{2}", "0"), ("[1-9][0-9]", "00"), ("[1-9]", "000")]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_stamp(c: str | Column) -> Column:
    """The stamp as ISO text (``yyyy-M-d H:m:00``), or text that cannot be cast when invalid."""
    text = F.concat(F.lit("#"), _col(c))
    for year, pad in _YEAR_FORMS:
        text = F.regexp_replace(text, _STAMP_PATTERN.format(year=year), f"{pad}$3-$2-$1 $4:$5:00")
    return text


def parse_stamp(c: str | Column) -> Column:
    """Local date-time at minute precision (``timestamp_ntz``), NULL when the text is invalid.

    No time zone is involved, so a time in a daylight-saving gap stays as
    written. One expression without conditionals: cheap to repeat in filters.
    """
    return iso_stamp(c).try_cast("timestamp_ntz")


def stamp_parts(c: str | Column) -> dict[str, Column]:
    """Day, month, year, hour and minute of a stamp, each an int or NULL."""
    ts = parse_stamp(c)
    return {"day": F.dayofmonth(ts), "month": F.month(ts), "year": F.year(ts), "hour": F.hour(ts),
            "minute": F.minute(ts)}


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def order_day(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of a parsed stamp (NULL stays NULL)."""
    return F.substring(_col(ts).cast("string"), 1, 10)


def order_time(ts: str | Column) -> Column:
    """``HH:mm:00`` of a parsed stamp (NULL stays NULL)."""
    return F.concat(F.substring(_col(ts).cast("string"), 12, 5), F.lit(":00"))


def legacy_day(ts: str | Column) -> Column:
    """Week-year, '-', two-digit month, '-', day of year (at least two digits).

    The week-year is that of the Saturday closing the date's Sunday-to-Saturday week.
    """
    d = F.to_date(_col(ts))
    week_year = F.year(F.date_add(d, 7 - F.dayofweek(d)))
    doy = F.dayofyear(d).cast("string")
    return F.concat(week_year.cast("string"), F.lit("-"), _pad(F.month(d), 2), F.lit("-"),
                    F.lpad(doy, F.greatest(F.length(doy), F.lit(2)), "0"))


def legacy_time(ts: str | Column) -> Column:
    """Two-digit hour, ':', two-digit month, ':00'."""
    ts = _col(ts)
    return F.concat(_pad(F.hour(ts), 2), F.lit(":"), _pad(F.month(ts), 2), F.lit(":00"))


# DuckDB twins; ``{x}`` is the SQL text of the stamp column.
_PART_SQL = "TRY_CAST(NULLIF(regexp_extract({x}, '^ *([0-9]+)/([0-9]+)/([0-9]+) +([0-9]+):([0-9]+)', {i}), '') AS INTEGER)"


def sql_parse_stamp(x: str) -> str:
    d, m, y, h, mi = (_PART_SQL.format(x=x, i=i) for i in range(1, 6))
    return (
        f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 "
        f"AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', {y}, {m}, {d}, {h}, {mi}) AS TIMESTAMP) END"
    )


def sql_order_day(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d')"


def sql_order_time(ts: str) -> str:
    return f"strftime({ts}, '%H:%M:00')"


def sql_legacy_day(ts: str) -> str:
    d = f"CAST({ts} AS DATE)"
    return (
        f"printf('%d-%02d-%02d', year({d} + CAST(6 - dayofweek({d}) AS INTEGER)), "
        f"month({d}), dayofyear({d}))"
    )


def sql_legacy_time(ts: str) -> str:
    return f"printf('%02d:%02d:00', hour({ts}), month({ts}))"
