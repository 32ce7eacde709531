"""Calendar expressions: days, months and Monday-keyed report weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def month_of(c: Column | str) -> Column:
    """Month number 1-12 as a long; NULL for a missing date."""
    return F.month(_col(c)).cast("bigint")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the day of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def week_label(c: Column | str) -> Column:
    """Display label of a week: its Monday as day/month, with no year."""
    return F.date_format(_col(c), "dd/MM")


def whole_second(c: Column | str) -> Column:
    """A timestamp without its fraction of a second."""
    fraction = F.extract(F.lit("SECOND"), _col(c)) % 1
    return _col(c) - F.make_dt_interval(secs=fraction)
