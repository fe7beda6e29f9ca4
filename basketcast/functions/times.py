"""Column expressions for purchase times.

Purchase times arrive as text.  A time is valid only when the text is exactly
``yyyy-MM-dd HH:mm:ss`` (or the same with ``T`` between date and time) and
names a real calendar date and time.  Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of a purchase time: date, a space or T, time.
PURCHASE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def parse_purchase_time(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a well-formed, real purchase time, else null.

    The shape test rejects day-first text, ``NA``, blanks and partial values;
    the cast then rejects impossible dates and times such as month 13,
    30 February or hour 25.  No time zone is involved.
    """
    return F.when(text.rlike(PURCHASE_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def invalid_time_reason(text: Column) -> Column:
    """Why a purchase time is not valid: ``missing``, ``blank`` or ``invalid``."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text.rlike(r"^\s*$"), F.lit("blank"))
        .otherwise(F.lit("invalid"))
    )


def whole_days(later: Column, earlier: Column) -> Column:
    """Number of complete 24-hour periods from ``earlier`` to ``later``.

    23 hours give 0 and 24 hours give 1.  Taken from the day field of the
    day-time interval, which, unlike ``datediff``, does not count calendar
    boundaries and, unlike ``timestampdiff``, ignores the session time zone.
    """
    return F.extract(F.lit("DAY"), later - earlier).cast("int")


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus a whole number of days, time of day kept."""
    return ts - F.make_dt_interval(F.lit(days))
