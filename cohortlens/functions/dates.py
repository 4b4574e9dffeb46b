"""Date helpers for invoice timestamps and calendar-month ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's invoice time: month/day/four-digit year, a space, hour:minute, one or two digits for month, day
# and hour, exactly two for minutes, no zone.
INVOICE_DATE_REGEX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


# Spark datetime pattern of the same form; single letters accept one or two digits.
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def parse_invoice_ts(text: Column) -> Column:
    """Invoice text to TIMESTAMP_NTZ; any other form, an impossible date or time, '' or NULL gives NULL.

    One regular expression checks the form, then Spark's datetime parser reads the text once. `try_to_timestamp`
    only guards: it is NULL for impossible values (2/30, hour 24, minute 60) where the strict parser would fail
    the query. The value itself comes from `to_timestamp_ntz`, which keeps the wall-clock time, so a time that
    falls in a daylight-saving gap of the session zone is not shifted. Filters pushed below this projection repeat
    the whole expression, so it is kept to one regular expression and two parses per evaluation.
    """
    fmt = F.lit(INVOICE_DATE_PATTERN)
    readable = text.rlike(INVOICE_DATE_REGEX) & F.try_to_timestamp(text, fmt).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(text, fmt))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(c), "month")


def months_apart(later: Column, earlier: Column) -> Column:
    """Calendar months between two dates: 12 × year difference + month difference (31 Dec to 1 Jan is 1)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
