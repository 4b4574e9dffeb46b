"""Report settings and the fixed literals of the retail cohort analysis.

Every operator takes its parameters explicitly; these are the defaults of the monthly report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Customer ids that mean "no customer": the empty string and a single space.
BLANK_CUSTOMER_IDS = ("", " ")

# Byte lengths of a regular product code (five digits, optionally one letter).
REGULAR_CODE_LENGTHS = (5, 6)

# Byte length of a regular customer id under the earlier length rules.
CUSTOMER_ID_LENGTH = 5

# Longest regular invoice number, in bytes.
INVOICE_NO_LENGTH = 6

# A product (as opposed to a fee or service code) starts with an ASCII digit.
PRODUCT_CODE_PATTERN = "^[0-9]"

# Prefix of a cancellation invoice.
CANCELLATION_PREFIX = "C"

# Customer status labels.
ACTIVE = "Active"
CHURNED = "Churned"

# Names of the eight raw columns, in export order.
RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


@dataclass(frozen=True)
class ReportSettings:
    """Parameters of one cohort and churn report.

    cutoff: cohort metrics use sales strictly before this day (drops the partial last month).
    snapshot: churn is measured at this day.
    churn_days: more days than this without a purchase means churned.
    periods: number of cohort ages reported in the matrices (month 0 to periods - 1).
    """

    cutoff: dt.date = dt.date(2011, 12, 1)
    snapshot: dt.date = dt.date(2011, 12, 1)
    churn_days: int = 90
    periods: int = 12


DEFAULT_SETTINGS = ReportSettings()


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO `yyyy-MM-dd` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
