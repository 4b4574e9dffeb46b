"""Cleaning stages: raw lines → valid paid lines → distinct product sales.

raw ──nullify_blank_customers──► valid_sales ──product_sales──► (cohorts, ages, matrices)
                                       └────────────────────────► churn

All stages are projections and filters except `product_sales`, whose `distinct` is the one shuffle of the path. It
is keyed on all six sale columns, so a customer holding a large share of the lines does not concentrate into one
task there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import (
    BLANK_CUSTOMER_IDS,
    CUSTOMER_ID_LENGTH,
    PRODUCT_CODE_PATTERN,
    REGULAR_CODE_LENGTHS,
    as_date,
)
from cohortlens.functions.dates import month_start, parse_invoice_ts
from cohortlens.functions.once import evaluated_once
from cohortlens.functions.text import byte_len, null_if_in

SALE_KEY = ("invoice_no", "customer_id", "invoice_ts", "stock_code", "quantity", "unit_price")


def nullify_blank_customers(raw: DataFrame, blanks: tuple[str, ...] = BLANK_CUSTOMER_IDS) -> DataFrame:
    """customer_id becomes NULL exactly when it equals one of `blanks`; every other value and row is unchanged."""
    return raw.withColumn("customer_id", null_if_in(F.col("customer_id"), blanks))


def valid_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Paid lines with a known customer, typed: quantity as bigint, invoice_date parsed into invoice_ts.

    Blank ids are nulled first, so ' ' does not pass as a customer. No deduplication; fees, returns with positive
    quantity and lines after any cutoff stay in. Unreadable dates give a NULL invoice_ts and the row stays. Further
    columns of raw that `keep` names come last.
    """
    cleaned = nullify_blank_customers(raw)
    kept = cleaned.filter(
        F.col("customer_id").isNotNull()
        & (F.col("customer_id") != "")
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )
    # The parse is generated once per row; a cutoff filter downstream then reads it instead of parsing again.
    typed = kept.select(
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        evaluated_once(invoice_ts=parse_invoice_ts(F.col("invoice_date"))),
        "unit_price",
        "customer_id",
        "country",
        *keep,
    )
    return typed.select("invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country", *keep)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact line revenue quantity × unit_price as decimal(18,2)."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast("decimal(18,2)")


def is_product_sale(before: dt.date | str) -> Column:
    """Whether a valid line sells a product (not a fee or service) before the given day."""
    return F.col("stock_code").rlike(PRODUCT_CODE_PATTERN) & (F.col("invoice_ts") < F.lit(as_date(before)).cast("timestamp_ntz"))


def product_sales(valid: DataFrame, cutoff: dt.date | str = dt.date(2011, 12, 1)) -> DataFrame:
    """Distinct product sales strictly before the cutoff, with invoice_month and line_total.

    Fee and service codes (not starting with a digit) and NULL timestamps drop out. Rows that differ only in
    description or country collapse into one; rows that differ in price stay apart.
    """
    sales = valid.filter(is_product_sale(cutoff)).select(*SALE_KEY).distinct()
    return sales.select(
        *SALE_KEY,
        month_start(F.col("invoice_ts")).alias("invoice_month"),
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
    )


def enrich_lines(sales: DataFrame) -> DataFrame:
    """Product sales with calendar day, month of year and line revenue."""
    return sales.select(
        *SALE_KEY,
        F.to_date("invoice_ts").alias("invoice_day"),
        F.month("invoice_ts").alias("month_of_year"),
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
    )


def clean_by_length_rules(raw: DataFrame, keep_returns: bool = False) -> DataFrame:
    """The earlier cleaning variant based on byte lengths, with the date split into day, time and month.

    Keeps unit_price > 0, quantity > 0 (unless keep_returns), stock_code of 5 or 6 bytes and a customer_id of
    exactly 5 bytes after blank ids are nulled. Unreadable dates leave day, time and month NULL and the row stays.
    Deduplicated on the nine output columns.
    """
    cleaned = nullify_blank_customers(raw)
    cond = (
        (F.col("unit_price") > 0)
        & byte_len("stock_code").isin(*REGULAR_CODE_LENGTHS)
        & (byte_len("customer_id") == CUSTOMER_ID_LENGTH)
    )
    if not keep_returns:
        cond = cond & (F.col("quantity") > 0)
    kept = cleaned.filter(cond).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "customer_id",
        evaluated_once(__ts=parse_invoice_ts(F.col("invoice_date"))),
    )
    ts = F.col("__ts")
    return kept.select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "customer_id",
        F.to_date(ts).alias("invoice_day"),
        F.date_format(ts, "HH:mm:ss").alias("invoice_time"),
        F.month(ts).alias("month_of_year"),
    ).distinct()
