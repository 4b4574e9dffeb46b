"""Profiling and data-quality checks over the raw and the valid lines.

A few column-generic helpers (pattern audits, byte-length histograms, duplicate groups, conflicting values, bounds)
carry the individual checks. Text is compared byte for byte and lengths are UTF-8 bytes. Every check is one scan
plus at most one aggregation, whose partial (map-side) step keeps the shuffle to one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import CANCELLATION_PREFIX, CUSTOMER_ID_LENGTH, INVOICE_NO_LENGTH, PRODUCT_CODE_PATTERN, REGULAR_CODE_LENGTHS, RAW_COLUMNS
from cohortlens.functions.digest import row_digest
from cohortlens.functions.text import byte_len, contains_ci, starts_with_ci
from cohortlens.operators.cleaning import nullify_blank_customers


# Generic helpers ------------------------------------------------------------------------------------------------


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per byte length of a column (len, total_rows); NULL values form one row with len NULL."""
    return df.groupBy(byte_len(column).alias("len")).agg(F.count("*").alias("total_rows"))


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of rows equal on `keys` (NULLs equal) that occur more than once, with their size."""
    return df.groupBy(*keys).agg(F.count("*").alias("total_rows")).filter(F.col("total_rows") > 1)


def distinct_count(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row holding the number of distinct rows on `columns` (NULLs equal); only a digest of each row is shuffled."""
    return single_count(df.select(row_digest(columns).alias("row")).distinct(), name)


def repeated_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row holding the number of `repeated_groups`; only a digest of each row is shuffled."""
    return single_count(repeated_groups(df.select(row_digest(keys).alias("row")), ["row"]), name)


def single_count(df: DataFrame, name: str) -> DataFrame:
    """One row holding the number of rows of df."""
    return df.agg(F.count("*").alias(name))


# Invoice numbers ------------------------------------------------------------------------------------------------


def cancelled_invoices(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Every line whose invoice number starts with the prefix, case ignored; not deduplicated."""
    return raw.filter(starts_with_ci(F.col("invoice_no"), prefix)).select("invoice_no")


def invoices_containing(raw: DataFrame, text: str = CANCELLATION_PREFIX) -> DataFrame:
    """Every line whose invoice number contains the text anywhere, case ignored; not deduplicated."""
    return raw.filter(contains_ci(F.col("invoice_no"), text)).select("invoice_no")


def non_numeric_invoices(raw: DataFrame) -> DataFrame:
    """Distinct invoice numbers holding any character other than an ASCII digit."""
    return raw.filter(F.col("invoice_no").rlike("[^0-9]")).select("invoice_no").distinct()


def overlong_invoices(raw: DataFrame, max_len: int = INVOICE_NO_LENGTH) -> DataFrame:
    """Lines whose invoice number is longer than max_len bytes, longest first, then by number."""
    return (
        raw.select("invoice_no", byte_len("invoice_no").alias("len"))
        .filter(F.col("len") > max_len)
        .orderBy(F.col("len").desc(), "invoice_no")
    )


def invoice_hex_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first n lines by invoice number (byte order, NULL first) with the hex of its UTF-8 bytes.

    A top-n: each task keeps its n smallest rows and only those reach the final merge.
    """
    return (
        raw.select("invoice_no")
        .orderBy(F.col("invoice_no").asc_nulls_first())
        .limit(n)
        .select("invoice_no", F.hex("invoice_no").alias("hex_val"))
    )


def invoice_length_histogram(raw: DataFrame) -> DataFrame:
    """Lines per invoice-number byte length."""
    return length_histogram(raw, "invoice_no")


def unique_orders(raw: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL invoice numbers."""
    return raw.agg(F.count_distinct("invoice_no").alias("unique_orders"))


def lines_per_invoice(raw: DataFrame) -> DataFrame:
    """Lines on each invoice number, NULL forming one group."""
    return raw.groupBy("invoice_no").agg(F.count("*").alias("total_rows"))


# Duplicates -----------------------------------------------------------------------------------------------------

DUPLICATE_KEY = ("invoice_no", "stock_code", "customer_id", "quantity", "invoice_date")
VALID_DUPLICATE_KEY = ("invoice_no", "stock_code", "customer_id", "quantity")


def duplicate_group_count(raw: DataFrame) -> DataFrame:
    """Number of groups (not surplus rows) repeated on invoice, code, customer, quantity and date."""
    return repeated_group_count(raw, DUPLICATE_KEY, "duplicate_groups")


def duplicate_line_groups(valid: DataFrame) -> DataFrame:
    """Valid lines repeated on invoice, code, customer and quantity (the date is not in the key)."""
    return repeated_groups(valid, VALID_DUPLICATE_KEY)


# Product codes and descriptions ---------------------------------------------------------------------------------


def stock_code_length_histogram(raw: DataFrame) -> DataFrame:
    """Lines per product-code byte length, shortest first, NULL first."""
    return length_histogram(raw, "stock_code").orderBy(F.col("len").asc_nulls_first())


def distinct_product_count(raw: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) pairs, pairs holding NULL included."""
    return single_count(raw.select("stock_code", "description").distinct(), "products")


def conflicting_descriptions(raw: DataFrame) -> DataFrame:
    """Codes with more than one distinct non-NULL description ('' counts as one)."""
    return (
        raw.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count_distinct("description").alias("distinct_descriptions"))
        .filter(F.col("distinct_descriptions") > 1)
    )


def single_char_stock_codes(raw: DataFrame) -> DataFrame:
    """Every line whose product code is one byte long."""
    return raw.filter(byte_len("stock_code") == 1).select("stock_code")


def irregular_stock_codes(raw: DataFrame, lengths: Sequence[int] = REGULAR_CODE_LENGTHS) -> DataFrame:
    """Distinct (code, description) pairs whose code byte length is not one of `lengths`."""
    return (
        raw.filter(F.col("stock_code").isNotNull() & ~byte_len("stock_code").isin(*lengths))
        .select("stock_code", "description")
        .distinct()
        .select("stock_code", "description", byte_len("stock_code").alias("len"))
    )


def non_product_codes(valid: DataFrame) -> DataFrame:
    """Line counts of fee and service codes (not starting with an ASCII digit) in the valid lines."""
    return (
        valid.filter(~F.col("stock_code").rlike(PRODUCT_CODE_PATTERN))
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("total_rows"))
    )


# Prices and quantities ------------------------------------------------------------------------------------------


def price_quantity_bounds(raw: DataFrame) -> DataFrame:
    """Range of unit prices and quantities, NULLs ignored."""
    return raw.agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
    )


def zero_price_lines(raw: DataFrame) -> DataFrame:
    """Distinct full rows priced at exactly zero."""
    return raw.filter(F.col("unit_price") == 0).select(*RAW_COLUMNS).distinct()


def zero_price_descriptions(raw: DataFrame) -> DataFrame:
    """Description of each zero-priced line, one per line."""
    return nullify_blank_customers(raw).filter(F.col("unit_price") == 0).select("description")


def _basic_rule_breaks(raw: DataFrame) -> Column:
    regular = byte_len("stock_code").isin(*REGULAR_CODE_LENGTHS)
    return F.coalesce(F.col("unit_price") == 0, F.lit(False)) | F.coalesce(F.col("quantity") < 0, F.lit(False)) | F.coalesce(~regular, F.lit(False))


def bad_records(raw: DataFrame) -> DataFrame:
    """Rows with price 0, or quantity below 0, or a code length other than 5 or 6 bytes; conditions on NULL fail."""
    return raw.filter(_basic_rule_breaks(raw)).select(*RAW_COLUMNS)


def clean_record_count(raw: DataFrame) -> DataFrame:
    """Distinct full rows with price > 0, quantity > 0 and a code of 5 or 6 bytes."""
    ok = (F.col("unit_price") > 0) & (F.col("quantity") > 0) & byte_len("stock_code").isin(*REGULAR_CODE_LENGTHS)
    return distinct_count(raw.filter(ok), RAW_COLUMNS, "total_rows")


# Customers ------------------------------------------------------------------------------------------------------


def least_active_customer(raw: DataFrame, k: int = 1) -> DataFrame:
    """The k known customers with the fewest lines, ties by id in byte order; a top-k report."""
    counts = nullify_blank_customers(raw).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("total_rows"))
    return counts.orderBy("total_rows", "customer_id").limit(k)


def min_customer_id(raw: DataFrame) -> DataFrame:
    """The smallest known customer id in byte order."""
    return nullify_blank_customers(raw).agg(F.min("customer_id").alias("min_customer_id"))


def anonymous_lines(raw: DataFrame) -> DataFrame:
    """One row per line with no customer after blank ids are nulled."""
    return nullify_blank_customers(raw).filter(F.col("customer_id").isNull()).select("customer_id")


def invalid_customer_count(raw: DataFrame, max_len: int = CUSTOMER_ID_LENGTH) -> DataFrame:
    """Lines whose customer id is missing or longer than max_len bytes."""
    c = nullify_blank_customers(raw)
    return single_count(c.filter(F.col("customer_id").isNull() | (byte_len("customer_id") > max_len)), "total_rows")


# Stage checks ---------------------------------------------------------------------------------------------------


def stage_row_counts(raw: DataFrame, valid: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows at each cleaning stage: raw, valid and sales."""
    parts = [
        raw.agg(F.count("*").alias("total_rows")).select(F.lit("raw").alias("stage"), "total_rows"),
        valid.agg(F.count("*").alias("total_rows")).select(F.lit("valid").alias("stage"), "total_rows"),
        sales.agg(F.count("*").alias("total_rows")).select(F.lit("sales").alias("stage"), "total_rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cleaning_checks(valid: DataFrame) -> DataFrame:
    """Violations left after cleaning: blank customers and non-positive quantities; both must be 0."""
    return valid.agg(
        F.count_if(F.col("customer_id").isNull() | (F.col("customer_id") == "")).alias("blank_customers"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantities"),
    )


class CleaningCheckFailed(RuntimeError):
    """Raised when the valid lines still hold blank customers or non-positive quantities."""


def assert_clean(valid: DataFrame) -> DataFrame:
    """Run cleaning_checks, raise CleaningCheckFailed unless both counts are zero, and return the counts."""
    checks = cleaning_checks(valid)
    row = checks.first()
    if row["blank_customers"] or row["non_positive_quantities"]:
        raise CleaningCheckFailed(
            "valid lines hold {} blank customers and {} non-positive quantities".format(row["blank_customers"], row["non_positive_quantities"])
        )
    return valid.sparkSession.createDataFrame([row], checks.schema)
