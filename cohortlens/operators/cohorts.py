"""Cohorts, ages and the retention matrices.

A customer's cohort is the month of their first product sale; a sale's age is the number of calendar months
between its month and the cohort month.

The metric path does not window over lines. It first sums sales to one row per customer and month (map-side
partial aggregation keeps a customer with a third of all lines from landing in one task), then takes each
customer's earliest month with a window over that small table, and finally aggregates to the cell table
`(cohort_month, month_index, active_customers, revenue)`. Every matrix is a formula over the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import CUSTOMER_ID_LENGTH, REGULAR_CODE_LENGTHS
from cohortlens.functions.dates import months_apart, parse_invoice_ts
from cohortlens.functions.exact import percent
from cohortlens.functions.matrix import pivot_ages
from cohortlens.functions.once import evaluated_once
from cohortlens.functions.spread import join_spread
from cohortlens.functions.text import byte_len
from cohortlens.operators.cleaning import SALE_KEY, clean_by_length_rules, enrich_lines, nullify_blank_customers


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """One row per customer of the product sales: the month of their first purchase."""
    return sales.groupBy("customer_id").agg(F.min("invoice_month").alias("cohort_month"))


def cohort_lines(sales: DataFrame) -> DataFrame:
    """Every product sale tagged with its customer's cohort month and its age in calendar months.

    Never deduplicated: equal rows are distinct sales. The lines of a customer are dealt over several
    tasks for the join, so one with a very large share of them is no bottleneck.
    """
    cohorts = customer_cohorts(sales)
    return join_spread(sales, cohorts, "customer_id", ("invoice_no", "stock_code")).select(
        "customer_id",
        "cohort_month",
        "invoice_month",
        months_apart(F.col("invoice_month"), F.col("cohort_month")).alias("month_index"),
        "invoice_no",
        "line_total",
    )


def customer_monthly_spend(sales: DataFrame) -> DataFrame:
    """Revenue per customer and active month of age (customer_id, cohort_month, month_index, spend).

    Sums to customer-month first, then finds the cohort with a window over that small table, so no window ever
    runs over the line table.
    """
    monthly = sales.groupBy("customer_id", "invoice_month").agg(F.sum("line_total").alias("spend"))
    by_customer = Window.partitionBy("customer_id")
    with_cohort = monthly.withColumn("cohort_month", F.min("invoice_month").over(by_customer))
    return with_cohort.select(
        "customer_id",
        "cohort_month",
        months_apart(F.col("invoice_month"), F.col("cohort_month")).alias("month_index"),
        F.col("spend").cast("decimal(18,2)").alias("spend"),
    )


def cells_from_spend(spend: DataFrame) -> DataFrame:
    """The cell table from customer-month spend: active customers and revenue per (cohort_month, month_index)."""
    return spend.groupBy("cohort_month", "month_index").agg(
        F.count("*").alias("active_customers"),
        F.sum("spend").cast("decimal(18,2)").alias("revenue"),
    )


def cohort_cells(sales: DataFrame) -> DataFrame:
    """One row per non-empty (cohort_month, month_index) at every age, with active customers and revenue."""
    return cells_from_spend(customer_monthly_spend(sales))


def retention_counts_from_cells(cells: DataFrame, periods: int = 12) -> DataFrame:
    """Customers of each cohort active at each age; empty cells are 0."""
    wide = pivot_ages(cells, "active_customers", periods, lambda k: "month_{}".format(k), empty=F.lit(0).cast("bigint"))
    return wide.orderBy("cohort_month")


def retention_counts(sales: DataFrame, periods: int = 12) -> DataFrame:
    """Retention matrix: distinct customers of each cohort active at exactly each age."""
    return retention_counts_from_cells(cohort_cells(sales), periods)


def retention_pct_from_cells(cells: DataFrame, periods: int = 12) -> DataFrame:
    """month_0 stays the cohort size; month_k_pct = 100 × month_k ÷ month_0, exact, half away from zero."""
    counts = pivot_ages(cells, "active_customers", periods, lambda k: "month_{}".format(k), empty=F.lit(0).cast("bigint"))
    cols = [F.col("cohort_month"), F.col("month_0")]
    for k in range(1, periods):
        cols.append(F.coalesce(percent(F.col("month_{}".format(k)), F.col("month_0")), F.lit(0).cast("decimal(10,2)")).alias("month_{}_pct".format(k)))
    return counts.select(*cols).orderBy("cohort_month")


def retention_pct(sales: DataFrame, periods: int = 12) -> DataFrame:
    """Retention matrix as percentages of the cohort size, with the size itself in month 0."""
    return retention_pct_from_cells(cohort_cells(sales), periods)


def first_purchases(raw: DataFrame) -> DataFrame:
    """Earlier cohort variant: each customer's first day under the length rules, returns included."""
    rows = clean_by_length_rules(raw, keep_returns=True)
    return (
        rows.groupBy("customer_id")
        .agg(F.min("invoice_day").alias("first_purchase_date"))
        .select("customer_id", "first_purchase_date", F.trunc("first_purchase_date", "month").alias("cohort_month"))
    )


def lines_since_cohort_start(raw: DataFrame) -> DataFrame:
    """Rows of the length-rule variant on or after their customer's cohort month start; one customer_id each."""
    rows = clean_by_length_rules(raw, keep_returns=True)
    firsts = first_purchases(raw).select("customer_id", "cohort_month")
    dealt = join_spread(rows, firsts, "customer_id", ("invoice_no", "stock_code"))
    return dealt.filter(F.col("invoice_day") >= F.col("cohort_month")).select("customer_id")


def customer_timeline(raw: DataFrame) -> DataFrame:
    """Earlier timeline variant: distinct (invoice, customer, day) under the length rules, with cohort and age.

    Quantity is not checked, so returns count. After deduplication the invoice number is dropped, so equal rows
    can remain. Ordered by customer_id, invoice_day.
    """
    cleaned = nullify_blank_customers(raw)
    kept = cleaned.filter(
        F.col("customer_id").isNotNull()
        & (byte_len("customer_id") == CUSTOMER_ID_LENGTH)
        & (F.col("unit_price") > 0)
        & byte_len("stock_code").isin(*REGULAR_CODE_LENGTHS)
    )
    days = kept.select("invoice_no", "customer_id", evaluated_once(invoice_day=F.to_date(parse_invoice_ts(F.col("invoice_date"))))).distinct()
    firsts = days.groupBy("customer_id").agg(F.trunc(F.min("invoice_day"), "month").alias("cohort_month"))
    return (
        join_spread(days, firsts, "customer_id", ("invoice_no",))
        .select(
            "customer_id",
            "invoice_day",
            "cohort_month",
            months_apart(F.col("invoice_day"), F.col("cohort_month")).alias("month_index"),
        )
        .orderBy("customer_id", "invoice_day")
    )


def calendar_month_offset(sales: DataFrame) -> DataFrame:
    """Product sales with the customer's lowest month of year and each line's distance from it, year ignored.

    Reproduces a known flaw on purpose: a customer buying in December and then January is "born" in January.
    Feed it to no metric.
    """
    lines = enrich_lines(sales)
    births = lines.groupBy("customer_id").agg(F.min("month_of_year").alias("birth_month"))
    return join_spread(lines, births, "customer_id", ("invoice_no", "stock_code")).select(
        *SALE_KEY,
        "invoice_day",
        "month_of_year",
        "line_total",
        "birth_month",
        (F.col("month_of_year") - F.col("birth_month")).alias("frequency"),
    )

