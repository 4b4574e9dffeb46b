"""Returned goods: which sale a returned unit reverses, and retention after refunds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import CANCELLATION_PREFIX
from cohortlens.functions.dates import months_apart
from cohortlens.functions.exact import money_ratio
from cohortlens.functions.text import starts_with_ci
from cohortlens.operators.cleaning import product_sales, valid_sales


def product_returns(raw: DataFrame, cutoff: dt.date | str = dt.date(2011, 12, 1)) -> DataFrame:
    """Distinct product returns before the cutoff, in the columns of product_sales.

    A return is a line of a cancellation invoice with a negative quantity that keeps the rules of a product sale
    otherwise: a known customer, a price above zero and a product code. Quantity and line_total are positive.
    """
    returned = raw.filter(starts_with_ci(F.col("invoice_no"), CANCELLATION_PREFIX) & (F.col("quantity") < 0))
    return product_sales(valid_sales(returned.withColumn("quantity", -F.col("quantity").cast("bigint"))), cutoff)


def _upto_now(*order: str | Column) -> Window:
    return Window.partitionBy("customer_id", "stock_code").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unit_flow(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """What became of the units sold: customer_id, stock_code, sale_ts, return_ts, units.

    Returned units are taken in order of time; each reverses the earliest unit of the same customer and product that
    was sold at or before its own time and is not taken yet. return_ts is missing for units that were kept, sale_ts for
    returned units without such a sale.

    There is no loop over units. Sold units are numbered in order of time, and so are the returned ones that find a
    sale. With S sold and R returned up to a moment, R + min(0, least S - R so far) of them have found one. Both
    numberings cut the same line into pieces, and each piece has one sale and one return. The rows of a customer and
    product are summed by time first, so a window holds one row for each minute with a sale or return.
    """
    key = ["customer_id", "stock_code"]
    none = F.lit(0).cast("bigint")
    facts = sales.select(*key, "invoice_ts", F.col("quantity").alias("sold"), none.alias("returned")).unionByName(
        returns.select(*key, "invoice_ts", none.alias("sold"), F.col("quantity").alias("returned"))
    )
    moments = facts.groupBy(*key, "invoice_ts").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    so_far = _upto_now("invoice_ts")
    totals = moments.withColumn("all_sold", F.sum("sold").over(so_far)).withColumn("all_returned", F.sum("returned").over(so_far))
    least = F.least(none, F.min(F.col("all_sold") - F.col("all_returned")).over(so_far))
    found = totals.withColumn("all_found", F.col("all_returned") + least)
    earlier = F.lag("all_found", 1, 0).over(Window.partitionBy(*key).orderBy("invoice_ts"))
    found = found.withColumn("found", F.col("all_found") - earlier)

    # Each sale and each return ends a piece of the line; at most three rows come from one moment.
    no_time = F.lit(None).cast("timestamp_ntz")
    ends = F.array(
        F.struct(F.col("all_sold").alias("end"), F.col("invoice_ts").alias("sale_ts"), no_time.alias("return_ts"), F.col("sold").alias("n")),
        F.struct(F.col("all_found").alias("end"), no_time.alias("sale_ts"), F.col("invoice_ts").alias("return_ts"), F.col("found").alias("n")),
        F.struct(F.lit(None).cast("bigint").alias("end"), no_time.alias("sale_ts"), F.col("invoice_ts").alias("return_ts"), (F.col("returned") - F.col("found")).alias("n")),
    )
    pieces = found.select(*key, F.inline(ends)).filter("n > 0")
    # From the far end back, so that the window only grows; one from each row to the end costs the square of their number.
    backwards = Window.partitionBy(*key).orderBy(F.desc("end"))
    from_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lead("end", 1).over(backwards)
    lost = F.col("end").isNull()
    return pieces.select(
        *key,
        F.when(~lost, F.last("sale_ts", ignorenulls=True).over(from_here)).alias("sale_ts"),
        F.when(lost, F.col("return_ts")).otherwise(F.last("return_ts", ignorenulls=True).over(from_here)).alias("return_ts"),
        F.when(lost, F.col("n")).otherwise(F.col("end") - F.coalesce(before, F.lit(0))).alias("units"),
    ).filter("units > 0")


def matched_returns(flow: DataFrame) -> DataFrame:
    """Returned units by return and sale time; sale_ts is missing for those without a sale."""
    return flow.filter("return_ts is not null").select("customer_id", "stock_code", "return_ts", "sale_ts", "units")


def kept_units(flow: DataFrame) -> DataFrame:
    """Units sold, returned and kept per customer, product and sale time."""
    returned = F.coalesce(F.sum(F.when(F.col("return_ts").isNotNull(), F.col("units"))), F.lit(0).cast("bigint"))
    sold = flow.filter("sale_ts is not null").groupBy("customer_id", "stock_code", "sale_ts").agg(F.sum("units").alias("sold"), returned.alias("returned"))
    return sold.withColumn("kept", F.col("sold") - F.col("returned"))


def refund_adjusted_nrr(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Net revenue retention per cohort and age after refunds, which count in the month of the return.

    Sales and returns are summed to one row per customer and month, where either may be missing, so no join is needed.
    Returns of customers without a sale, or from before their cohort month, are left out. net_nrr_pct is missing where
    the cohort's net revenue at age 0 is not positive.
    """
    money = "decimal(18,2)"
    zero = F.lit(0).cast(money)
    facts = sales.select("customer_id", "invoice_month", F.col("line_total").alias("revenue"), zero.alias("refunds")).unionByName(
        returns.select("customer_id", "invoice_month", zero.alias("revenue"), F.col("line_total").alias("refunds"))
    )
    monthly = facts.groupBy("customer_id", "invoice_month").agg(F.sum("revenue").cast(money).alias("revenue"), F.sum("refunds").cast(money).alias("refunds"))
    first = F.min(F.when(F.col("revenue") > 0, F.col("invoice_month"))).over(Window.partitionBy("customer_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .filter(F.col("invoice_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_apart(F.col("invoice_month"), F.col("cohort_month")).alias("month_index"))
        .agg(F.sum("revenue").cast(money).alias("revenue"), F.sum("refunds").cast(money).alias("refunds"))
    )
    net = cells.withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast(money))
    start = F.max(F.when(F.col("month_index") == 0, F.col("net_revenue"))).over(Window.partitionBy("cohort_month"))
    return net.withColumn("start", start).select(
        "cohort_month",
        "month_index",
        "revenue",
        "refunds",
        "net_revenue",
        F.when(F.col("start") > 0, money_ratio(F.col("net_revenue"), F.col("start"), multiplier=100)).alias("net_nrr_pct"),
    )
