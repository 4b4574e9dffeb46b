"""What customers do after their first purchase: come back, lapse, return after a lapse, and what brought them.

Lines are reduced to one row per customer and day before any window runs, so a customer's window holds at most one
row for each day of the calendar, however many lines they have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import as_date
from cohortlens.functions.exact import percent
from cohortlens.operators.cleaning import is_product_sale

CUTOFF = dt.date(2011, 12, 1)


def customer_reactivation(valid: DataFrame, cutoff: dt.date | str = CUTOFF, snapshot: dt.date | str = CUTOFF, days: int = 90) -> DataFrame:
    """Per cohort: customers who lapsed, who bought again after a lapse, and who are lost at the snapshot.

    A customer lapses when more than `days` days lie between a purchase day and the next one, or the snapshot if there
    is none. All valid lines with a readable date count as purchases; the cohort comes from product sales before the
    cutoff, and customers without one are left out.
    """
    product = F.max(F.coalesce(is_product_sale(cutoff), F.lit(False))).alias("is_product")
    by_day = valid.filter(F.col("invoice_ts").isNotNull()).groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(product)
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = by_day.withColumn("following", following).withColumn("lapsed", F.datediff(F.coalesce("following", F.lit(as_date(snapshot))), "day") > days)
    customers = waits.groupBy("customer_id").agg(
        F.trunc(F.min(F.when(F.col("is_product"), F.col("day"))), "month").alias("cohort_month"),
        F.max("lapsed").alias("lapsed"),
        F.max(F.col("lapsed") & F.col("following").isNotNull()).alias("reactivated"),
        F.max(F.col("lapsed") & F.col("following").isNull()).alias("lost"),
    )
    counts = customers.filter("cohort_month is not null").groupBy("cohort_month").agg(
        F.count("*").alias("customers"),
        *[F.count_if(F.col(c)).alias(c + "_customers") for c in ("lapsed", "reactivated", "lost")],
    )
    return counts.withColumn("reactivation_pct", percent(F.col("reactivated_customers"), F.col("lapsed_customers")))


def repeat_purchase_curve(sales: DataFrame, cutoff: dt.date | str = CUTOFF) -> DataFrame:
    """Share of each cohort that has bought on a second day within a number of days (a survival estimate).

    Customers without a second purchase day are at risk for as long as they were observed, up to the day before the
    cutoff, so young ones do not lower the share. One row per cohort and day on which someone came back.
    """
    days = sales.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.first("invoice_month").alias("invoice_month"))
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("day"))
    firsts = days.withColumn("number", number).filter("number <= 2").groupBy("customer_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.min("invoice_month").alias("cohort_month"), (F.count("*") == 2).alias("came_back")
    )
    until = F.when(F.col("came_back"), F.col("last")).otherwise(F.date_sub(F.lit(as_date(cutoff)), 1))
    # From here on, the rows are bounded by the calendar: one for each cohort and number of days.
    lengths = firsts.groupBy("cohort_month", F.datediff(until, "first").alias("day")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("came_back")).alias("returned")
    )
    cohort = Window.partitionBy("cohort_month")
    at_risk = F.sum("customers").over(cohort.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = lengths.withColumn("at_risk", at_risk).filter("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("cohort_month", F.col("day").cast("int").alias("day"), "at_risk", "returned", (100 * (1 - stayed_away)).alias("repeat_pct"))


def entry_products(sales: DataFrame, cutoff: dt.date | str = CUTOFF, days: int = 90) -> DataFrame:
    """Per product of customers' first purchase day: how many came back within `days` days, and what they spent then.

    Customers whose first day is not more than `days` days before the cutoff are too young to judge and are left out. A
    customer counts under every product bought on the first day.
    """
    money = "decimal(18,2)"
    codes = sales.groupBy("customer_id", "stock_code", F.to_date("invoice_ts").alias("day")).agg(F.sum("line_total").alias("spend"))
    by_day = codes.groupBy("customer_id", "day").agg(F.sum("spend").alias("spend"))
    first = F.min("day").over(Window.partitionBy("customer_id"))
    later = (F.col("day") > F.col("first_day")) & (F.datediff("day", "first_day") <= days)
    customers = (
        by_day.withColumn("first_day", first)
        .filter(F.date_add("first_day", days) < F.lit(as_date(cutoff)))
        .groupBy("customer_id", "first_day")
        .agg(F.count_if(later).alias("later_days"), F.sum(F.when(later, F.col("spend"))).alias("later_spend"))
    )
    bought = codes.select("customer_id", "stock_code", F.col("day").alias("first_day")).join(customers, ["customer_id", "first_day"])
    counts = bought.groupBy("stock_code").agg(
        F.count("*").alias("new_customers"),
        F.count_if(F.col("later_days") > 0).alias("returned_customers"),
        F.coalesce(F.sum("later_spend"), F.lit(0)).cast(money).alias("later_revenue"),
    )
    return counts.select("stock_code", "new_customers", "returned_customers", percent(F.col("returned_customers"), F.col("new_customers")).alias("return_pct"), "later_revenue")


def customer_measures(sales: DataFrame, cutoff: dt.date | str = CUTOFF) -> DataFrame:
    """Per customer: days since the latest purchase at the cutoff, distinct orders, and spend."""
    return sales.groupBy("customer_id").agg(
        F.datediff(F.lit(as_date(cutoff)), F.to_date(F.max("invoice_ts"))).alias("recency_days"),
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("line_total").cast("decimal(18,2)").alias("spend"),
    )
