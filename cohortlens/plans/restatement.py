"""How published cohort reports changed because export files arrived later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import RAW_COLUMNS
from cohortlens.functions.dates import month_start, months_apart
from cohortlens.operators.cleaning import SALE_KEY, is_product_sale, line_total, valid_sales

# Later than any report's cutoff.
NEVER = "9999-12-31"


def known_sales(lines: DataFrame, arrived_lines: DataFrame) -> DataFrame:
    """Distinct product sales with known_on, the day on which the first file with them arrived.

    It is missing for sales among the stored lines, which were always known. A sale that is sent again keeps its first
    day, so files delivered twice change nothing.
    """
    always = valid_sales(lines.select(*RAW_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("arrived_at")), keep=("arrived_at",))
    later = valid_sales(arrived_lines.select(*RAW_COLUMNS, "arrived_at"), keep=("arrived_at",))
    sales = always.unionByName(later).filter(is_product_sale(NEVER))
    first = F.when(F.count("arrived_at") == F.count("*"), F.to_date(F.min("arrived_at")))
    return sales.groupBy(*SALE_KEY).agg(first.alias("known_on"))


def restated_cells(sales: DataFrame, settings: DataFrame) -> DataFrame:
    """Cohort cells of every report setting, as published at its cutoff and as they are now.

    sales come from known_sales. Whether a sale counts under a cutoff depends only on how many cutoffs lie on or before
    its day, and whether it was known in time on how many lie on or before known_on. So sales are summed by customer,
    month and these two numbers before they are repeated for the cutoffs that they count under. A late first sale moves
    its customer to an earlier cohort, so both versions find their cohorts on their own.
    """
    # Distinct days: their number is bounded by the calendar, however many settings there are.
    cutoffs = sorted(r[0] for r in settings.select("cutoff_date").distinct().collect())
    days = F.array(*[F.lit(c) for c in cutoffs]) if cutoffs else F.array().cast("array<date>")

    def upto(day):
        return F.coalesce(F.size(F.filter(days, lambda c: c <= day)), F.lit(0))

    known = F.when(F.col("known_on").isNull(), 0).otherwise(upto(F.col("known_on")))
    counted = upto(F.to_date("invoice_ts")).alias("counted_from")
    money = "decimal(18,2)"
    spend = (
        sales.select("customer_id", month_start(F.col("invoice_ts")).alias("month"), counted, known.alias("known_from"), line_total(F.col("quantity"), F.col("unit_price")).alias("spend"))
        .groupBy("customer_id", "month", "counted_from", "known_from")
        .agg(F.sum("spend").alias("spend"))
        .filter(F.col("counted_from") < len(cutoffs))
    )
    monthly = (
        spend.withColumn("cutoff", F.explode(F.sequence("counted_from", F.lit(max(0, len(cutoffs) - 1)))))
        .groupBy("customer_id", "month", "cutoff")
        .agg(F.sum("spend").alias("current"), F.sum(F.when(F.col("known_from") <= F.col("cutoff"), F.col("spend"))).alias("published"))
    )
    customer = Window.partitionBy("customer_id", "cutoff")
    versions = ("published", "current")
    with_cohorts = monthly.select(
        "*", *[F.min(F.when(F.col(v).isNotNull(), F.col("month"))).over(customer).alias(v + "_cohort") for v in versions]
    )
    rows = F.array(
        *[F.struct(F.lit(v).alias("version"), F.col(v + "_cohort").alias("cohort_month"), F.col(v).alias("spend")) for v in versions]
    )
    cells = (
        with_cohorts.select("cutoff", "month", F.inline(rows))
        .filter("spend is not null")
        .groupBy(F.element_at(days, F.col("cutoff") + 1).alias("cutoff_date"), "cohort_month", months_apart(F.col("month"), F.col("cohort_month")).alias("month_index"))
        .agg(
            *[F.count_if(F.col("version") == v).alias(v + "_customers") for v in versions],
            *[F.coalesce(F.sum(F.when(F.col("version") == v, F.col("spend"))), F.lit(0)).cast(money).alias(v + "_revenue") for v in versions],
        )
    )
    return (
        cells.join(settings.select("run_name", "cutoff_date", "periods"), "cutoff_date")
        .filter(F.col("month_index") < F.col("periods"))
        .select("run_name", "cohort_month", "month_index", "published_customers", "current_customers", "published_revenue", "current_revenue")
    )
