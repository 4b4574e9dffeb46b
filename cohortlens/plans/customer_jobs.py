"""Jobs that store results per customer: which sales returns reverse, and segments for lifecycle marketing.

A rerun commits new versions of the stored tables; readers see the old result or the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import product_sales, valid_sales
from cohortlens.operators.lifecycle import customer_measures
from cohortlens.operators.returns import kept_units, matched_returns, product_returns, unit_flow
from cohortlens.sources.store import store

CUTOFF = dt.date(2011, 12, 1)


def match_returns_job(spark: SparkSession, raw: DataFrame, out_dir: str, cutoff: dt.date | str = CUTOFF) -> DataFrame:
    """Match returned units to the sales they reverse.

    Stores the flow of units, the matches (returned here) and, per customer, product and sale time, the units sold,
    returned and kept.
    """
    flow = store(spark, out_dir, "unit_flow", unit_flow(product_sales(valid_sales(raw), cutoff), product_returns(raw, cutoff)))
    store(spark, out_dir, "kept_units", kept_units(flow))
    return store(spark, out_dir, "matched_returns", matched_returns(flow))


# Scores run from 1 to SCORES, the best.
SCORES = 5
# The measure behind each score, as an expression that is greater for better customers.
SCORED_BY = {"recency_score": "-recency_days", "frequency_score": "orders", "spend_score": "spend"}


def score_limits(spark: SparkSession, customers: DataFrame, out_dir: str) -> dict[str, list]:
    """Per score, the least values from which it is 2, 3, ... SCORES; exact, over all customers.

    Every measure is first reduced to its distinct values with the number of customers at each. These are dealt over
    tasks by ranges of values and stored, so that each part knows which values it holds. The number of customers below
    a value is then the sum over the parts before plus a running total within its own part; no task sees all values.
    """
    values = [F.struct(F.lit(i).alias("measure"), F.expr(e).cast("decimal(20,2)").alias("value")) for i, e in enumerate(SCORED_BY.values())]
    counts = customers.select(F.inline(F.array(*values))).groupBy("measure", "value").agg(F.count("*").alias("n"))
    dealt = store(spark, out_dir, "measure_values", counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    # One row for each part, so the broadcast and the window without a key stay small.
    parts = dealt.groupBy("part").agg(F.sum("n").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("start"), (F.sum("size").over(Window.partitionBy()) / len(SCORED_BY)).cast("bigint").alias("all"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("measure", "value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = dealt.withColumn("within", within).join(F.broadcast(starts), "part")
    # Each measure counts every customer once, so those of the measures before are a multiple of all.
    worse = F.col("start") + F.col("within") - F.col("measure") * F.col("all")
    limits = [F.min(F.when(SCORES * worse >= step * F.col("all"), F.col("value"))).alias(str(step)) for step in range(1, SCORES)]
    rows = ranked.groupBy("measure").agg(*limits).collect()
    found = {row["measure"]: [value for value in row[1:] if value is not None] for row in rows}
    return {name: found.get(i, []) for i, name in enumerate(SCORED_BY)}


def _score(expression: str, limits: list) -> Column:
    score = F.lit(1)
    for limit in limits:
        score = score + (F.expr(expression) >= F.lit(limit)).cast("int")
    return score


def customer_segments_job(spark: SparkSession, raw: DataFrame, out_dir: str, cutoff: dt.date | str = CUTOFF) -> DataFrame:
    """Score every customer by how recently, how often and for how much they bought.

    A score is 1 plus the whole part of SCORES times the share of customers that are strictly worse, so customers with
    equal values share a score. Stores the scored customers (returned here) and the number of customers and their spend
    per combination of scores.
    """
    customers = store(spark, out_dir, "customer_measures", customer_measures(product_sales(valid_sales(raw), cutoff), cutoff))
    limits = score_limits(spark, customers, out_dir)
    scores = [_score(expression, limits[name]).alias(name) for name, expression in SCORED_BY.items()]
    scored = store(spark, out_dir, "customer_segments", customers.select("*", *scores))
    totals = scored.groupBy(*SCORED_BY).agg(F.count("*").alias("customers"), F.sum("spend").cast("decimal(18,2)").alias("spend"))
    store(spark, out_dir, "segment_totals", totals)
    return scored
