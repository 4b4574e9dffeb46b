"""Forecasting which active customers will buy nothing for a while, from what was known at earlier days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import as_date
from cohortlens.operators.cleaning import line_total, valid_sales
from cohortlens.sources.store import new_version_id, store

SNAPSHOT = dt.date(2011, 9, 2)
# Earlier days whose outcomes the model learns from, and the days between them.
TRAINING_SNAPSHOTS, STEP_DAYS = 4, 15

FEATURES = ("recency", "log_recency", "frequency", "recent_days", "log_tenure", "pace", "log_spend", "is_new")


def customers_at(valid: DataFrame, snapshots: list[dt.date], days: int = 90) -> DataFrame:
    """Customers who were active at each snapshot: what was known of them then, and whether they churned.

    Active means that the latest purchase before the snapshot is at most `days` days old; churned, that none follows
    from the snapshot on for `days` days. Features only read purchases before the snapshot.
    """
    spend = line_total(F.col("quantity"), F.col("unit_price"))
    by_day = valid.filter(F.col("invoice_ts").isNotNull()).groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum(spend).cast("double").alias("spend"))
    at = by_day.withColumn("snapshot", F.explode(F.array(*[F.lit(s) for s in snapshots])))
    ago = F.datediff("snapshot", "day")
    customers = (
        at.withColumn("ago", ago)
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min(F.when(F.col("ago") > 0, F.col("ago"))).cast("double").alias("recency"),
            F.max(F.when(F.col("ago") > 0, F.col("ago"))).alias("tenure"),
            F.count_if(F.col("ago") > 0).alias("n"),
            F.count_if((F.col("ago") > 0) & (F.col("ago") <= days)).alias("n_recent"),
            F.sum(F.when(F.col("ago") > 0, F.col("spend"))).alias("spend"),
            F.count_if((F.col("ago") <= 0) & (F.col("ago") > -days)).alias("n_later"),
        )
        .filter(F.col("recency") <= days)
    )
    return customers.select(
        "customer_id",
        "snapshot",
        "recency",
        F.log1p("recency").alias("log_recency"),
        F.log("n").alias("frequency"),
        F.log("n_recent").alias("recent_days"),
        F.log1p("tenure").alias("log_tenure"),
        # Days since the last purchase against the usual days between purchases.
        (F.col("recency") * F.col("n") / F.greatest(F.col("tenure"), F.lit(1))).alias("pace"),
        F.log1p("spend").alias("log_spend"),
        (F.col("n") == 1).cast("double").alias("is_new"),
        (F.col("n_later") == 0).alias("churned"),
    )


def fit_churn(known: DataFrame) -> PipelineModel:
    """Logistic regression of the outcome on the features, fitted over all rows."""
    labelled = known.withColumn("label", F.col("churned").cast("double"))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001, maxIter=100, tol=1e-9)]
    return Pipeline(stages=steps).fit(labelled)


def churn_forecast_job(spark: SparkSession, raw: DataFrame, out_dir: str, snapshot: dt.date | str = SNAPSHOT, days: int = 90) -> DataFrame:
    """The probability that each active customer buys nothing for `days` days from the snapshot, and what happened.

    The model learns from earlier snapshots whose outcomes were known at the snapshot. It is stored under
    out_dir/model; the stored table `forecast_quality` names it and measures the forecast. If the earlier snapshots
    show only one outcome or no customers, no model is fitted and every customer gets the same probability, their
    churned share with one customer of either kind added.
    """
    at = as_date(snapshot)
    earlier = [at - dt.timedelta(days + STEP_DAYS * i) for i in range(TRAINING_SNAPSHOTS)]
    customers = store(spark, out_dir, "forecast_features", customers_at(valid_sales(raw), [*earlier, at], days))
    known, active = customers.filter(F.col("snapshot") != F.lit(at)), customers.filter(F.col("snapshot") == F.lit(at))
    n, n_churned = known.agg(F.count("*"), F.count_if(F.col("churned"))).first()
    model_dir = None
    if 0 < n_churned < n:
        model_dir = os.path.join(out_dir, "model", new_version_id())
        model = fit_churn(known)
        model.write().save(model_dir)
        probability = vector_to_array("probability")[1]
        scored = model.transform(active)
    else:
        probability, scored = F.lit((n_churned + 1) / (n + 2)), active
    forecast = store(spark, out_dir, "churn_forecast", scored.select("customer_id", probability.alias("churn_probability"), "churned"))
    measured = forecast.agg(
        F.count("*").alias("customers"), F.avg(F.col("churned").cast("double")).alias("churned_share"), F.avg("churn_probability").alias("mean_probability")
    )
    rated = forecast.select(F.col("churned").cast("double").alias("label"), F.col("churn_probability").alias("rawPrediction"))
    both = forecast.select("churned").distinct().count() == 2
    ranked_right = BinaryClassificationEvaluator().evaluate(rated) if both else None
    quality = measured.select(
        F.lit(at).alias("snapshot"), "*", F.lit(ranked_right).cast("double").alias("ranked_right"), F.lit(model_dir).cast("string").alias("model")
    )
    store(spark, out_dir, "forecast_quality", quality)
    return forecast
