"""Approximate cohort measures against their exact counterparts on the same tables."""

import pytest

from cohortlens import runs
from cohortlens.operators import approx, cleaning, cohorts
from tests.conftest import data_dir
from tests.fixture_rows import fixture_df


def _exact_cells(spark, folder):
    rows = runs.cohort_cells(spark, folder).collect()
    return {(r.cohort_month, r.month_index): r.active_customers for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_retention_estimates_are_close_and_cells_exact(spark, name):
    folder = data_dir(name)
    exact = _exact_cells(spark, folder)
    est = {(r.cohort_month, r.month_index): r for r in runs.approx_retention_counts(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        got = est[key].approx_active_customers
        assert abs(got - n) <= 0.05 * n, (key, got, n)
        base = exact[(key[0], 0)]
        ratio = 100.0 * n / base
        assert abs(est[key].approx_retention_pct - ratio) <= 0.10 * ratio, (key, est[key].approx_retention_pct, ratio)


def test_retention_estimates_on_fixture_ignore_fees_repeats_and_late_lines(spark):
    raw = fixture_df(spark)
    valid = cleaning.valid_sales(raw)
    exact = {(r.cohort_month, r.month_index): r.active_customers for r in cohorts.cohort_cells(cleaning.product_sales(valid)).collect()}
    est = {(r.cohort_month, r.month_index): r.approx_active_customers for r in approx.approx_retention_counts(valid, "2011-12-01").collect()}
    assert est == {k: float(v) for k, v in exact.items()}


def test_unique_order_estimates_are_close(spark):
    valid = runs.valid_sales(spark, data_dir("sf0.01"))
    from pyspark.sql import functions as F

    exact = {
        r.invoice_month: (r.orders, r.customers)
        for r in valid.filter(F.col("invoice_ts").isNotNull())
        .groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("invoice_month"))
        .agg(F.count_distinct("invoice_no").alias("orders"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    est = {r.invoice_month: (r.approx_orders, r.approx_customers) for r in approx.approx_unique_orders(valid).collect()}
    assert set(est) == set(exact)
    for month, (orders, customers) in exact.items():
        assert abs(est[month][0] - orders) <= 0.05 * orders
        assert abs(est[month][1] - customers) <= 0.05 * customers
