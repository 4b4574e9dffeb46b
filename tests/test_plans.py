"""Physical plans stay on the JVM, avoid cartesian products, and keep matrices free of Expand."""

import pytest

from cohortlens import runs
from cohortlens.operators.cleaning import product_sales, valid_sales
from cohortlens.sources.tables import read_invoice_lines
from tests.conftest import data_dir

LAZY = [
    "product_sales", "cohort_cells", "retention_counts", "retention_pct", "arpu_matrix", "revenue_matrix", "nrr_matrix",
    "churn_status", "cohort_churn", "revenue_recovery", "retention_vs_peers", "report_series", "churn_series",
    "load_invoice_csv", "duplicate_feed_files", "approx_retention_counts", "data_quality_report",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_and_no_cartesian(spark, name):
    if name == "data_quality_report":
        from cohortlens.plans.reports import quality_measures

        raw = read_invoice_lines(spark, data_dir("sf0.001"))
        df = quality_measures(raw, valid_sales(raw), product_sales(valid_sales(raw)))
    else:
        df = getattr(runs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in text, (bad, text)


@pytest.mark.parametrize("name", ["retention_counts", "retention_pct", "arpu_matrix", "nrr_matrix", "revenue_matrix"])
def test_matrices_have_no_expand(spark, name):
    assert "Expand" not in plan_text(getattr(runs, name)(spark, data_dir("sf0.001")))


def test_filters_reach_the_parquet_scan(spark):
    text = plan_text(valid_sales(read_invoice_lines(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price), GreaterThan(quantity,0)" in text


def test_invoice_time_is_parsed_once_per_row(spark):
    text = plan_text(product_sales(valid_sales(read_invoice_lines(spark, data_dir("sf0.001"))), "2011-12-01"))
    # The strict parse that yields the value appears once: the cutoff filter reads the generated column.
    assert text.count("TimestampNTZType, try_to_timestamp") == 1, text
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price), IsNotNull(stock_code)" in text


def test_feed_lines_are_split_once_per_row(spark):
    text = plan_text(runs.load_invoice_csv(spark, data_dir("sf0.001")))
    assert text.count("regexp_extract_all") == 1, text
