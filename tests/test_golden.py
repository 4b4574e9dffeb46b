"""Hand-worked report values on the invented fixture table."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cohortlens.operators import churn, cleaning, cohorts, insights, revenue
from tests.fixture_rows import fixture_df


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_df(spark)


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.product_sales(cleaning.valid_sales(raw), "2011-12-01")


def test_stage_sizes(raw, sales):
    assert raw.count() == 16
    assert cleaning.valid_sales(raw).count() == 11
    assert sales.count() == 7


def test_cells(sales):
    cells = {(r.cohort_month, r.month_index): (r.active_customers, r.revenue) for r in cohorts.cohort_cells(sales).collect()}
    assert cells == {
        (dt.date(2010, 12, 1), 0): (2, D("40.00")),
        (dt.date(2010, 12, 1), 1): (1, D("15.00")),
        (dt.date(2010, 12, 1), 11): (1, D("50.00")),
        (dt.date(2011, 4, 1), 0): (1, D("5.00")),
        (dt.date(2011, 9, 1), 0): (2, D("15.00")),
    }


def test_matrices(sales):
    cells = cohorts.cohort_cells(sales)
    pct = {r.cohort_month: r for r in cohorts.retention_pct_from_cells(cells).collect()}
    dec = pct[dt.date(2010, 12, 1)]
    assert dec.month_0 == 2 and dec.month_1_pct == D("50.00") and dec.month_11_pct == D("50.00") and dec.month_5_pct == D("0.00")
    arpu = {r.cohort_month: r for r in revenue.arpu_matrix_from_cells(cells).collect()}
    assert arpu[dt.date(2011, 9, 1)].arpu_month_0 == D("7.50") and arpu[dt.date(2011, 9, 1)].arpu_month_1 is None
    nrr = {r.cohort_month: r for r in revenue.nrr_matrix_from_cells(cells).collect()}
    assert (nrr[dt.date(2010, 12, 1)].nrr_month_0, nrr[dt.date(2010, 12, 1)].nrr_month_1, nrr[dt.date(2010, 12, 1)].nrr_month_11) == (
        D("100.00"),
        D("37.50"),
        D("125.00"),
    )
    counts = {r.cohort_month: r for r in cohorts.retention_counts_from_cells(cells).collect()}
    assert counts[dt.date(2011, 4, 1)].month_3 == 0


def test_churn(raw, sales):
    status = churn.churn_status(cleaning.valid_sales(raw), "2011-12-01", 90)
    got = {r.customer_id: (r.days_since_last_purchase, r.customer_status) for r in status.collect()}
    assert got == {
        "20001": (1, "Active"),
        "20002": (334, "Churned"),
        "20003": (90, "Active"),
        "20004": (91, "Churned"),
        "20005": (30, "Active"),
        "20006": (-8, "Active"),
    }
    summary = {r.customer_status: (r.customer_count, r.percentage) for r in churn.churn_summary(status).collect()}
    assert summary == {"Active": (4, D("66.67")), "Churned": (2, D("33.33"))}
    by_cohort = [tuple(r) for r in churn.cohort_churn(cohorts.customer_cohorts(sales), status).collect()]
    assert by_cohort == [
        (dt.date(2010, 12, 1), 1, 1, D("50.00")),
        (dt.date(2011, 4, 1), 1, 0, D("0.00")),
        (dt.date(2011, 9, 1), 1, 1, D("50.00")),
    ]


def test_variants(raw, sales):
    firsts = {r.customer_id: r.cohort_month for r in cohorts.first_purchases(raw).collect()}
    assert firsts["20003"] == dt.date(2011, 8, 1)
    assert {r.customer_id: r.cohort_month for r in cohorts.customer_cohorts(sales).collect()}["20003"] == dt.date(2011, 9, 1)
    assert "10003BL" not in {r.stock_code for r in cleaning.clean_by_length_rules(raw).collect()}
    offsets = cohorts.calendar_month_offset(sales).filter("customer_id = '20002'").collect()
    assert {(r.month_of_year, r.birth_month, r.frequency) for r in offsets} == {(12, 1, 11), (1, 1, 0)}


def test_insights(sales):
    cells = cohorts.cohort_cells(sales)
    growth = {(r.cohort_month, r.month_index): r.growth_pct for r in insights.arpu_growth_from_cells(cells).collect()}
    assert growth[(dt.date(2010, 12, 1), 11)] == D("150.00")
    rec = insights.revenue_recovery_from_spend(cohorts.customer_monthly_spend(sales)).filter("month_index = 11").first()
    assert (rec.starting, rec.lost, rec.expansion, rec.revenue, rec.recovery_pct) == (D("40.00"), D("30.00"), D("40.00"), D("50.00"), D("133.33"))
    neg = [tuple(r) for r in insights.negative_churn_months_from_cells(cells).collect()]
    assert neg == [(dt.date(2010, 12, 1), 11, D("125.00"))]


def test_empty_input_keeps_columns(spark):
    empty = fixture_df(spark, [])
    sales = cleaning.product_sales(cleaning.valid_sales(empty), "2011-12-01")
    out = revenue.nrr_matrix_from_cells(cohorts.cohort_cells(sales))
    assert out.count() == 0
    assert out.columns == ["cohort_month"] + ["nrr_month_{}".format(k) for k in range(12)]
