"""Profiling, line-level reports, series and jobs: values worked out by hand on the invented fixture table."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from cohortlens.operators import churn, cleaning, cohorts, insights, profiling, revenue
from cohortlens.plans import reports
from tests.fixture_rows import ROWS, fixture_df

DEC, APR, SEP = dt.date(2010, 12, 1), dt.date(2011, 4, 1), dt.date(2011, 9, 1)
# A made-up line with a c inside the number, a code of three bytes but two characters, and missing values.
ODD = ("12c4567", "1É", None, None, None, None, "1234567", None)


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_df(spark, [*ROWS, ODD])


@pytest.fixture(scope="module")
def valid(raw):
    return cleaning.valid_sales(raw)


@pytest.fixture(scope="module")
def sales(valid):
    return cleaning.product_sales(valid, "2011-12-01")


def values(df):
    return Counter(tuple(r) for r in df.collect())


PROFILES = {
    "cancelled_invoices": [("C100010",)],
    "invoices_containing": [("C100010",), ("12c4567",)],
    "non_numeric_invoices": [("C100010",), ("A100014",), ("12c4567",)],
    "overlong_invoices": [("12c4567", 7), ("A100014", 7), ("C100010", 7)],
    "invoice_length_histogram": [(6, 14), (7, 3)],
    "unique_orders": [(15,)],
    "duplicate_group_count": [(1,)],
    "stock_code_length_histogram": [(1, 1), (3, 1), (4, 1), (5, 12), (6, 1), (7, 1)],
    "distinct_product_count": [(8,)],
    "conflicting_descriptions": [("10001", 2)],
    "single_char_stock_codes": [("B",)],
    "irregular_stock_codes": [("10003BL", "FAN", 7), ("POST", "POSTAGE", 4), ("B", "ADJUST", 1), ("1É", None, 3)],
    "price_quantity_bounds": [(D("-100.00"), D("30.00"), -1, 4)],
    "zero_price_descriptions": [("SAMPLE",)],
    "clean_record_count": [(10,)],
    "least_active_customer": [("1234567", 1)],
    "min_customer_id": [("1234567",)],
    "anonymous_lines": [(None,)] * 3,
    "invalid_customer_count": [(4,)],
}


@pytest.mark.parametrize("name", PROFILES)
def test_profile(raw, name):
    assert values(getattr(profiling, name)(raw)) == Counter(PROFILES[name])


def test_profiles_of_whole_rows(raw, valid):
    assert [r.invoice_no for r in profiling.zero_price_lines(raw).collect()] == ["100013"]
    assert {r.invoice_no for r in profiling.bad_records(raw).collect()} == {"100013", "C100010", "100004", "100008", "A100014", "12c4567"}
    assert [tuple(r) for r in profiling.invoice_hex_preview(raw, 4).collect()] == [("100001", "313030303031")] * 3 + [("100002", "313030303032")]
    per_invoice = {r.invoice_no: r.total_rows for r in profiling.lines_per_invoice(raw).collect()}
    assert per_invoice.pop("100001") == 3 and len(per_invoice) == 14 and set(per_invoice.values()) == {1}
    assert values(profiling.non_product_codes(valid)) == Counter([("POST", "POSTAGE", 1)])
    assert values(profiling.duplicate_line_groups(valid)) == Counter([("100001", "10001", "20001", 2, 3)])


def test_lines_with_cohorts(raw, sales):
    assert values(cohorts.cohort_lines(sales)) == Counter([
        ("20001", DEC, DEC, 0, "100001", D("10.00")),
        ("20002", DEC, DEC, 0, "100002", D("30.00")),
        ("20002", DEC, dt.date(2011, 1, 1), 1, "100003", D("15.00")),
        ("20001", DEC, dt.date(2011, 11, 1), 11, "100004", D("50.00")),
        ("20003", SEP, SEP, 0, "100005", D("5.00")),
        ("20004", SEP, SEP, 0, "100006", D("10.00")),
        ("20005", APR, APR, 0, "100007", D("5.00")),
    ])
    since = Counter(r.customer_id for r in cohorts.lines_since_cohort_start(raw).collect())
    assert since == {"20001": 2, "20002": 2, "20003": 2, "20004": 1, "20005": 1, "20006": 1}
    assert [tuple(r) for r in cohorts.customer_timeline(raw).collect()] == [
        ("20001", dt.date(2010, 12, 1), DEC, 0),
        ("20002", dt.date(2010, 12, 31), DEC, 0),
        ("20002", dt.date(2011, 1, 1), DEC, 1),
        ("20003", dt.date(2011, 8, 15), dt.date(2011, 8, 1), 0),
        ("20003", dt.date(2011, 9, 2), dt.date(2011, 8, 1), 1),
        ("20004", dt.date(2011, 9, 1), SEP, 0),
        ("20005", dt.date(2011, 4, 5), APR, 0),
        ("20006", dt.date(2011, 12, 9), dt.date(2011, 12, 1), 0),
    ]
    enriched = {r.invoice_no: (r.invoice_day, r.month_of_year, r.line_total) for r in cleaning.enrich_lines(sales).collect()}
    assert len(enriched) == 7 and enriched["100003"] == (dt.date(2011, 1, 1), 1, D("15.00"))


def test_cohort_reports(valid, sales):
    cells = cohorts.cohort_cells(sales)
    by_cohort = churn.cohort_churn(cohorts.customer_cohorts(sales), churn.churn_status(valid, "2011-12-01", 90))
    assert [tuple(r)[4:] for r in churn.cohort_health(by_cohort, "2011-12-01", 90).collect()] == [(False, False), (False, False), (False, True)]
    peers = {tuple(r)[:2]: tuple(r)[2:] for r in insights.retention_vs_peers_from_cells(cells, cohorts.customer_cohorts(sales), "2011-12-01").collect()}
    assert peers[DEC, 1] == (D("50.00"), D("0.00"), D("50.00")) and peers[APR, 1] == (D("0.00"), D("25.00"), D("-25.00"))
    assert peers[DEC, 11] == (D("50.00"), None, None)
    worth = [(r.month_index, r.cohort_size, r.ltv) for r in insights.cohort_ltv_from_cells(cells).collect() if r.cohort_month == DEC]
    assert worth == [(0, 2, D("20.00")), (1, 2, D("27.50")), (11, 2, D("52.50"))]
    matrix = {r[0]: tuple(r)[1:] for r in revenue.revenue_matrix_from_cells(cells).collect()}
    assert [matrix[DEC][i] for i in (0, 1, 11)] == [D("40.00"), D("15.00"), D("50.00")] and not any(matrix[DEC][2:11])


def test_report_jobs(spark, raw, valid, tmp_path):
    measures = {r.measure: r.value for r in reports.data_quality_report(spark, raw, str(tmp_path)).collect()}
    assert measures == {
        "cancelled_lines": 1, "unique_orders": 15, "single_char_code_lines": 1, "zero_price_lines": 1, "bad_records": 6, "anonymous_lines": 3,
        "invalid_customers": 4, "raw_rows": 17, "duplicate_groups": 1, "products": 8, "conflicting_codes": 1, "clean_records": 10, "valid_rows": 11,
        "sales_rows": 7, "non_product_groups": 1, "duplicate_line_groups": 1,
    }
    assert {r.view_name: r.row_count for r in reports.publish_views(spark, raw).collect()} == {"sales": 7, "cohorts": 5, "lines": 7, "status": 6}
    status = {r.customer_id: r.customer_status for r in reports.churn_report_job(spark, raw, str(tmp_path)).collect()}
    assert sorted(c for c, s in status.items() if s == "Churned") == ["20002", "20004"] and len(status) == 6
    report = {tuple(r)[:2]: tuple(r)[2:] for r in reports.cohort_report_job(spark, raw, str(tmp_path)).collect()}
    assert len(report) == 3 * 12 and report[DEC, 1] == (1, D("50.00"), D("15.00"), D("15.00"), D("37.50"))
    assert report[DEC, 2] == (0, D("0.00"), None, None, None)


def test_series(spark, valid):
    """Two made-up settings: the usual one, and one that ends before September."""
    rows = [("usual", dt.date(2011, 12, 1), dt.date(2011, 12, 1), 90, 2), ("summer", dt.date(2011, 7, 1), dt.date(2011, 4, 10), 90, 12)]
    settings = spark.createDataFrame(rows, "run_name string, cutoff_date date, snapshot_date date, churn_days int, periods int")
    old = [("summer", DEC, 0, 2, D("40.00")), ("summer", DEC, 1, 1, D("15.00")), ("summer", APR, 0, 1, D("5.00"))]
    now = [("usual", DEC, 0, 2, D("40.00")), ("usual", DEC, 1, 1, D("15.00")), ("usual", APR, 0, 1, D("5.00")), ("usual", SEP, 0, 2, D("15.00"))]
    assert [tuple(r) for r in reports.report_series(valid, settings).collect()] == old + now
    shares = [tuple(r) for r in reports.churn_series(valid, settings).collect()]
    # On 10 April only the buyer of 1 January had stayed away for over 90 days.
    assert shares == [("summer", "Active", 5, D("83.33")), ("summer", "Churned", 1, D("16.67")), ("usual", "Active", 4, D("66.67")), ("usual", "Churned", 2, D("33.33"))]
