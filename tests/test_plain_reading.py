"""The main metrics against a plain-Python reading of the same rows, on tables with missing, repeated and odd values."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cohortlens import runs
from cohortlens.sources.tables import read_invoice_lines
from tests.conftest import data_dir

CUTOFF = dt.datetime(2011, 12, 1)


def parsed(text):
    match = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", text or "", re.ASCII)
    try:
        month, day, year, hour, minute = map(int, match.groups())
        return dt.datetime(year, month, day, hour, minute)
    except (AttributeError, ValueError):
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    raw = read_invoice_lines(spark, path).collect()
    valid = [(r, parsed(r.invoice_date)) for r in raw if (r.quantity or 0) > 0 and (r.unit_price or 0) > 0 and r.customer_id not in (None, "", " ")]
    sales = {
        (r.invoice_no, r.customer_id, at, r.stock_code, r.quantity, r.unit_price)
        for r, at in valid
        if at and at < CUTOFF and re.match("[0-9]", r.stock_code or "")
    }
    spend = defaultdict(Decimal)
    for _, customer, at, _, quantity, price in sales:
        spend[customer, at.year * 12 + at.month - 1] += quantity * price
    first = {}
    for customer, month in spend:
        first[customer] = min(month, first.get(customer, month))
    return path, raw, valid, sales, spend, first


def test_counts_and_cells(spark, tables):
    path, raw, valid, sales, spend, first = tables
    assert {r.stage: r.total_rows for r in runs.stage_row_counts(spark, path).collect()} == {"raw": len(raw), "valid": len(valid), "sales": len(sales)}
    customers, revenue = Counter(), defaultdict(Decimal)
    for (customer, month), amount in spend.items():
        cell = dt.date(first[customer] // 12, first[customer] % 12 + 1, 1), month - first[customer]
        customers[cell] += 1
        revenue[cell] += amount
    found = {(r.cohort_month, r.month_index): (r.active_customers, r.revenue) for r in runs.cohort_cells(spark, path).collect()}
    assert found == {cell: (customers[cell], revenue[cell]) for cell in customers}
    for row in runs.retention_counts(spark, path).collect():
        assert [row["month_{}".format(i)] or 0 for i in range(12)] == [customers[row.cohort_month, i] for i in range(12)]


def test_churn(spark, tables):
    path, _, valid, _, _, _ = tables
    last = {}
    for r, at in valid:
        last[r.customer_id] = max(filter(None, [at, last.get(r.customer_id)]), default=None)
    status = {c: "Churned" if at and (CUTOFF.date() - at.date()).days > 90 else "Active" for c, at in last.items()}
    assert {r.customer_id: r.customer_status for r in runs.churn_status(spark, path).collect()} == status
    assert {r.customer_status: r.customer_count for r in runs.churn_summary(spark, path).collect()} == Counter(status.values())


def test_spend_quantiles_lie_near_the_exact_ones(spark, tables):
    path, _, _, _, spend, first = tables
    amounts = defaultdict(list)
    for (customer, month), amount in spend.items():
        amounts[dt.date(first[customer] // 12, first[customer] % 12 + 1, 1), month - first[customer]].append(float(amount))
    found = runs.approx_spend_quantiles(spark, path)
    for row in found.collect():
        own = sorted(amounts[row.cohort_month, row.month_index])
        for name, value in row.asDict().items():
            if match := re.fullmatch(r"p(\d+)(?:_\w+)?", name):
                share = int(match[1]) / 100
                low, high = np.quantile(own, [max(0, share - 0.02), min(1, share + 0.02)], method="inverted_cdf")
                assert low - 0.01 <= float(value) <= high + 0.01
