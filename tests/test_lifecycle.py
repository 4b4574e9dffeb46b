"""Returns, segments, lapses, repeat purchases, entry products and restated reports against plain-Python readings."""

import datetime as dt
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from cohortlens import runs
from cohortlens.operators.returns import kept_units, matched_returns, unit_flow
from cohortlens.plans.churn_forecast import churn_forecast_job
from cohortlens.sources.store import StoredTable
from cohortlens.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_lines
from tests.conftest import data_dir
from tests.test_plain_reading import CUTOFF, parsed


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def percent(part, whole):
    """100 × part ÷ whole to two places, halves away from zero."""
    hundredths = abs(Fraction(part) / Fraction(whole)) * 10000
    value = Decimal(int(hundredths + Fraction(1, 2))) / 100
    return value if Fraction(part) / Fraction(whole) >= 0 else -value


def sales_of(lines, sign=1, cutoff=CUTOFF):
    """Distinct product sales, or returns for sign -1, as (invoice, customer, time, code, quantity, price)."""
    out = set()
    for r in lines:
        at = parsed(r.invoice_date)
        known = r.customer_id not in (None, "", " ") and (r.quantity or 0) * sign > 0 and (r.unit_price or 0) > 0
        if known and at and at < cutoff and re.match("[0-9]", r.stock_code or "") and (sign > 0 or (r.invoice_no or "")[:1] in ("C", "c")):
            out.add((r.invoice_no, r.customer_id, at, r.stock_code, r.quantity * sign, r.unit_price))
    return out


def month(day):
    return dt.date(day.year, day.month, 1)


def age(later, earlier):
    return (later.year - earlier.year) * 12 + later.month - earlier.month


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    raw = read_invoice_lines(spark, path).collect()
    sales, returned = sales_of(raw), sales_of(raw, -1)
    first = {}
    for _, customer, at, *_ in sales:
        first[customer] = min(at, first.get(customer, at))
    return path, raw, sales, returned, first


def matched_one_by_one(sales, returned):
    """Units taken one after another from the earliest sale that still has some."""
    stock = defaultdict(Counter)
    for _, customer, at, code, quantity, _ in sales:
        stock[customer, code][at] += quantity
    matches = Counter()
    for _, customer, at, code, quantity, _ in sorted(returned, key=lambda r: r[2]):
        for sold_at in sorted(stock[customer, code]):
            if sold_at <= at:
                taken = min(quantity, stock[customer, code][sold_at])
                stock[customer, code][sold_at] -= taken
                matches[customer, code, at, sold_at] += taken
                quantity -= taken
        matches[customer, code, at, None] += quantity
    return sorted(((*key, n) for key, n in matches.items() if n), key=repr)


def test_returned_units_equal_a_match_one_by_one(spark, tables):
    path, _, sales, returned, _ = tables
    assert returned
    assert rows(runs.match_returns_job(spark, path)) == matched_one_by_one(sales, returned)
    kept = StoredTable(spark, runs.job_dir(spark, path, "returns") + "/kept_units").read()
    sold = Counter()
    for _, customer, at, code, quantity, _ in sales:
        sold[customer, code, at] += quantity
    assert {(r.customer_id, r.stock_code, r.sale_ts): r.sold for r in kept.collect()} == sold
    assert kept.filter("returned > sold or kept != sold - returned").count() == 0


def test_returned_units_by_hand(spark):
    """Made-up times: a return before any sale, one that takes parts of two sales, and one more than was sold."""
    day = [dt.datetime(2011, 1, d) for d in range(1, 10)]
    schema = "invoice_no string, customer_id string, invoice_ts timestamp_ntz, stock_code string, quantity long"
    sales = spark.createDataFrame([("a", "1", day[1], "10001", 5), ("b", "1", day[1], "10001", 1), ("c", "1", day[3], "10001", 4)], schema)
    returned = spark.createDataFrame([("C1", "1", day[0], "10001", 2), ("C2", "1", day[4], "10001", 8), ("C3", "1", day[4], "10001", 1), ("C4", "1", day[6], "10001", 3)], schema)
    flow = unit_flow(sales, returned)
    assert rows(matched_returns(flow)) == sorted(
        [("1", "10001", day[0], None, 2), ("1", "10001", day[4], day[1], 6), ("1", "10001", day[4], day[3], 3), ("1", "10001", day[6], day[3], 1), ("1", "10001", day[6], None, 2)],
        key=repr,
    )
    assert rows(kept_units(flow)) == [("1", "10001", day[1], 6, 6, 0), ("1", "10001", day[3], 4, 4, 0)]
    assert unit_flow(sales.limit(0), returned.limit(0)).count() == 0


def test_net_retention(spark, tables):
    path, _, sales, returned, first = tables
    cells = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for kind, lines in enumerate((sales, returned)):
        for _, customer, at, _, quantity, price in lines:
            if customer in first and month(at) >= month(first[customer]):
                cells[month(first[customer]), age(at, first[customer])][kind] += quantity * price
    want = []
    for (cohort, index), (revenue, refunds) in cells.items():
        start = cells[cohort, 0][0] - cells[cohort, 0][1]
        net = revenue - refunds
        want.append((cohort, index, revenue, refunds, net, percent(net, start) if start > 0 else None))
    assert rows(runs.refund_adjusted_nrr(spark, path)) == sorted([(*w[:2], *(x if x is None else x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in w[2:])) for w in want], key=repr)


def test_segments(spark, tables):
    path, _, sales, _, _ = tables
    last, orders, spend = {}, defaultdict(set), defaultdict(Decimal)
    for invoice, customer, at, _, quantity, price in sales:
        last[customer] = max(at, last.get(customer, at))
        orders[customer] |= {invoice} - {None}
        spend[customer] += quantity * price
    measures = [{c: -(CUTOFF.date() - at.date()).days for c, at in last.items()}, {c: len(orders[c]) for c in last}, spend]
    ranked = [sorted(m.values()) for m in measures]
    want = {c: (-measures[0][c], len(orders[c]), spend[c], *(1 + 5 * bisect_left(r, m[c]) // len(last) for m, r in zip(measures, ranked, strict=True))) for c in last}
    assert {r[0]: tuple(r)[1:] for r in runs.customer_segments_job(spark, path).collect()} == want
    totals = StoredTable(spark, runs.job_dir(spark, path, "segments") + "/segment_totals").read().collect()
    assert sum(r.customers for r in totals) == len(want) and sum(r.spend for r in totals) == sum(spend.values())


def test_reactivation(spark, tables):
    path, raw, _, _, first = tables
    days = defaultdict(set)
    for r in raw:
        at = parsed(r.invoice_date)
        if at and (r.quantity or 0) > 0 and (r.unit_price or 0) > 0 and r.customer_id in first:
            days[r.customer_id].add(at.date())
    cohorts = defaultdict(Counter)
    for customer, own in days.items():
        own = sorted(own)
        gaps = [(b - a).days > 90 for a, b in zip(own, [*own[1:], CUTOFF.date()], strict=True)]
        cohorts[month(first[customer])].update(customers=1, lapsed=any(gaps), back=any(gaps[:-1]), lost=gaps[-1])
    want = [(c, n["customers"], n["lapsed"], n["back"], n["lost"], percent(n["back"], n["lapsed"]) if n["lapsed"] else None) for c, n in cohorts.items()]
    found = runs.customer_reactivation(spark, path)
    assert rows(found) == sorted(want, key=repr)
    churned = {r.cohort_month: r.churned_customers for r in runs.cohort_churn(spark, path).collect()}
    assert {r.cohort_month: r.lost_customers for r in found.collect()} == churned


def test_repeat_purchases(spark, tables):
    path, _, sales, _, first = tables
    days = defaultdict(set)
    for _, customer, at, *_ in sales:
        days[customer].add(at.date())
    waits, watched = defaultdict(list), defaultdict(list)
    for customer, own in days.items():
        own = sorted(own)
        (waits if len(own) > 1 else watched)[month(first[customer])].append(((own[1] if len(own) > 1 else dt.date(2011, 11, 30)) - own[0]).days)
    want = {}
    for cohort, own in waits.items():
        away = Fraction(1)
        for day in sorted(set(own)):
            at_risk = sum(w >= day for w in own + watched[cohort])
            away *= 1 - Fraction(own.count(day), at_risk)
            want[cohort, day] = at_risk, own.count(day), pytest.approx(float(100 * (1 - away)))
    assert {(r.cohort_month, r.day): (r.at_risk, r.returned, r.repeat_pct) for r in runs.repeat_purchase_curve(spark, path).collect()} == want


def test_entry_products(spark, tables):
    path, _, sales, _, first = tables
    codes, later = defaultdict(set), defaultdict(Decimal)
    for _, customer, at, code, quantity, price in sales:
        days = (at.date() - first[customer].date()).days
        if first[customer].date() + dt.timedelta(90) < CUTOFF.date():
            if days == 0:
                codes[code].add(customer)
            elif days <= 90:
                later[customer] += quantity * price
    want = []
    for code, customers in codes.items():
        back = [c for c in customers if c in later]
        want.append((code, len(customers), len(back), percent(len(back), len(customers)), sum((later[c] for c in back), Decimal("0.00"))))
    assert rows(runs.entry_products(spark, path)) == sorted(want, key=repr)


def test_forecast_does_not_look_ahead(spark, tmp_path):
    raw = read_invoice_lines(spark, data_dir("sf0.01"))
    forecast = {r.customer_id: r for r in churn_forecast_job(spark, raw, str(tmp_path / "all")).collect()}
    earlier = raw.filter("coalesce(try_to_timestamp(invoice_date, 'M/d/yyyy H:mm') < '2011-09-02', true)")
    blind = {r.customer_id: r for r in churn_forecast_job(spark, earlier, str(tmp_path / "earlier")).collect()}
    assert forecast.keys() == blind.keys() and all(r.churned for r in blind.values())
    assert all(abs(r.churn_probability - blind[c].churn_probability) < 0.001 for c, r in forecast.items())
    quality = StoredTable(spark, str(tmp_path / "all" / "forecast_quality")).read().first()
    left, stayed = ([r.churn_probability for r in forecast.values() if r.churned is c] for c in (True, False))
    right = sum((a > b) + 0.5 * (a == b) for a in left for b in stayed) / len(left) / len(stayed)
    assert right > 0.75 and quality.ranked_right == pytest.approx(right) and quality.customers == len(forecast)


def test_forecast_without_earlier_outcomes(spark, tmp_path):
    """One made-up customer, who is new: nothing to learn from."""
    line = ("1", "10001", "MUG", 1, "8/30/2011 9:00", Decimal("1.00"), "12345", "UK")
    raw = spark.createDataFrame([line], INVOICE_LINES_SCHEMA)
    assert rows(churn_forecast_job(spark, raw, str(tmp_path / "one"))) == [("12345", 0.5, True)]
    assert churn_forecast_job(spark, raw.limit(0), str(tmp_path / "none")).count() == 0


def test_matching_returns_costs_no_square_of_the_sales(spark):
    sales = spark.createDataFrame([("c", "1", None, 1)], "customer_id string, stock_code string, invoice_ts timestamp_ntz, quantity long")
    plan = unit_flow(sales, sales)._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan
