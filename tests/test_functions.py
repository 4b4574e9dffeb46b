"""Exact rounding, date parsing and byte-length semantics."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_invoice_ts
from cohortlens.functions.digest import row_digest
from cohortlens.functions.exact import money_ratio, percent, round_div
from cohortlens.functions.spread import join_spread, large_keys
from cohortlens.operators import profiling
from cohortlens.sources.tables import read_invoice_lines
from tests.conftest import data_dir


def test_percent_rounds_half_away_from_zero_exactly(spark):
    rows = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "n long, d long")
    got = [r.p for r in rows.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [D("14.38"), D("33.33"), D("66.67"), D("12.50"), D("0.00"), None]


def test_round_div_matches_python_for_all_small_ratios(spark):
    pairs = [(n, d) for d in range(1, 41) for n in range(-45, 46)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_div(F.col("n"), F.col("d"), multiplier=100).alias("q")).collect()

    def expected(n, d):
        q = (2 * abs(n) * 10000 + d) // (2 * d)
        return D(q if n >= 0 else -q) / 100

    assert all(r.q == expected(r.n, r.d) for r in got)


def test_money_ratio_on_cents(spark):
    df = spark.createDataFrame([(D("50.00"), D("40.00")), (D("-0.01"), D("3.00"))], "a decimal(18,2), b decimal(18,2)")
    got = [r.r for r in df.select(money_ratio(F.col("a"), F.col("b"), multiplier=100).alias("r")).collect()]
    assert got == [D("125.00"), D("-0.33")]


def test_invoice_dates(spark):
    texts = ["12/1/2010 8:26", "01/04/2011 08:05", "2/30/2011 8:00", "13/1/2011 8:00", "12/1/10 8:26", "", None,
             "2011-01-04 08:05:00", "1/1/2011 24:00", "1/1/2011 8:5", " 1/1/2011 8:05", "2/29/2012 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_invoice_ts(F.col("t")).alias("ts")).collect()]
    assert got == [
        dt.datetime(2010, 12, 1, 8, 26),
        dt.datetime(2011, 1, 4, 8, 5),
        None, None, None, None, None, None, None, None, None,
        dt.datetime(2012, 2, 29, 23, 59),
    ]


def test_wall_clock_is_kept_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("3/27/2011 1:30",)], "t string")
        assert df.select(parse_invoice_ts(F.col("t")).alias("ts")).first().ts == dt.datetime(2011, 3, 27, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lines_of_large_keys_are_dealt_by_their_number(spark):
    """Customer 1 has 50 lines, customer 2 has 12, the others one each; a line without customer joins nothing."""
    customers = [1] * 50 + [2] * 12 + list(range(3, 20)) + [None]
    lines = spark.createDataFrame(list(enumerate(customers)), "line long, customer long")
    large = {r.customer: r["__n_shares"] for r in large_keys(lines, "customer", lines_per_share=10).collect()}
    assert large == {1: 5, 2: 2}
    firsts = lines.groupBy("customer").agg(F.min("line").alias("first"))
    joined = join_spread(lines, firsts, "customer", ("line",), lines_per_share=10)
    want = [(c, i, customers.index(c)) for i, c in enumerate(customers) if c is not None]
    assert sorted(tuple(r) for r in joined.select("customer", "line", "first").collect()) == sorted(want)


def test_row_digest_tells_rows_apart_as_distinct_does(spark):
    # Made-up rows whose values run together alike.
    rows = [("a", "b", 1), ("ab", "", 1), ("", "ab", 1), (None, "ab", 1), ("ab", None, 1), ("-", "ab", 1), ("1:a", "b", 1), ("a", "b", None), ("a", "b", 1)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    digests = [bytes(r[0]) for r in df.select(row_digest(df.columns)).collect()]
    assert len(set(digests)) == len(set(rows)) and digests[0] == digests[-1]


def test_counting_distinct_lines_shuffles_digests_only(spark):
    raw = read_invoice_lines(spark, data_dir("sf0.001"))
    for count in (profiling.clean_record_count(raw), profiling.duplicate_group_count(raw)):
        plan = count._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(row#" in plan and "hashpartitioning(invoice_no" not in plan
