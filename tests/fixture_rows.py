"""A small invented retail table whose report values can be worked out by hand.

All rows are made up for the tests. They cover: exact repeats that differ only in description, a line one minute
before the cutoff, two minutes that cross a month, a free sample, a return, fee codes, anonymous lines, a sale on
the churn threshold and one day past it, and a purchase after the snapshot.
"""

from decimal import Decimal

from cohortlens.sources.tables import INVOICE_LINES_SCHEMA

ROWS = [
    ("100001", "10001", "MUG", 2, "12/1/2010 8:26", "5.00", "20001", "UK"),
    ("100001", "10001", "MUG", 2, "12/1/2010 8:26", "5.00", "20001", "UK"),
    ("100001", "10001", "MUG RED", 2, "12/1/2010 8:26", "5.00", "20001", "UK"),
    ("100002", "10002A", "LAMP", 1, "12/31/2010 23:59", "30.00", "20002", "UK"),
    ("100003", "10001", "MUG", 3, "1/1/2011 0:01", "5.00", "20002", "UK"),
    ("100004", "10003BL", "FAN", 4, "11/30/2011 23:59", "12.50", "20001", "UK"),
    ("100005", "10001", "MUG", 1, "9/2/2011 0:01", "5.00", "20003", "UK"),
    ("100006", "10001", "MUG", 2, "9/1/2011 23:59", "5.00", "20004", "UK"),
    ("100007", "10001", "MUG", 1, "4/5/2011 9:00", "5.00", "20005", "UK"),
    ("100008", "POST", "POSTAGE", 1, "11/1/2011 9:00", "18.00", "20005", "UK"),
    ("100009", "10001", "MUG", 1, "12/9/2011 12:50", "5.00", "20006", "UK"),
    ("C100010", "10001", "MUG", -1, "8/15/2011 10:00", "5.00", "20003", "UK"),
    ("100011", "10001", "MUG", 1, "3/1/2011 10:00", "5.00", None, "UK"),
    ("100012", "10001", "MUG", 1, "3/1/2011 10:05", "5.00", " ", "UK"),
    ("100013", "10004", "SAMPLE", 1, "11/15/2011 10:00", "0.00", "20002", "UK"),
    ("A100014", "B", "ADJUST", 1, "8/12/2011 14:50", "-100.00", None, "UK"),
]


def fixture_df(spark, rows=ROWS):
    typed = [r[:5] + (Decimal(r[5]) if r[5] is not None else None,) + r[6:] for r in rows]
    return spark.createDataFrame(typed, INVOICE_LINES_SCHEMA)
