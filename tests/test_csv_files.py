"""Export files: written and read back through a fresh folder, quoting, and failure on malformed rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import nullify_blank_customers
from cohortlens.sources.csv_files import read_invoice_csv, scan_invoice_lines, write_invoice_csv
from cohortlens.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_lines
from tests.conftest import data_dir
from tests.fixture_rows import fixture_df

TEXT = [f.name for f in INVOICE_LINES_SCHEMA.fields if f.dataType.typeName() == "string"]


def _fresh(tmp_path) -> str:
    return os.path.join(str(tmp_path), "csv-" + uuid.uuid4().hex)


def _as_exported(df):
    """What an export holds for a table: empty text instead of missing text."""
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT else F.col(c) for c in df.columns])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_round_trip_equals_input_after_blank_customers_are_nulled(spark, tmp_path, name):
    raw = read_invoice_lines(spark, data_dir(name))
    path = _fresh(tmp_path)
    write_invoice_csv(raw, path)
    back = nullify_blank_customers(read_invoice_csv(spark, path))
    want = nullify_blank_customers(_as_exported(raw))
    assert back.count() == raw.count()
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0


def test_quotes_commas_and_spaces_survive(spark, tmp_path):
    # Made-up lines for the test: quotes, commas and edge spaces inside text fields.
    rows = [
        ("1", "10001", 'MUG "BIG", RED', 2, "12/1/2010 8:26", "5.00", " ", "UK"),
        ("2", "10002", "  PADDED  ", 1, "12/1/2010 8:27", "1.50", "12345", "EIRE, NORTH"),
        ("3", "10003", "", 1, "12/1/2010 8:28", "0.00", "", ""),
    ]
    df = fixture_df(spark, rows)
    path = _fresh(tmp_path)
    write_invoice_csv(df, path)
    got = sorted(tuple(r) for r in read_invoice_csv(spark, path).collect())
    assert got == sorted(tuple(r) for r in df.collect())


def test_header_is_skipped_and_malformed_rows_fail(spark, tmp_path):
    folder = _fresh(tmp_path)
    os.makedirs(folder)
    # Made-up export text for the test; the second data line has a quantity that is not a number.
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        fh.write('536365,85123A,"WHITE ""HANGING"" HEART",6,12/1/2010 8:26,2.55,17850,United Kingdom\n')
        fh.write("536366,22633,HAND WARMER,six,12/1/2010 8:28,1.85,17850,United Kingdom\n")
    with pytest.raises(Exception):
        read_invoice_csv(spark, folder).collect()
    kept = read_invoice_csv(spark, folder, mode="DROPMALFORMED").collect()
    assert [(r.invoice_no, r.description, r.quantity) for r in kept] == [("536365", 'WHITE "HANGING" HEART', 6)]


def test_scan_projects_columns(spark):
    raw = read_invoice_lines(spark, data_dir("sf0.001"))
    assert scan_invoice_lines(raw, ["invoice_date", "customer_id"]).columns == ["invoice_date", "customer_id"]
    assert scan_invoice_lines(raw).columns == list(INVOICE_LINES_SCHEMA.fieldNames())
