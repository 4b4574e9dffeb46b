"""Reading and writing exported invoice files: comma-separated text with one header row.

Files are read with Spark's own CSV reader under the fixed eight-column schema, never an inferred one, so a
folder of any size is split across tasks by byte range and no pass over the data is spent on discovery.

An empty text field means the empty string, as it does in the export, not a missing value: the reader turns
NULL back into `''` in the text columns. `nullify_blank_customers` then marks blank customer ids as missing, so
writing a table with `write_invoice_csv` and reading it back gives the table again after that step, as long
as its other text columns hold no NULL. Numeric fields that are empty stay NULL. Malformed rows (a quantity that
is not an integer, a price that is not a number) fail the read by default instead of silently becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.tables import INVOICE_LINES_SCHEMA

# Header of an export file, in column order.
EXPORT_HEADER = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")

_TEXT_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields if isinstance(f.dataType, T.StringType)]


def read_invoice_csv(spark: SparkSession, path: str | Sequence[str], encoding: str = "UTF-8", mode: str = "FAILFAST") -> DataFrame:
    """Export files at path (a file, a folder or a list) as the raw invoice table.

    Fields are `"`-quoted with `""` for a quote inside; the first line of each file is a header and is skipped.
    `mode` is Spark's CSV parse mode: FAILFAST (default) raises on a malformed row, PERMISSIVE nulls its bad
    fields, DROPMALFORMED drops it.
    """
    reader = (
        spark.read.schema(INVOICE_LINES_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("encoding", encoding)
        .option("mode", mode)
    )
    paths = [path] if isinstance(path, str) else list(path)
    raw = reader.csv(paths)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in _TEXT_COLUMNS else F.col(c) for c in INVOICE_LINES_SCHEMA.fieldNames()])


def scan_invoice_lines(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The raw table, whole or projected to `columns`; a projection lets the scan read only those columns."""
    return raw if columns is None else raw.select(*columns)


def write_invoice_csv(raw: DataFrame, path: str) -> None:
    """Write the raw table as export files under path (a new folder), with the export header.

    Values are quoted only where needed; a NULL is written as an empty field and read back as `''` in text columns.
    """
    renamed = raw.select(*[F.col(c).alias(h) for c, h in zip(INVOICE_LINES_SCHEMA.fieldNames(), EXPORT_HEADER)])
    (
        renamed.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
