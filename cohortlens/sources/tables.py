"""Readers for the stored tables: raw invoice lines, the landing feed of export files and the report settings.

Each reader states the schema it expects and selects exactly those columns, so a scan reads only what a query
needs after column pruning, and filters on the raw columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

INVOICE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("line", T.BinaryType()),
    ]
)

REPORT_DATES_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("cutoff_date", T.DateType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("churn_days", T.IntegerType()),
        T.StructField("periods", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as `<name>.parquet` (a file or a folder) under data_dir."""
    return os.path.join(data_dir, name + ".parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw retail table: one row per exported invoice line, nothing cleaned."""
    return _read(spark, table_path(data_dir, "invoice_lines"), INVOICE_LINES_SCHEMA)


def read_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing log of export files, one row per raw text line."""
    return _read(spark, table_path(data_dir, "invoice_feed"), INVOICE_FEED_SCHEMA)


def read_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report settings, one row per named setting."""
    return _read(spark, table_path(data_dir, "report_dates"), REPORT_DATES_SCHEMA)
