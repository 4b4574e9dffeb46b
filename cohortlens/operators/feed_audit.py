"""Audits of the landing feed: export files delivered twice, and how late files arrive.

Copies are found by a per-file fingerprint (line count and two order-free 64-bit hash combinations of
(line_no, decoded text)), which is a partial aggregate and needs no file to fit in one task. Every candidate is
then confirmed line by line with a join against its original, so a hash collision can never mark a file as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_invoice_ts
from cohortlens.sources.feed import decoded_lines, parsed_lines


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: arrived_at, n_lines and two fingerprints of its decoded lines."""
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("fp1"),
        F.bit_xor(F.xxhash64("text", "line_no", F.lit("copy-check"))).alias("fp2"),
    )


def confirm_copies(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep (file_name, first_file_name) pairs whose files agree at every line_no; pairs carry n_lines."""
    copy_lines = lines.select("file_name", "line_no", "text")
    orig_lines = lines.select(F.col("file_name").alias("first_file_name"), "line_no", F.col("text").alias("orig_text"))
    matched = (
        pairs.select("file_name", "first_file_name", "n_lines")
        .join(copy_lines, "file_name")
        .join(orig_lines, ["first_file_name", "line_no"])
        .groupBy("file_name", "first_file_name", "n_lines")
        .agg(F.count_if(F.col("text").eqNullSafe(F.col("orig_text"))).alias("equal_lines"))
    )
    return matched.filter(F.col("equal_lines") == F.col("n_lines")).select("file_name", "first_file_name")


def duplicate_feed_files(feed: DataFrame) -> DataFrame:
    """Files whose decoded lines equal those of an earlier file, with that original's name.

    The original of a set of copies is the file that arrived first, ties broken by the smaller name. Files with
    no copy do not appear.
    """
    lines = decoded_lines(feed).select("file_name", "line_no", "arrived_at", "text")
    prints = file_fingerprints(lines)
    in_set = Window.partitionBy("n_lines", "fp1", "fp2").orderBy("arrived_at", "file_name")
    ranked = prints.withColumn("rank", F.row_number().over(in_set)).withColumn(
        "first_file_name", F.first("file_name").over(in_set)
    )
    candidates = ranked.filter(F.col("rank") > 1)
    confirmed = confirm_copies(candidates, lines)
    return confirmed.join(prints.select("file_name", "arrived_at"), "file_name").select("file_name", "first_file_name", "arrived_at")


def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Per file: arrival, loadable rows, earliest and latest parsed sale, and minutes from the latest to arrival.

    lag_minutes is rounded down and can be negative; wall-clock values are compared without a time zone.
    """
    ok = F.col("reason").isNull()
    # The parse is projected once per line, ahead of the aggregate, rather than repeated inside min and max.
    lines = parsed_lines(feed).select(
        "file_name", "arrived_at", ok.alias("ok"), parse_invoice_ts(F.when(ok, F.col("invoice_date"))).alias("ts")
    )
    per_file = lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count_if("ok").alias("data_rows"),
        F.min("ts").alias("first_invoice_ts"),
        F.max("ts").alias("last_invoice_ts"),
    )
    # Files holding only a header or blank lines have no parsed line; they still get a row.
    files = feed.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    merged = files.join(per_file.drop("arrived_at"), "file_name", "left")
    secs = F.timestamp_diff("SECOND", F.col("last_invoice_ts"), F.col("arrived_at"))
    lag = ((secs - F.pmod(secs, F.lit(60))) / 60).cast("bigint")
    return merged.select(
        "file_name",
        "arrived_at",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        "first_invoice_ts",
        "last_invoice_ts",
        lag.alias("lag_minutes"),
    )
