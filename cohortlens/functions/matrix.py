"""Turning the long (cohort_month, month_index) cell table into a cohort × age matrix."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_ages(
    cells: DataFrame,
    value: str,
    periods: int,
    name: Callable[[int], str],
    empty: Column | None = None,
    key: str = "cohort_month",
) -> DataFrame:
    """One row per cohort, one column per age 0..periods-1 holding `value`.

    The ages are passed to `pivot` explicitly, so the schema is fixed and no job runs to discover them. Cells with
    no row get `empty` (NULL by default). The input is the small cell table, never the line table.
    """
    ages = list(range(periods))
    wide = cells.filter(F.col("month_index") < periods).groupBy(key).pivot("month_index", ages).agg(F.first(value))
    cols = [F.col(key)]
    for k in ages:
        c = F.col(str(k))
        if empty is not None:
            c = F.coalesce(c, empty)
        cols.append(c.alias(name(k)))
    return wide.select(*cols)
