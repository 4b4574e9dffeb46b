"""Evaluating an expensive expression once per row, whatever reads it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(**columns: Column) -> Column:
    """The given expressions as columns of one generated row per input row, each evaluated exactly once.

    The optimizer otherwise inlines a computed column into every expression and pushed-down filter that reads it,
    so a parse read by a filter and a projection, or a split read once per field, runs several times per row.
    Columns produced by a generator are never inlined: what reads them reads the stored value. Filters on the
    other columns still pass below the generator to the scan. Use it in a select; the names become the columns.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
