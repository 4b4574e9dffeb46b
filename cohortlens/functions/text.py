"""Text predicates with the byte semantics the reports need.

Lengths are UTF-8 bytes (`octet_length`), so an accented letter counts two. Comparisons and grouping are on exact
bytes; only the explicit case-insensitive helpers ignore case.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_len(c: Column | str) -> Column:
    """UTF-8 byte length as INT; NULL for NULL."""
    return F.octet_length(F.col(c) if isinstance(c, str) else c).cast("int")


def starts_with_ci(c: Column, prefix: str) -> Column:
    """True when c begins with prefix, case ignored; NULL never matches."""
    return F.coalesce(F.lower(c).startswith(prefix.lower()), F.lit(False))


def contains_ci(c: Column, text: str) -> Column:
    """True when c contains text anywhere, case ignored; NULL never matches."""
    return F.coalesce(F.lower(c).contains(text.lower()), F.lit(False))


def null_if_in(c: Column, values: Iterable[str]) -> Column:
    """c, or NULL when it equals one of `values` exactly."""
    vals = list(values)
    return F.when(~c.isin(*vals) | c.isNull(), c)
