"""Short stand-ins for whole rows, so that rows can be compared without moving all their text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_BYTES = 16


def row_digest(columns: Sequence[str]) -> Column:
    """Sixteen bytes that are equal for two rows exactly when all the given columns are (NULL equals NULL).

    They are the start of a SHA-256 over the values, each with its length before it; no two different inputs with an equal
    start are known, and among 10^12 rows a chance match has a probability below 10^-14.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, DIGEST_BYTES)
