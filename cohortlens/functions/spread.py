"""Joining lines to a small per-customer table without gathering a large customer in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines of one key that a task takes before the key is dealt over several.
LINES_PER_SHARE = 1_000_000
# Most shares of one key for each shuffle partition; with several, they fill the partitions evenly.
SHARES_PER_PARTITION = 4


def large_keys(lines: DataFrame, key: str, lines_per_share: int = LINES_PER_SHARE) -> DataFrame:
    """Keys with more lines than one task should take, and the number of shares to deal each over (`__n_shares`).

    At most as many keys as the session has shuffle partitions, the largest first: any other key has fewer lines than an
    average partition, so it needs no dealing, and the result is small enough to broadcast whatever the data.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n_lines"))
    largest = counts.filter(F.col("__n_lines") > lines_per_share).orderBy(F.desc("__n_lines"), key).limit(n_partitions)
    n_shares = F.least(F.lit(n_partitions * SHARES_PER_PARTITION), F.ceil(F.col("__n_lines") / lines_per_share))
    return largest.select(key, n_shares.cast("int").alias("__n_shares"))


def join_spread(
    lines: DataFrame, per_key: DataFrame, key: str, deal_by: tuple[str, ...], lines_per_share: int = LINES_PER_SHARE
) -> DataFrame:
    """Join lines to per_key, which has one row per key, dealing the lines of large keys over several tasks.

    The share of a line follows from its own columns deal_by, and the row of a large key is repeated once per share; all
    other keys have one share. A plain join on the key alone sends all lines of a key to one task, and adaptive
    execution does not split it when the other side is an aggregate on that key. Each task looks its lines up in a table of
    its few keys, so the lines are never sorted.
    """
    large = F.broadcast(large_keys(lines, key, lines_per_share))
    n_shares = F.coalesce("__n_shares", F.lit(1))
    dealt = lines.join(large, key, "left").withColumn("__share", F.pmod(F.hash(*deal_by), n_shares)).drop("__n_shares")
    repeated = per_key.join(large, key, "left").withColumn("__share", F.explode(F.sequence(F.lit(0), n_shares - 1)))
    return dealt.join(repeated.drop("__n_shares").hint("shuffle_hash"), [key, "__share"]).drop("__share")
