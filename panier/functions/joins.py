"""Join helpers: skew-safe lookups and small tables sent to every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_null_key(key: Column | str, spread: Column | str) -> Column:
    """A join key in which a NULL is replaced by a per-row value that no real
    key can equal (a NUL character before the row's `spread` value).

    Rows with a NULL key never match an equi-join, yet a hash shuffle on the
    raw key would send all of them to one task. With this key they spread
    over all tasks and still find no match, in the same pass as the others.
    """
    k = F.col(key) if isinstance(key, str) else key
    sp = F.col(spread) if isinstance(spread, str) else spread
    return F.coalesce(k, F.concat(F.lit("\u0000"), sp.cast("string")))


# About 80 bytes each in an executor's memory.
BROADCAST_ROWS = 4_000_000


def broadcast_if_few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """`rows`, to be sent whole to every executor if there are at most `most`,
    so that the large side of a join stays where it is. Spark would decide by
    the size of their files, whose limit is a few MB by default. More rows are
    left to Spark. Counts the rows at once."""
    return F.broadcast(rows) if rows.count() <= most else rows
