"""Bounded samples of labelled rows, chosen by a hash of their key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How many times the wanted rows pass the filter, so that chance never leaves
# fewer than wanted.
SLACK = 4


def has_low_hash(key: str, wanted: int, size: Column) -> Column:
    """Whether a key's hash is among the lowest of `size` rows, of which about
    `SLACK * wanted` pass. Taking the `wanted` lowest hashes of those gives the
    same rows as taking them of all, while what reaches the last task stays
    small however many tasks read the table."""
    share = F.xxhash64(key) / F.lit(float(1 << 64)) + 0.5
    return share * size <= SLACK * wanted
