"""Repeatable pseudo-random numbers from keys.

``rand()`` and ``sample()`` depend on partitioning, so a split or a draw would change
when the cluster changes. Instead every draw is a function of a key: the first eight
hex digits of ``md5('<seed>:<text>')`` read as an integer and divided by 2^32. Any SQL
engine can compute the same value, and it does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix_int(text: Column, seed: int | str = 42) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:' + text)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(text: Column, seed: int | str = 42) -> Column:
    """Uniform value in [0, 1) derived from ``text`` and ``seed``."""
    return md5_prefix_int(text, seed).cast("double") / F.lit(TWO_POW_32)


def hash_fold(text: Column, k: int, seed: int | str = 42) -> Column:
    """Fold id in 0..k-1 with equal probability."""
    return F.pmod(md5_prefix_int(text, seed), F.lit(k)).cast("int")
