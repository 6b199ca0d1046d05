"""Deterministic pseudorandom numbers hashed from row values, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def uniform_draw(key_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniform value in [0, 1), stable across runs, partitioning and task retries.

    Different salts give independent values. Use one per purpose so that sampling doesn't bias a later split.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_columns)
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)
