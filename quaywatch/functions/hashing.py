"""Surrogate keys and deterministic pseudorandom values.

Each random value is a hash of the seed, a salt and the row key. Unlike `rand`, it is stable across
file layouts and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, md5, pmod, xxhash64

_DOUBLE_STEPS = 2**53


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 hex digest of `natural_key`, or null if it is null."""
    return md5(natural_key)


def uniform_integer(
    seed: int, salt: str, key: Column, low: int, high: Column | int
) -> Column:
    """Return a uniformly distributed integer from `low` to `high`, inclusive."""
    return pmod(xxhash64(lit(f"{seed}:{salt}"), key), high - low + 1) + low


def uniform_fraction(seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return uniform_integer(seed, salt, key, 0, _DOUBLE_STEPS - 1) / _DOUBLE_STEPS
