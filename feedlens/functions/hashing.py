"""Deterministic hashes that depend only on their arguments, not on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses the hash of each argument as the seed for the
# next. This value hashes to 0, so the argument after it is hashed with the standard seed 0.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(id_col: Column, num_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of an id's 8 little-endian bytes, modulo ``num_buckets``.

    The buckets match those of any other system that uses the standard algorithm.
    """
    signed = F.xxhash64(F.lit(_ZERO_HASH_PREIMAGE), id_col.cast("long"))
    wraparound = F.when(signed < 0, 2**64 % num_buckets).otherwise(0)
    return F.when(
        id_col.isNotNull(), (F.pmod(signed, num_buckets) + wraparound) % num_buckets
    )


def random_key(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit value determined by ``seed`` and ``keys``.

    Unlike ``rand``, it gives the same value when a task is retried after executor loss.
    """
    return F.xxhash64(F.lit(seed).cast("long"), *keys)
