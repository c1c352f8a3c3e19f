"""Repeatable randomness drawn from a row's key.

``rand()`` depends on which partition a row is in and where, so a rerun or a retried task can give
a row another value. These depend on the key and the seed alone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def seeded_digest(key: str, seed: int) -> Column:
    """The hex MD5 of ``'<seed>:<key>'``, which any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def hash_bucket(key: str, seed: int, buckets: int) -> Column:
    """A bucket from 0 to ``buckets - 1``, taken from the first eight digits of the seeded digest."""
    leading = F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10)
    return (leading.cast("long") % buckets).cast("int")


def uniform(key: str, seed: int, stream: int = 0) -> Column:
    """A uniform draw from [0, 1). Different seeds or streams give independent draws."""
    bits = F.xxhash64(F.lit(seed), F.lit(stream), key)
    return F.shiftrightunsigned(bits, 64 - MANTISSA_BITS) / float(2**MANTISSA_BITS)


def normal(key: str, seed: int) -> Column:
    """A standard normal draw, by the Box-Muller transform of two uniform ones."""
    radius = F.sqrt(-2 * F.log1p(-uniform(key, seed, stream=1)))
    return radius * F.cos(2 * math.pi * uniform(key, seed, stream=2))
