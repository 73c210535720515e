"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str],
                buckets: int = SALT_BUCKETS, how: str = "inner") -> DataFrame:
    """Join per-key rows of ``small`` onto the many rows of ``big``.

    ``big`` rows of one key are spread over ``buckets`` salt values by a hash of
    ``spread_by`` (columns that vary inside a key, such as a position), and
    ``small`` is replicated once per salt value. A key with a third of all rows
    is then handled by ``buckets`` tasks instead of one. ``small`` must hold few
    rows per key (for instance one row of per-key statistics).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, on=[*keys, "_salt"], how=how).drop("_salt")
