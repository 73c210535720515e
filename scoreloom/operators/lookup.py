"""Applying fitted mapping tables (level -> code) to large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import salted_join

# A mapping table is broadcast only when its row count is at most this.
BROADCAST_MAX_ROWS = 200_000


def lookup_join(big: DataFrame, mapping: DataFrame, keys: list[str], spread_by: list[str],
                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join ``mapping`` (one row per key) onto ``big``.

    Keys are compared NULL-safe (a NULL level is a level). The mapping is
    counted first: a small one is broadcast (no shuffle of ``big``); a large
    one is joined with salting, because a frequent level is a hot key.
    """
    renamed = mapping
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_m_{k}")
    cond = [big[k].eqNullSafe(renamed[f"_m_{k}"]) for k in keys]
    if mapping.count() <= max_broadcast_rows:
        joined = big.join(F.broadcast(renamed), on=cond, how="left")
        return joined.drop(*[f"_m_{k}" for k in keys])
    # salted path: NULL-safe keys become explicit flags so the equi-join can hash them
    null_flags_big = big.select("*", *[F.col(k).isNull().alias(f"_n_{k}") for k in keys])
    null_flags_map = renamed.select("*", *[F.col(f"_m_{k}").isNull().alias(f"_n_{k}") for k in keys])
    for k in keys:
        null_flags_big = null_flags_big.withColumn(f"_j_{k}", F.coalesce(F.col(k).cast("string"), F.lit("")))
        null_flags_map = null_flags_map.withColumn(f"_j_{k}", F.coalesce(F.col(f"_m_{k}").cast("string"), F.lit("")))
    jkeys = [f"_j_{k}" for k in keys] + [f"_n_{k}" for k in keys]
    joined = salted_join(null_flags_big, null_flags_map.drop(*[f"_m_{k}" for k in keys]), jkeys,
                         spread_by=spread_by, how="left")
    return joined.drop(*jkeys)
