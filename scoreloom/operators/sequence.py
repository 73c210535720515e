"""Ordered, per-key positions and running aggregates that survive a hot key.

A window partitioned by the key alone sends every row of a key to one task;
if one customer holds a third of all rows that task holds a third of the data.
Here rows are range-partitioned on (key, order) instead, so a hot key spans
many slices. Each slice numbers and accumulates its own rows (window on
key + slice). Only the first and the last key of a slice can continue in another
one, so there are at most two offsets per slice; they are broadcast and added.
The slice assignment is materialised once with a reliable checkpoint so that
retries and both branches of the plan see the same slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def running_aggregates(df: DataFrame, keys: list[str], order: list[str],
                       sums: list[str] = (), maxes: list[str] = (), mins: list[str] = (),
                       num_slices: int | None = None, pos_col: str = "pos",
                       size_col: str | None = None, total: str | None = None) -> DataFrame:
    """Add a 0-based ``pos`` per key in ``order`` and inclusive running aggregates.

    For every column ``c`` in ``sums`` adds ``run_sum_{c}``, for every ``c`` in
    ``maxes`` adds ``run_max_{c}``, for every ``c`` in ``mins`` ``run_min_{c}``;
    ``size_col`` (optional) gets the key's row count, and ``total_{c}`` the key's whole sum of c = ``total``, one of
    ``sums`` (optional). ``order`` must make rows of a key unique for positions to be exact.
    Rows with a NULL in ``keys`` are left out.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).repartitionByRange(n, *[F.col(k) for k in keys], *[F.col(o) for o in order])
              .withColumn("_slice", F.spark_partition_id()))
    w_local = (Window.partitionBy(*keys, "_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*",
        (F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)) - 1).alias("_lpos"),
        *[F.sum(c).over(w_local).alias(f"_lsum_{c}") for c in sums],
        *[F.max(c).over(w_local).alias(f"_lmax_{c}") for c in maxes],
        *[F.min(c).over(w_local).alias(f"_lmin_{c}") for c in mins],
        *([F.count(F.lit(1)).over(Window.partitionBy(*keys, "_slice")).alias("_lsize")] if size_col else []),
        *([F.sum(total).over(Window.partitionBy(*keys, "_slice")).alias("_ltotal")] if total else []),
    )
    local = cut_lineage(local)

    per_slice = local.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_ssum_{c}") for c in sums],
        *[F.max(c).alias(f"_smax_{c}") for c in maxes],
        *[F.min(c).alias(f"_smin_{c}") for c in mins],
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_slice.select(
        *keys, "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias("_size"), F.count(F.lit(1)).over(whole).alias("_slices"),
        *([F.sum(f"_ssum_{total}").over(whole).alias("_total")] if total else []),
        *[F.sum(f"_ssum_{c}").over(before).alias(f"_osum_{c}") for c in sums],
        *[F.max(f"_smax_{c}").over(before).alias(f"_omax_{c}") for c in maxes],
        *[F.min(f"_smin_{c}").over(before).alias(f"_omin_{c}") for c in mins],
    ).where("_slices > 1")
    joined = local.join(F.broadcast(offsets), on=[*keys, "_slice"], how="left")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_lpos") + F.coalesce("_off", F.lit(0))).cast("long").alias(pos_col))
    for c in sums:
        # NULL only when nothing so far was non-NULL, as an ordinary running sum
        out_cols.append(F.when(F.col(f"_osum_{c}").isNull(), F.col(f"_lsum_{c}"))
                        .when(F.col(f"_lsum_{c}").isNull(), F.col(f"_osum_{c}"))
                        .otherwise(F.col(f"_osum_{c}") + F.col(f"_lsum_{c}")).alias(f"run_sum_{c}"))
    for c in maxes:
        out_cols.append(F.greatest(F.col(f"_omax_{c}"), F.col(f"_lmax_{c}")).alias(f"run_max_{c}"))
    for c in mins:
        out_cols.append(F.least(F.col(f"_omin_{c}"), F.col(f"_lmin_{c}")).alias(f"run_min_{c}"))
    if size_col:
        out_cols.append(F.coalesce("_size", "_lsize").alias(size_col))
    if total:
        out_cols.append(F.coalesce("_total", "_ltotal").alias(f"total_{total}"))
    return joined.select(*out_cols)
