"""Exact percentiles with linear interpolation, computed without gathering a group.

Spark's exact ``percentile`` aggregate merges the value counts of a group in
one task: for a whole column, or for a key holding a third of the rows, that
task holds every distinct value. Here values are counted (partial
aggregation), their cumulative counts come from the skew-safe
``running_aggregates`` (range slices), and only the rows whose rank range
holds a wanted order statistic are kept: at most two per percentile and key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import running_aggregates


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float], weight: str | None = None) -> DataFrame:
    """(keys..., values): percentiles of ``value`` per key in the order of ``probs`` (NULLs ignored).

    A row counts as often as ``weight`` says, or once.

    Linear interpolation between order statistics, as numpy's default and
    SQL ``quantile_cont``: index q (n - 1), value at floor plus the fraction
    of the step to the value at ceil.
    """
    def interpolated(n):
        return [(n - 1) * F.lit(float(q)) for q in probs]

    found = _order_statistics(df, keys, value, interpolated, weight)
    return found.select(*keys, F.transform("found", lambda f: f["low"] + f["part"] * (f["high"] - f["low"])).alias("values"))


def section_bounds(df: DataFrame, keys: list[str], value: str, sections: int) -> DataFrame:
    """(keys..., size, first, last): values at i (n - 1) / ``sections`` of the sorted ones, for i = 0 .. ``sections``.

    ``first`` has the value at that place rounded up, ``last`` rounded down, ``size`` is n.
    """
    found = _order_statistics(df, keys, value, lambda n: [(n - 1) * F.lit(i) / F.lit(sections) for i in range(sections + 1)])
    return found.select(*keys, "size", F.col("found.high").alias("first"), F.col("found.low").alias("last"))


def _order_statistics(df: DataFrame, keys: list[str], value: str, places, weight: str | None = None) -> DataFrame:
    """(keys..., size, found): for each of ``places(n)``, 0-based, the values ``low`` and ``high`` around it and the
    ``part`` of the way between them."""
    keys = list(keys)
    work_keys = keys or ["_all"]
    x = F.col(value).cast("double")
    times = F.col(weight) if weight else F.lit(1)
    src = df.select(*keys, x.alias("_x"), times.cast("long").alias("_times")).where(F.col("_x").isNotNull())
    if not keys:
        src = src.withColumn("_all", F.lit(0))
    counts = src.groupBy(*work_keys, "_x").agg(F.sum("_times").alias("_c"))
    ranked = running_aggregates(counts, work_keys, ["_x"], sums=["_c"], pos_col="_vpos", total="_c")
    first, last = F.col("run_sum__c") - F.col("_c"), F.col("run_sum__c") - 1  # 0-based ranks held by the value
    indexes = places(F.col("total__c"))
    held = [[(first <= rank) & (rank <= last) for rank in (F.floor(idx), F.ceil(idx))] for idx in indexes]
    # Only values at a wanted rank are grouped, and all places of a key together.
    hits = ranked.where(reduce(or_, [holds for pair in held for holds in pair])).groupBy(*work_keys).agg(
        F.first("total__c").alias("total__c"),
        *[F.max(F.when(holds, F.col("_x"))).alias(f"_{end}{i}") for i, pair in enumerate(held) for end, holds in zip(("low", "high"), pair)])
    out = hits.select(*work_keys, F.col("total__c").alias("size"), F.array(*[
        F.struct(F.col(f"_low{i}").alias("low"), F.col(f"_high{i}").alias("high"), (idx - F.floor(idx)).alias("part"))
        for i, idx in enumerate(indexes)]).alias("found"))
    return out.drop("_all") if not keys else out
