"""Column profiles and missing-value rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .quantiles import exact_percentiles

PERCENTILES = [0.01, 0.10, 0.50, 0.75, 0.90, 0.99]
PROFILE_COLUMNS = ["column", "type", "size", "missing", "unique", "mean", "std", "min", "p1", "p10",
                   "p50", "p75", "p90", "p99", "max", "top5", "bottom5"]


def _is_numeric(dt) -> bool:
    return isinstance(dt, T.NumericType)


def _missing(f: T.StructField) -> F.Column:
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def value_counts(df: DataFrame) -> DataFrame:
    """(column, x, text, n): how often each value occurs in each column, missing ones left out.

    ``x`` has numbers as double. ``text`` has all values but floating ones, so
    that large whole numbers stay apart.
    """
    def cell(f):
        value = F.when(~_missing(f), F.col(f.name))
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        return F.struct(F.lit(f.name).alias("column"), (value if _is_numeric(f.dataType) else F.lit(None)).cast("double").alias("x"),
                        (F.lit(None) if floating else value).cast("string").alias("text"))

    cells = df.select(F.explode(F.array(*map(cell, df.schema.fields))).alias("cell")).select("cell.*")
    return cells.where("x IS NOT NULL OR text IS NOT NULL").groupBy("column", "x", "text").agg(F.count("*").alias("n"))


def profile(df: DataFrame, top: int = 5) -> DataFrame:
    """One row per column: type, size, missing share, distinct count, then moments and
    percentiles (numeric) or the most and least frequent levels as 'value:share' (string).

    Moments take one pass over the rows; all else is read off the value counts.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__size")]
    for f in fields:
        aggs.append(F.count_if(_missing(f)).alias(f"{f.name}__miss"))
        if _is_numeric(f.dataType):
            x = F.when(~_missing(f), F.col(f.name)).cast("double")
            aggs += [F.avg(x).alias(f"{f.name}__mean"), F.stddev_samp(x).alias(f"{f.name}__std"),
                     F.min(x).alias(f"{f.name}__min"), F.max(x).alias(f"{f.name}__max")]
    row = df.agg(*aggs).first()
    size = row["__size"]

    counts = cut_lineage(value_counts(df))
    unique = {r["column"]: r["count"] for r in counts.groupBy("column").count().collect()}
    percentiles = {r["column"]: r["values"] for r in exact_percentiles(counts, ["column"], "x", PERCENTILES, "n").collect()}
    base = []
    for f in fields:
        stats = [None] * (len(PERCENTILES) + 4)
        if _is_numeric(f.dataType):
            stats = [row[f"{f.name}__mean"], row[f"{f.name}__std"], row[f"{f.name}__min"],
                     *percentiles.get(f.name, [None] * len(PERCENTILES)), row[f"{f.name}__max"]]
        base.append((f.name, f.dataType.simpleString(), size, (row[f"{f.name}__miss"] / size) if size else None,
                     unique.get(f.name, 0), *stats))
    schema = ("column string, type string, size bigint, missing double, unique bigint, mean double, "
              "std double, min double, p1 double, p10 double, p50 double, p75 double, p90 double, "
              "p99 double, max double")
    texts = counts.where(F.col("column").isin([f.name for f in fields if isinstance(f.dataType, T.StringType)]))
    out = spark.createDataFrame(base, schema)
    for name, order in ((f"top{top}", F.desc("n")), (f"bottom{top}", F.asc("n"))):
        out = out.join(_first_levels(texts, order, size, top).withColumnRenamed("levels", name), "column", "left")
    return out.select(*PROFILE_COLUMNS)


def _first_levels(counts: DataFrame, order: F.Column, size: int, top: int) -> DataFrame:
    """(column, levels): the first ``top`` values in ``order``, ties by value, as 'value:share'.

    A limit on the row number keeps all but the first rows of each task out of
    the shuffle.
    """
    first = counts.withColumn("place", F.row_number().over(Window.partitionBy("column").orderBy(order, "text"))).where(
        F.col("place") <= top)
    level = F.format_string("%s:%.6f", F.col("text"), F.col("n") / F.lit(size))
    return first.groupBy("column").agg(F.array_sort(F.collect_list(F.struct("place", level.alias("level"))))["level"].alias("levels"))


def missing_rate_by_month(df: DataFrame, features: list[str], month: str = "month") -> DataFrame:
    """(feature, month, miss_rate, miss_rate_std) with NaN counted as NULL; NULL months left out."""
    fields = {f.name: f for f in df.schema.fields}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _missing(fields[c]).alias("m"))
                                for c in features]))
    long = df.where(F.col(month).isNotNull()).select(month, cells.alias("_c")).select(
        month, "_c.feature", "_c.m")
    rates = long.groupBy("feature", month).agg(F.avg(F.col("m").cast("double")).alias("miss_rate"))
    w = Window.partitionBy("feature")
    return rates.select("feature", month, "miss_rate", F.stddev_samp("miss_rate").over(w).alias("miss_rate_std"))
