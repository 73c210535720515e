"""Categorical encoders: fitted level tables applied by (broadcast or salted) joins.

Fit steps return a mapping DataFrame (feature, level, code...) so the fitted
state can be written, read back and applied to new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lookup import lookup_join
from .skew import salted_join

def level_codes_sorted(long: DataFrame) -> DataFrame:
    """(feature, level, code): distinct levels (NULL written 'nan') numbered 0.. in code-point order."""
    levels = long.select("feature", F.coalesce(F.col("level"), F.lit("nan")).alias("level")).distinct()
    w = Window.partitionBy("feature").orderBy("level")
    return levels.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("code"))


def label_encode(long: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Returns (encoded rows (id, feature, level, code), level table)."""
    table = level_codes_sorted(long)
    rows = long.select(id_col, "feature", F.coalesce(F.col("level"), F.lit("nan")).alias("level"))
    return lookup_join(rows, table, ["feature", "level"], spread_by=[id_col, "feature"]), table


def first_seen_codes(train_long: DataFrame, id_col: str) -> DataFrame:
    """(feature, level, code): non-NULL levels numbered from 1 by the smallest id where they occur."""
    first = (train_long.where(F.col("level").isNotNull())
             .groupBy("feature", "level").agg(F.min(id_col).alias("_first")))
    w = Window.partitionBy("feature").orderBy("_first", "level")
    return first.select("feature", "level", F.row_number().over(w).cast("int").alias("code"))


def ordinal_encode(long: DataFrame, table: DataFrame, id_col: str,
                   unknown: int = -1, missing: int = -2) -> DataFrame:
    joined = lookup_join(long, table, ["feature", "level"], spread_by=[id_col, "feature"])
    code = (F.when(F.col("level").isNull(), F.lit(missing))
            .when(F.col("code").isNull(), F.lit(unknown)).otherwise(F.col("code")))
    return joined.select(id_col, "feature", code.cast("int").alias("code"))


def train_levels(train_long: DataFrame, features: list[str], null_as: str | None = None) -> DataFrame:
    """(feature, levels): sorted distinct levels of every feature, an empty array where there are none.

    NULL is left out, or counted as the level ``null_as``.
    """
    level = F.col("level") if null_as is None else F.coalesce(F.col("level"), F.lit(null_as))
    seen = train_long.groupBy("feature").agg(F.array_sort(F.collect_set(level)).alias("levels"))
    every = train_long.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(seen, "feature", "left").select(
        "feature", F.coalesce("levels", F.array().cast("array<string>")).alias("levels"))


def one_hot_named(long: DataFrame, levels: DataFrame, id_col: str) -> DataFrame:
    """(id, feature, indicator, value): '{f}_{level}' per train level, '{f}_-1' unseen, '{f}_nan' NULL.

    ``levels`` has one row per feature, as from ``train_levels``.
    """
    level, feature = F.col("level"), F.col("feature")
    ind = F.concat(
        F.transform("levels", lambda v: F.struct(F.concat(feature, F.lit("_"), v).alias("indicator"),
                                                 F.coalesce(level == v, F.lit(False)).alias("hit"))),
        F.array(F.struct(F.concat(feature, F.lit("_-1")).alias("indicator"),
                         (level.isNotNull() & ~F.coalesce(F.array_contains("levels", level), F.lit(False))).alias("hit")),
                F.struct(F.concat(feature, F.lit("_nan")).alias("indicator"), level.isNull().alias("hit"))))
    return (salted_join(long, levels, ["feature"], spread_by=[id_col]).select(id_col, "feature", F.explode(ind).alias("_i"))
            .select(id_col, "feature", F.col("_i.indicator").alias("indicator"),
                    F.col("_i.hit").cast("int").alias("value")))


def one_hot_sorted(long: DataFrame, levels: DataFrame, id_col: str) -> DataFrame:
    """(id, feature, level, value) for every train level (NULL written 'nan'); unseen rows all 0."""
    level = F.coalesce(F.col("level"), F.lit("nan"))
    ind = F.transform("levels", lambda v: F.struct(v.alias("level"), (level == v).alias("hit")))
    return (salted_join(long, levels, ["feature"], spread_by=[id_col]).select(id_col, "feature", F.explode(ind).alias("_i"))
            .select(id_col, "feature", F.col("_i.level").alias("level"), F.col("_i.hit").cast("int").alias("value")))


def target_fit(train_long: DataFrame, label: str = "y") -> tuple[DataFrame, float]:
    """(feature, level, code) smoothed target means and the prior; n = 1 gives the prior."""
    prior = train_long.agg(F.avg(F.col(label).cast("double"))).first()[0]
    cells = train_long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"),
                                                       F.avg(F.col(label).cast("double")).alias("m"))
    s = 1 / (1 + F.exp(-(F.col("n") - 1)))
    code = F.when(F.col("n") == 1, F.lit(prior)).otherwise(F.lit(prior) * (1 - s) + F.col("m") * s)
    return cells.select("feature", "level", code.alias("code")), prior
