"""Column-wise imputation and scaling fitted with one aggregation.

The fitted statistics are one row (a few numbers per feature); applying them
is a projection with literals, so the data is read once to fit and once to
transform, with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_stats(df: DataFrame, features: list[str]) -> dict[str, dict[str, float]]:
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std"),
                 F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    row = df.agg(*aggs).first()
    return {f: {k: row[f"{f}__{k}"] for k in ("mean", "std", "min", "max")} for f in features}


def impute_mean(df: DataFrame, id_col: str, features: list[str], stats=None, keep: list[str] = ()) -> DataFrame:
    """NULL replaced by the mean; columns in ``keep`` stay as they are."""
    stats = stats or fit_stats(df, features)
    return df.select(id_col, *keep, *[F.coalesce(F.col(f).cast("double"), F.lit(stats[f]["mean"])).alias(f)
                                      for f in features])


def scale_minmax(df: DataFrame, id_col: str, features: list[str], stats=None) -> DataFrame:
    """(x - min)/(max - min); 0 for a constant column; NULL stays NULL."""
    stats = stats or fit_stats(df, features)
    cols = []
    for f in features:
        lo, hi = stats[f]["min"], stats[f]["max"]
        x = F.col(f).cast("double")
        if lo is None or hi == lo:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(f))
        else:
            cols.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(f))
    return df.select(id_col, *cols)


def scale_standard(df: DataFrame, id_col: str, features: list[str], stats=None, keep: list[str] = ()) -> DataFrame:
    """(x - mean)/std with the population std; 0 for a constant column; NULL stays NULL.

    Columns in ``keep`` stay as they are.
    """
    stats = stats or fit_stats(df, features)
    cols = []
    for f in features:
        mu, sd = stats[f]["mean"], stats[f]["std"]
        x = F.col(f).cast("double")
        if mu is None or not sd:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(f))
        else:
            cols.append(((x - F.lit(mu)) / F.lit(sd)).alias(f))
    return df.select(id_col, *keep, *cols)
