"""Reading the input tables.

Every table lives as ``{base_dir}/{name}.parquet``. Readers return lazy
DataFrames; column pruning and filters reach the Parquet scan through
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Replace NaN by NULL in floating columns (NaN compares greater than any number)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (cols or df.columns) if c in floating]
    if not targets:
        return df
    return df.select(*[
        F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def ntz_to_timestamp(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps to session-zone timestamps (UTC in this library)."""
    return df.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ])
