"""Discrete Fourier transform of many series, however long one of them is.

A series that fits in a task is transformed there. A longer one becomes a
convolution of power-of-two length (chirp transform), whose transforms split
into about the square root of that length independent groups, twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Longest series that one task transforms whole: 16 MB as complex numbers.
LONGEST_WHOLE = 1 << 20


def _padded(n: int) -> tuple[int, int]:
    """Rows and columns of a grid with a power of two of cells, at least 2n - 1."""
    bits = max(2, (2 * n - 2).bit_length())
    return 1 << (bits + 1) // 2, 1 << bits // 2


def _bits():
    """Number of cells of that grid as a power of two, as a Spark expression."""
    return F.greatest(F.lit(2), F.length(F.bin(2 * F.col("n") - 2)))


def _power_of_two_fft(values: DataFrame, keys: list[str], inverse: bool = False) -> DataFrame:
    """Transform of each series (keys, n, t, re, im) over its padded length; missing places are 0."""
    sign = -1 if inverse else 1
    schema = f"{values.select(*keys).schema.simpleString()[7:-1].replace(':', ' ')}, n bigint, t bigint, re double, im double"

    def dense(group: pd.DataFrame, places: np.ndarray, size: int) -> np.ndarray:
        line = np.zeros(size, complex)
        line[places] = group["re"].to_numpy() + sign * 1j * group["im"].to_numpy()
        return np.fft.fft(line)

    def result(group: pd.DataFrame, t: np.ndarray, line: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({**{k: group[k].iloc[0] for k in keys}, "n": group["n"].iloc[0], "t": t,
                             "re": line.real, "im": sign * line.imag})

    def columns(group: pd.DataFrame) -> pd.DataFrame:
        rows, cols = _padded(int(group["n"].iloc[0]))
        column = int(group["t"].iloc[0]) % cols
        k = np.arange(rows)
        line = dense(group, group["t"].to_numpy() // cols, rows) * np.exp(-2j * np.pi * column * k / (rows * cols))
        return result(group, k * cols + column, line)

    def lines(group: pd.DataFrame) -> pd.DataFrame:
        rows, cols = _padded(int(group["n"].iloc[0]))
        row = int(group["t"].iloc[0]) // cols
        line = dense(group, group["t"].to_numpy() % cols, cols)
        return result(group, row + rows * np.arange(cols), line / (rows * cols if inverse else 1))

    cols = F.pow(F.lit(2.0), F.floor(_bits() / 2)).cast("bigint")
    first = values.groupBy(*keys, (F.col("t") % cols).alias("line")).applyInPandas(columns, schema)
    return first.groupBy(*keys, F.floor(F.col("t") / cols).alias("line")).applyInPandas(lines, schema)


def _long_spectrum(series: DataFrame, keys: list[str]) -> DataFrame:
    """Chirp transform: X_k = w_k * sum over t of (x_t w_t) / w_(k - t), with w_t = exp(-pi i t^2 / n)."""
    angle = np.pi * F.pmod(F.col("t") * F.col("t"), 2 * F.col("n")) / F.col("n")
    series = series.select(*keys, F.col("n").cast("bigint").alias("n"), F.col("pos").cast("bigint").alias("t"), "x")
    turned = series.select(*keys, "n", "t", (F.col("x") * F.cos(angle)).alias("re"), (-F.col("x") * F.sin(angle)).alias("im"))
    chirp = series.select(*keys, "n", "t", F.cos(angle).alias("re"), F.sin(angle).alias("im"))
    mirrored = chirp.filter("t > 0").withColumn("t", F.pow(F.lit(2.0), _bits()).cast("bigint") - F.col("t"))
    a = _power_of_two_fft(turned, keys)
    b = _power_of_two_fft(chirp.unionByName(mirrored), keys).select(
        *keys, "t", F.col("re").alias("re2"), F.col("im").alias("im2"))
    product = cut_lineage(a.join(b, [*keys, "t"]).select(
        *keys, "n", "t", (F.col("re") * F.col("re2") - F.col("im") * F.col("im2")).alias("re"),
        (F.col("re") * F.col("im2") + F.col("im") * F.col("re2")).alias("im")))
    summed = _power_of_two_fft(product, keys, inverse=True).filter(F.col("t") <= F.floor(F.col("n") / 2))
    return summed.select(*keys, "n", F.col("t").cast("int").alias("k"),
                         (F.col("re") * F.cos(angle) + F.col("im") * F.sin(angle)).alias("re"),
                         (F.col("im") * F.cos(angle) - F.col("re") * F.sin(angle)).alias("im"))


def spectrum(series: DataFrame, keys: list[str], longest_whole: int = LONGEST_WHOLE) -> DataFrame:
    """(keys, n, k, re, im) for all k up to half the length of each series (keys, n, pos, x); NULL counts as 0."""
    series = series.select(*keys, "n", "pos", F.coalesce(F.col("x").cast("double"), F.lit(0.0)).alias("x"))
    schema = f"{series.select(*keys).schema.simpleString()[7:-1].replace(':', ' ')}, n bigint, k int, re double, im double"

    # Helpers stand here, so that workers can run them without this package.
    def differ(a, b) -> np.ndarray:
        """Whether values at the same place differ; two missing ones don't."""
        missing = pc.xor(pc.is_null(a), pc.is_null(b))
        return pc.or_(missing, pc.fill_null(pc.not_equal(a, b), False)).to_numpy(zero_copy_only=False)

    def series_starts(rows: pa.Table) -> np.ndarray:
        """Rows of a sorted table at which another series begins."""
        changed = np.zeros(rows.num_rows, bool)
        changed[0] = True
        for key in keys:
            column = rows[key].combine_chunks()
            changed[1:] |= differ(column[1:], column[:-1])
        return np.flatnonzero(changed)

    def transform(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        lines = [np.fft.rfft(line) for line in np.split(rows["x"].to_numpy(), starts[1:])]
        sizes, joined = np.array([len(line) for line in lines]), np.concatenate(lines)
        k = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        n = np.repeat(np.diff(np.append(starts, rows.num_rows)), sizes)
        found = rows.select(keys).take(pa.array(np.repeat(starts, sizes)))
        for name, values in (("n", n), ("k", k.astype(np.int32)), ("re", joined.real), ("im", joined.imag)):
            found = found.append_column(name, pa.array(values))
        return found

    def transform_all(batches):
        """Many short series at once; a series that may go on in the next batch waits for it."""
        waiting = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if not any(differ(waiting[0][key][:1], batch[key][-1:]).any() for key in keys):
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            starts = series_starts(table)
            yield from transform(table.slice(0, starts[-1]), starts[:-1]).to_batches()
            waiting = table.slice(starts[-1]).to_batches()
        if waiting:
            table = pa.Table.from_batches(waiting).combine_chunks()
            yield from transform(table, series_starts(table)).to_batches()

    whole = (series.filter(F.col("n") <= longest_whole).select(*keys, "pos", "x").repartition(*keys)
             .sortWithinPartitions(*keys, "pos").mapInArrow(transform_all, schema))
    long = series.filter(F.col("n") > longest_whole)
    return whole if long.isEmpty() else whole.unionByName(_long_spectrum(long, keys))
