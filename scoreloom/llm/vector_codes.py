"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assignment and averaging. The nearest entry is
found by Orchard's search: every entry keeps a list of all entries by their
distance from it; a search follows the list of its best entry so far, changes
to the list of each better one, and ends at the first entry more than twice as
far from the best one as the point is, since no later one can be nearer.

All arithmetic is on integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import lookup_join
from ..session import cut_lineage
from ..sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6

# Components are multiplied by this and rounded down.
SCALE = 4096

# Largest size of a rounded component: squared distances then fit in 64 bits.
LARGEST = 1 << 26

# Vectors searched at once; bounds memory.
BLOCK = 1 << 13


def _rounded(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, cells): vectors without null, NaN or infinite components, as rounded integers.

    A vector of another length than the first one (by vec_id) is left out too.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", _rounded(F.col(vector)).alias("cells"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "cells").first()
    return kept.filter(F.size("cells") == (len(first.cells) if first else 0))


def _cut(cells: np.ndarray, parts: int) -> np.ndarray:
    """(part, row, component) of (row, component); zeros fill up the last part."""
    width = -(-cells.shape[1] // parts)
    filled = np.zeros((len(cells), parts * width), np.int64)
    filled[:, :cells.shape[1]] = cells
    return filled.reshape(len(cells), parts, width).transpose(1, 0, 2)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each point, the lowest of equally near ones, and its squared distance."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    at = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    while len(active):
        entry = lists[best[active], at[active]]
        near = gaps[best[active], entry] <= 4 * distance[active]
        active, entry = active[near], entry[near]
        at[active] += 1
        new = ~visited[active, entry]
        rows, entry = active[new], entry[new]
        visited[rows, entry] = True
        found = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], at[rows] = entry[better], found[better], 0
        active = active[at[active] < len(entries)]
    return best, distance


def _blocks(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            cells = part.column(part.schema.get_field_index("cells")).flatten().to_numpy()
            yield part, cells.reshape(part.num_rows, len(cells) // part.num_rows)


def fit_codebooks(cells: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of the integer vectors in ``cells``, which is read once a round.

    Entries start as the vectors with the smallest ids, fewer where there are
    fewer vectors. Each partition sums its parts by entry; only these sums, as
    many as the codebooks have components, reach the driver.
    """
    first = cells.orderBy(F.asc_nulls_last("vec_id"), "cells").limit(entries).collect()
    books = _cut(np.array([row.cells for row in first], np.int64).reshape(len(first), len(first[0].cells) if first else 0), parts)
    if not books.size:
        return books

    def sums(batches):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for _, block in _blocks(batches):
            for part, points in enumerate(_cut(block, parts)):
                chosen, _ = nearest_entries(points, books[part])
                np.add.at(totals[part], chosen, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["place", "total"])

    for _ in range(rounds):
        rows = cells.select("cells").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, total in rows:
            totals.flat[place] = total
        counts = totals[:, :, -1:]
        books = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode(cells: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): entry numbers in part order, two hex digits each, and the squared distance."""
    def codes(batches):
        for part, block in _blocks(batches):
            chosen, distances = zip(*[nearest_entries(points, book) for points, book in zip(_cut(block, len(books)), books)])
            digits = np.stack(chosen, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([row.tobytes().hex() for row in digits]),
                 pa.array(np.sum(distances, axis=0))], ["vec_id", "label", "code", "error"])

    label = cells.schema["label"].dataType.simpleString()
    return cells.mapInArrow(codes, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
    """Codes of all usable ``vectors`` (vec_id, embedding, label), and the codebooks to read them with.

    Rows that repeat a vec_id are coded one by one. At most 256 entries.
    """
    cells = usable_vectors(vectors)
    books = fit_codebooks(cells, parts, entries, rounds)
    return encode(cells, books), books


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that ``code`` stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    coded = cut_lineage(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(coded, by_label, ["label"], spread_by=["vec_id"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
