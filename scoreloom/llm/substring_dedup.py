"""Removal of passages that repeat earlier text.

Every window of consecutive words gets a Rabin-Karp hash. A window is removed
if the same words also start earlier in the corpus: in a document with a
smaller doc_id, or earlier in the same document. Overlapping windows merge into
maximal intervals of words.

The hashes outweigh the texts, so they travel packed: a task sorts out the
repeats among its own windows first and sends one entry per distinct window to
the bucket that its hash falls in. The buckets report repeats back per document.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from ..sources.tables import read_table
from .grouping import may_match
from .rows import packed

WINDOW = 20

# Words whose windows are hashed and compared at once in a task.
CHUNK_WORDS = 600_000

# Texts unpacked at once.
TEXTS = 500

# Most text, on average, whose windows one task compares.
TASK_BYTES = 1 << 25

# Buckets for each shuffle partition; a task holds one bucket at a time.
BUCKETS_PER_PARTITION = 4

BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
BLOBS = "bucket int, hashes binary, ids binary, tags binary, starts binary"


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, byte by byte of equal weight: mostly zeros, which compress well."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def window_hashes(words: np.ndarray, window: int, base: np.uint64) -> np.ndarray:
    """Rabin-Karp hash of every window of ``words`` (word hashes), by joining hashes of half the length."""
    def power(length):
        return np.uint64(pow(int(base), length, 1 << 64))

    total, done, part, length = None, 0, words, 1
    while True:
        if window & length:
            total = part if total is None else (
                part[:len(part) - done] * power(done) + total[length:][:len(part) - done])
            done += length
        if done == window:
            return total
        part, length = part[:-length] * power(length) + part[length:], 2 * length


def _blobs(bucket: np.ndarray, buckets: int, hashes, ids, tags, starts):
    """One row per bucket that has entries; entries keep their order."""
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    rows = []
    for number, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
        if a < b:
            at = order[a:b]
            rows.append((number, hashes[at].tobytes() if hashes is not None else None,
                         _pack(ids[at]), _pack(tags[at]), _pack(starts[at])))
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
        ["bucket", "hashes", "ids", "tags", "starts"])


def _by_document(ids: np.ndarray, tags: np.ndarray, buckets: int) -> np.ndarray:
    mixed = (ids.view(np.uint64) ^ (tags.view(np.uint64) * BASES[0])) * BASES[1]
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _hash_windows(window: int, buckets: int, partitions: int):
    """Task that turns documents into blobs: distinct windows by hash, and own repeats (no hashes) by document."""
    def blobs(docs):
        # Rows with the same key are one document, hashed once.
        docs = sorted({d[:2]: d for d in docs if len(d[2]) >= window}.values(), key=lambda d: d[:2])
        if not docs:
            return
        sizes = np.array([len(d[2]) for d in docs])
        ends = np.cumsum(sizes)
        words = np.concatenate([d[2] for d in docs])
        inside = np.ones(len(words), bool)
        for k in range(1, window):
            inside[ends - k] = False
        inside = inside[:len(words) - window + 1]
        doc = np.repeat(np.arange(len(docs)), sizes)[:len(inside)][inside]
        starts = np.flatnonzero(inside) - (ends - sizes)[doc]
        hashes = window_hashes(words, window, BASES[0])[inside]
        second = window_hashes(words, window, BASES[1])[inside]
        second ^= second >> np.uint64(33)
        bucket = ((second * BASES[0] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        ids, tags = np.array([d[0] for d in docs], np.int64)[doc], np.array([d[1] for d in docs], np.int64)[doc]

        order = np.argsort(hashes, kind="stable")
        repeats = (hashes[order[1:]] == hashes[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
        again = np.zeros(len(hashes), bool)
        again[order[1:][repeats]] = True
        yield _blobs(bucket[~again], buckets, hashes[~again], ids[~again], tags[~again], starts[~again])
        if again.any():
            ids, tags = ids[again], tags[again]
            yield _blobs(_by_document(ids, tags, partitions), partitions, None, ids, tags, starts[again])

    def run(batches):
        docs, held = [], 0
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            for doc_id, tag, text in zip(*[c.to_pylist() for c in part.columns]):
                words = (text or b"").split()
                docs.append((doc_id, tag, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))))
                held += len(words)
                if held >= CHUNK_WORDS:
                    yield from blobs(docs)
                    docs, held = [], 0
        yield from blobs(docs)
    return run


def _buckets(batches):
    """(bucket, its rows) for batches sorted by bucket."""
    held, number = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != number and held:
                yield number, held
                held = []
            number = row["bucket"]
            held.append(row)
    if held:
        yield number, held


def _joined(rows, name):
    return np.concatenate([_unpack(row[name]) for row in rows])


def _find_repeats(partitions: int):
    """Task that finds all but the first place of each window and addresses them to their documents."""
    def addressed(found):
        ids, tags, starts = [np.concatenate(parts) for parts in zip(*found)]
        return _blobs(_by_document(ids, tags, partitions), partitions, None, ids, tags, starts)

    def run(batches):
        found, held = [], 0
        for _, rows in _buckets(batches):
            own = [row for row in rows if row["hashes"] is None]
            if own:
                yield pa.RecordBatch.from_pylist(own, pa.schema(
                    [("bucket", pa.int32()), *[(c, pa.binary()) for c in ("hashes", "ids", "tags", "starts")]]))
            rows = [row for row in rows if row["hashes"] is not None]
            if not rows:
                continue
            hashes = np.concatenate([np.frombuffer(row["hashes"], np.uint64) for row in rows])
            order = np.argsort(hashes)
            same = hashes[order[1:]] == hashes[order[:-1]]
            shared = np.zeros(len(hashes), bool)
            shared[order[1:][same]] = True
            shared[order[:-1][same]] = True
            hashes = hashes[shared]
            ids, tags, starts = [_joined(rows, name)[shared] for name in ("ids", "tags", "starts")]
            order = np.lexsort((starts, tags, ids, hashes))
            # Other tasks may have sent the same place of the same document, for further rows with its key.
            new = np.ones(len(order), bool)
            new[1:] = np.any([np.diff(column[order]) != 0 for column in (hashes, ids, tags, starts)], axis=0)
            order = order[new]
            again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
            again.sort()
            found.append((ids[again], tags[again], starts[again]))
            held += len(again)
            if held >= CHUNK_WORDS:
                yield addressed(found)
                found, held = [], 0
        if held:
            yield addressed(found)
    return run


def _merge_intervals(window: int):
    """Task that merges the repeated windows of each document into maximal intervals of words."""
    def run(batches):
        for _, rows in _buckets(batches):
            ids, tags, starts = [_joined(rows, name) for name in ("ids", "tags", "starts")]
            order = np.lexsort((starts, tags, ids))
            ids, tags, starts = ids[order], tags[order], starts[order]
            new_doc = np.ones(len(ids), bool)
            new_doc[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            opens = new_doc.copy()
            opens[1:] |= starts[1:] > starts[:-1] + window
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(ids)) - 1
            offsets = np.append(np.flatnonzero(new_doc[first]), len(first)).astype(np.int32)
            docs = first[offsets[:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[docs]), pa.array(tags[docs]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts[first])),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts[last] + window))],
                ["key_id", "key_tag", "begins", "ends"])
    return run


def repeated_intervals(rows: DataFrame, text_bytes: int, window: int = WINDOW) -> DataFrame:
    """Intervals of words to remove, for each document that has any.

    ``rows`` are documents with their keys (key_id, key_tag, text), with
    ``text_bytes`` of text in all, which set the number of tasks. Returns
    (key_id, key_tag, begins, ends); an interval covers the words from its begin
    up to, not including, its end.
    """
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_bytes // TASK_BYTES + 1)
    buckets = partitions * BUCKETS_PER_PARTITION

    def gathered(blobs):
        return blobs.repartition(partitions, "bucket").sortWithinPartitions("bucket")

    windows = rows.select("key_id", "key_tag", F.col("text").cast("binary")).mapInArrow(
        _hash_windows(window, buckets, partitions), BLOBS)
    repeats = gathered(windows).mapInArrow(_find_repeats(partitions), BLOBS)
    return gathered(repeats).mapInArrow(
        _merge_intervals(window), "key_id long, key_tag long, begins array<long>, ends array<long>")


def find_repeats(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` (as struct ``row``) that may lose words, with the intervals to remove, and all other rows.

    Documents without doc_id count as the first ones. Rows that repeat a doc_id
    are ordered by a hash of their text; rows that also repeat the text are one
    document, and lose only what another document has earlier. Rows of the first
    part that lose nothing have null intervals.
    """
    unique, text_bytes = docs.select(F.count("*") == F.count_distinct("doc_id"), F.sum(F.octet_length("text").cast("long"))).first()
    rows = packed(docs)
    if unique:
        rows = rows.withColumn("key_tag", F.lit(0).cast("long"))
    keys = ["key_id", "key_tag"]
    found = cut_lineage(repeated_intervals(rows.select(*keys, F.col("row.text").alias("text")), text_bytes or 0, window))
    touched, others = may_match(rows, found, keys)
    return touched.join(found, keys, "left").select("row", "begins", "ends"), others.select("row")


SUMMARY = (T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType())
           .add("kept_sha256", T.StringType()))


@F.pandas_udf(SUMMARY)
def _summary(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for data, first, last in zip(text, begins, ends):
        words = (data or b"").split()
        kept, at = [], 0
        for a, b in zip(first if first is not None else (), last if last is not None else ()):
            kept += words[at:a]
            at = b
        kept += words[at:]
        rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=SUMMARY.names)


@F.pandas_udf(T.StringType())
def _cut(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
    """Text without the words of the intervals; what stays keeps its white space."""
    def cut(data, first, last):
        if first is None:
            return data
        parts = re.split(r"([\x20\x09-\x0D]+)", data)
        skip = 0 if parts[0] else 2
        kept, at = parts[:skip], skip
        for a, b in zip(first, last):
            kept += parts[at:skip + 2 * a]
            at = skip + 2 * b
        return "".join(kept + parts[at:])
    return pd.Series([cut(*x) for x in zip(text, begins, ends)], dtype=object)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat earlier text, and a digest of the words that stay."""
    touched, others = find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    nothing = F.lit(None).cast("array<long>")
    rows = touched.unionByName(others.select("row", nothing.alias("begins"), nothing.alias("ends")))
    summary = _summary(F.col("row.text").cast("binary"), "begins", "ends")
    return rows.select("row.doc_id", summary.alias("s")).select("doc_id", "s.*")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; other columns stay as they are."""
    touched, others = find_repeats(docs)
    text = _cut("row.text", "begins", "ends")
    return touched.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
                          ).unionByName(others.select("row.*"))
