"""Exact deduplication against a history indexed by minimal perfect hashing.

Known texts are kept as an index in shards. A shard maps each of its distinct
digests to a slot of its own without storing keys in the hash function; the
slot holds the whole digest, the locator of the document that stays and the
number of copies. A new batch is reduced to its distinct digests, each of which
is looked up and compared byte by byte: members join their group, the others
form groups among themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .grouping import attach_groups
from .rows import drop_documents, text_tag

# Distinct digests that one shard of the index holds on average.
SHARD_KEYS = 20_000

GROUPS = "digest binary, keep_id long, keep_tag long, group_size long"
INDEX = ("shard long, sizes array<long>, levels array<binary>,"
         " slots array<struct<digest: binary, keep_id: long, keep_tag: long, group_size: long>>")
SLOT = [("digest", pa.binary()), ("keep_id", pa.int64()), ("keep_tag", pa.int64()), ("group_size", pa.int64())]


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, digest) of every document: SHA-256 of the text with A-Z lower-cased, null as empty.

    A row that repeats both doc_id and text is the same document and is
    returned once; ``tag`` tells rows apart that share a doc_id only.
    """
    def digest(batches):
        for batch in batches:
            texts = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([hashlib.sha256((t or b"").lower()).digest() for t in texts], pa.binary())],
                ["doc_id", "tag", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), text_tag(), F.col("text").cast("binary"))
    return rows.mapInArrow(digest, "doc_id long, tag long, digest binary").distinct()


def _slots(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot below ``size`` for each digest, by a different hash function on each level."""
    mixed = words[:, 0] ^ (words[:, 1] * np.uint64(2 * level + 1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Minimal perfect hash of distinct digests (n x 4 words): one bit table per level.

    A digest is placed on the first level where no other lands on its slot; its
    number is the count of bits set before that slot.
    """
    levels, left = [], digests
    while len(left):
        size = len(left) * 3 // 2 + 1
        slots = _slots(left, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[slots]]
    return levels


def hash_numbers(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Number of each digest; one that was not in the built set gets any number, or -1."""
    found, base = np.full(len(digests), -1), 0
    for level, bits in enumerate(levels):
        slots = _slots(digests, level, len(bits))
        hit = (found < 0) & bits[slots]
        found[hit] = base + np.cumsum(bits)[slots[hit]] - 1
        base += int(bits.sum())
    return found


def _words(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _distinct(keys: DataFrame, shards: int) -> DataFrame:
    """One row per digest: locator (largest doc_id, then tag) of the document that stays, and number of copies."""
    return (keys.groupBy("digest").agg(F.max(F.struct("doc_id", "tag")).alias("keep"), F.count("*").alias("group_size"))
            .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.tag").alias("keep_tag"), "group_size",
                    F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")))


def build_index(keys: DataFrame, shards: int) -> DataFrame:
    """Index of the distinct digests of ``keys`` (doc_id, tag, digest), one row per shard.

    ``levels`` are the packed bit tables of the hash function and ``sizes`` their
    lengths; ``slots`` hold digest, locator and number of copies in slot order.
    """
    def build(table: pa.Table) -> pa.Table:
        digests = _words(table["digest"])
        levels = build_hash(digests)
        order = pa.array(np.argsort(hash_numbers(levels, digests)))
        return pa.table({
            "shard": table["shard"][:1],
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
            "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
            "slots": pa.array([table.select([name for name, _ in SLOT]).take(order).to_pylist()],
                              pa.list_(pa.struct(SLOT)))})

    return _distinct(keys, shards).groupBy("shard").applyInArrow(build, INDEX)


def merge_batch(index: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """Groups of equal texts over the indexed history and the batch ``keys`` (doc_id, tag, digest).

    Returns one row per distinct digest: the locator of the document with the
    group's largest doc_id, which stays, and the group's size. Documents without
    doc_id lose to all others.
    """
    def rank(entry):
        return entry["keep_id"] is not None, entry["keep_id"] or 0, entry["keep_tag"]

    def merge(known: pa.Table, batch: pa.Table) -> pa.Table:
        new = batch.select([name for name, _ in SLOT]).to_pylist()
        groups = []
        if known.num_rows:
            shard = known.to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                      for bits, size in zip(shard["levels"], shard["sizes"])]
            groups = shard["slots"]
            for entry, number in zip(new, hash_numbers(levels, _words(batch["digest"]))):
                slot = groups[number] if number >= 0 else None
                if slot and slot["digest"] == entry["digest"]:
                    entry["digest"] = None
                    slot["group_size"] += entry["group_size"]
                    if rank(entry) > rank(slot):
                        slot.update(keep_id=entry["keep_id"], keep_tag=entry["keep_tag"])
        return pa.Table.from_pylist(groups + [entry for entry in new if entry["digest"]], pa.schema(SLOT))

    return index.groupBy("shard").cogroup(_distinct(keys, shards).groupBy("shard")).applyInArrow(merge, GROUPS)


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document: which document of its group of equal texts stays, and the group's size.

    The half of the corpus with the smaller ids is the indexed history, the rest
    is merged into it as a batch. Returns (doc_id, tag, digest, keep_id,
    group_size, kept). Documents without doc_id belong to the batch.
    """
    keys = cut_lineage(text_digests(docs))
    n, low, high = keys.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    shards = n // SHARD_KEYS + 1
    is_known = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    index = build_index(keys.filter(is_known), shards)
    groups = cut_lineage(merge_batch(index, keys.filter(~is_known), shards))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("tag") == F.col("keep_tag"))
    return attach_groups(keys, groups, "digest", "group_size").select(
        "doc_id", "tag", "digest", "keep_id", "group_size", stays.alias("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return find_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged."""
    return drop_documents(docs, find_copies(docs).filter("not kept"))
