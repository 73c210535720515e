"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints within two bits of each other differ by at most one bit in their
upper half, or not at all in the lower half. So each fingerprint looks up the
33 values within one bit of its upper half, and its own lower half, in an index
of halves, and the fingerprints found there are compared in full.

Where very many fingerprints share a half, comparing them would be quadratic.
Fingerprints around such crowded entries are instead grouped by every value
within one bit of the whole fingerprint: two of them meet at such a value
exactly if they are within two bits, and one link per meeting is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .components import connected_components
from .grouping import attach_groups
from .rows import drop_documents, text_tag

SHINGLE_WORDS = 3
MAX_BITS = 2

# Entries of the index with more fingerprints than this are crowded.
CROWDED = 50

# Hashes whose bits are counted at once; bounds memory on very long texts.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: bit i is set if more than half of the shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle_words + 1)]
    stops = (ends[shingle_words - 1:] if len(words) > shingle_words else ends[-1:]) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, tag, fingerprint: long) of every row; a text without words, or null, has fingerprint 0."""
    def compute(batches):
        for batch in batches:
            prints = [simhash(text or b"", shingle_words) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             ["doc_id", "tag", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), text_tag(), F.col("text").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, tag long, fingerprint long")


def _flips(bits: range):
    return F.array(*[F.lit(0).cast("long")], *[F.lit((1 << b) - (1 << 64) * (b == 63)) for b in bits])


def _upper(value):
    return F.shiftrightunsigned(value, 32)


def similar_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (distinct fingerprint: long) within two bits of each other."""
    value = F.col("fingerprint")
    lower = value.bitwiseAND(F.lit((1 << 32) - 1))
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(1).alias("half"), _upper(value).alias("entry")),
        F.struct(F.lit(0).alias("half"), lower.alias("entry")))).alias("at")).select("fingerprint", "at.*")
    near_upper = F.transform(_flips(range(32)), lambda flip: F.struct(
        F.lit(1).alias("half"), _upper(value).bitwiseXOR(flip).alias("entry")))
    own_lower = F.array(F.struct(F.lit(0).alias("half"), lower.alias("entry")))
    lookups = prints.select("fingerprint", F.explode(F.concat(near_upper, own_lower)).alias("at"),
                            _upper(value).alias("own")).select("fingerprint", "own", "at.*")

    # An entry that holds only the fingerprint that looks it up gives nothing.
    sizes = halves.groupBy("half", "entry").agg(F.count("*").alias("size"))
    is_own = (F.col("half") == 0) | (F.col("own") == F.col("entry"))
    hits = cut_lineage(lookups.join(sizes, ["half", "entry"]).filter(~is_own | (F.col("size") > 1)).drop("own"))

    found = (hits.filter(F.col("size") <= crowded)
             .join(halves.withColumnRenamed("fingerprint", "other"), ["half", "entry"])
             .filter((F.col("fingerprint") < F.col("other"))
                     & (F.bit_count(value.bitwiseXOR(F.col("other"))) <= MAX_BITS)))
    meeting = (hits.filter(F.col("size") > crowded).select("fingerprint").distinct()
               .select("fingerprint", F.explode(F.transform(_flips(range(64)), value.bitwiseXOR)).alias("meet")))
    first = meeting.groupBy("meet").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
    links = first.filter("a < last").join(meeting, "meet").select("a", F.col("fingerprint").alias("b"))
    return found.select(value.alias("a"), F.col("other").alias("b")).unionByName(links.filter("a <> b")).distinct()


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Component of every document under links between fingerprints at most two bits apart.

    Returns one row per row of ``docs``: (doc_id, tag, fingerprint, component_id,
    kept). ``component_id`` is the smallest doc_id that links lead to, and that
    document is the one kept. Documents without doc_id are kept only where no
    other document of their component has one.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "tag")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min(first).alias("first"), F.count("*").alias("size")))
    labels = connected_components(similar_fingerprints(prints.select("fingerprint")))
    labelled = cut_lineage(prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                           .withColumn("label", F.coalesce("label", "fingerprint")))
    components = cut_lineage(labelled.groupBy("label").agg(F.min("first").alias("root"), F.count("*").alias("prints")))
    roots = cut_lineage(attach_groups(labelled.select("fingerprint", "size", "label"), components, "label", "prints")
                        .select("fingerprint", "size", "root"))
    kept = F.col("doc_id").eqNullSafe(F.col("root.doc_id")) & (F.col("tag") == F.col("root.tag"))
    return attach_groups(rows, roots, "fingerprint", "size").select(
        "doc_id", "tag", "fingerprint", F.col("root.doc_id").alias("component_id"), kept.alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return find_near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates, columns unchanged."""
    return drop_documents(docs, find_near_copies(docs).filter("not kept").select("doc_id", "tag").distinct())
