"""Byte-level BPE encoding and decoding with a given rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How texts are split before merging, as published with the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose ids a worker remembers for certain; the same number again from before.
REMEMBERED = 200_000

# Texts encoded at once; bounds the memory that their ids take.
TEXTS = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbouring pair of lowest rank, leftmost first, merges until none has a rank.

    A segment tree over the byte positions holds, at the position where a live
    token starts, the rank of its pair with the next token; the root is the next
    merge. A merge changes three positions, each in logarithmic time.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * n
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def pair(start, end):
        rank = ranks.get(piece[start:end])
        return none if rank is None else rank * n + start

    tree = [none] * size + [pair(at, at + 2) for at in range(n - 1)] + [none] * (size - n + 1)
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < none:
        at = tree[1] % n
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changes = [(gone, none), (at, pair(at, after[end]) if end < n else none)]
        if at:
            changes.append((before[at], pair(before[at], end)))
        for leaf, low in changes:
            node = size + leaf
            while tree[node] != low:
                tree[node] = low
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < low:
                    low = other
                node >>= 1
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Codec:
    """Encodes texts and decodes ids; remembers the ids of frequent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = _PieceIds(ranks)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, regex.findall(SPLIT, text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _PieceIds(dict):
    """Ids of pieces, merged when first asked for. When full, pieces not asked for since it was last full go."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or tuple(merge_piece(piece.encode(), self.ranks))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def __reduce__(self):
        return _PieceIds, (self.ranks,)


def encode_texts(docs: DataFrame, rank_file: str, describe=None, fields: str = "ids array<int>") -> DataFrame:
    """doc_id and token ids of every row's whole text; none for an empty or null one.

    ``describe(codec, text, ids)`` may return other values, for the columns named
    in ``fields``, where the ids themselves aren't needed. The rank file is read
    here and sent to the tasks; its size is that of the vocabulary. A worker
    keeps the codec, and what it remembers, from task to task.
    """
    # Plain values only: workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(rank_file)})
    describe = describe or (lambda codec, text, ids: (ids,))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def encode(batches):
        kept = shared.value
        if "codec" not in kept:
            kept["codec"] = Codec(kept["ranks"])
        codec = kept["codec"]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                rows = [describe(codec, text or "", codec.encode(text or "")) for text in part.column(1).to_pylist()]
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def _digests(codec: Codec, text: str, ids: list[int]) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(codec.decode(ids)).hexdigest())


def encoding_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(read_table(spark, folder, "documents"), rank_file, _digests,
                        "n_tokens long, ids_sha256 string, decoded_sha256 string")
