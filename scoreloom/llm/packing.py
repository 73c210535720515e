"""Packing of documents into training sequences of several permitted lengths.

Best fit with variable capacity: an item goes to the open sequence with the
least room that still takes it. When none does, a sequence is opened, of the
permitted length that costs least for each word it will hold: the item and those
items still to come that fill its room best. Finally every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096)

# Cost of a sequence in padded words: its length, a fixed part for each sequence, and
# attention, which grows with the square and equals the length at this many words.
SEQUENCE_COST = 16
ATTENTION_WORDS = 1 << 14

# Pieces that one task packs together, on average.
GROUP_PIECES = 20_000


def sequence_cost(length: int) -> float:
    return length + SEQUENCE_COST + length ** 2 / ATTENTION_WORDS


def _filling(room: int, present: int, left: dict[int, int]) -> int:
    """Words that the items still to come put into ``room``, largest first; bits of ``present`` are their sizes."""
    filled = 0
    while room > filled:
        size = (present & ((1 << (room - filled + 1)) - 1)).bit_length() - 1
        if size < 1:
            break
        count = min((room - filled) // size, left[size])
        filled += count * size
        present ^= 1 << size
    return filled


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> list[int]:
    """Sequence number of each item, for items in falling order of size.

    ``room`` lists open sequences by the room left in them, and the bits of
    ``rooms`` say which lists have any, so the tightest fit is found at once.
    """
    room, rooms, numbers, opened = defaultdict(list), 0, [], 0
    to_come = Counter(sizes)
    present = sum(1 << size for size in to_come)
    for size in sizes:
        to_come[size] -= 1
        if not to_come[size]:
            present ^= 1 << size
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left = min((length for length in lengths if length >= size), key=lambda length: (
                sequence_cost(length) / max(1, size + _filling(length - size, present, to_come)), length))
            number, opened = opened, opened + 1
        room[left - size].append(number)
        rooms |= 1 << (left - size)
        numbers.append(number)
    return numbers


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of each item and length of each sequence."""
    order = np.argsort(-sizes, kind="stable")
    numbers = np.empty(len(sizes), np.int64)
    numbers[order] = best_fit(sizes[order].tolist(), lengths)
    permitted = np.array(sorted(lengths))
    return numbers, permitted[np.searchsorted(permitted, np.bincount(numbers, weights=sizes))]


def _cut(text: bytes, words: int, pieces: int) -> list[bytes]:
    """``text`` in ``pieces`` pieces, each of ``words`` words but for the last."""
    cuts = []
    for _ in range(pieces - 1):
        rest = text.split(None, words)[-1]
        cuts.append(text[:len(text) - len(rest)])
        text = rest
    return [*cuts, text]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, with_text: bool = False) -> DataFrame:
    """Place every word of ``docs`` (doc_id, text) in a training sequence.

    Lengths count white-space separated words. A document longer than the
    longest permitted length is split into pieces of that length and a rest. One
    row per piece: doc_id, ``first_word`` and ``n_words`` (the piece within its
    document), ``sequence_id``, ``sequence_words`` (its permitted length) and
    ``position`` (of the piece within the sequence), and with ``with_text`` the
    piece's ``text``. A document without words
    takes no room but is listed. Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)

    def pieces(batches):
        for batch in batches:
            counts = np.array([len((text or b"").split()) for text in batch.column(1).to_pylist()], np.int64)
            parts = np.maximum(1, -(-counts // longest))
            doc = np.repeat(np.arange(len(counts)), parts)
            first = (np.arange(len(doc)) - (np.cumsum(parts) - parts)[doc]) * longest
            columns = [batch.column(0).take(pa.array(doc)), pa.array(first), pa.array(np.minimum(longest, counts[doc] - first))]
            if with_text:
                texts = zip(batch.column(1).to_pylist(), parts.tolist())
                columns.append(pa.array([cut.decode() for text, n in texts for cut in _cut(text or b"", longest, n)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_word", "n_words", "text"][:len(columns)])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        sizes = table["n_words"].to_numpy()
        numbers, capacity = pack_sizes(sizes, lengths)
        order = np.argsort(numbers, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.append(True, numbers[order][1:] != numbers[order][:-1])
        position = np.empty(len(sizes), np.int64)
        position[order] = before - before[opens][np.cumsum(opens) - 1]
        group = table["pack_group"].to_numpy()
        return pa.table({"piece": table["piece"], "doc_id": table["doc_id"], "first_word": table["first_word"], "n_words": table["n_words"],
                         "sequence_id": pa.array((group << 32) + numbers), "sequence_words": pa.array(capacity[numbers]),
                         "position": pa.array(position)})

    fields = "doc_id long, first_word long, n_words long"
    # Numbered before they are written, so that even equal pieces spread over all groups.
    cut = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                      .mapInArrow(pieces, fields + ", text string" * with_text)
                      .withColumn("piece", F.monotonically_increasing_id()))
    groups = cut.count() // GROUP_PIECES + 1
    packed = (cut.drop("text").withColumn("pack_group", F.pmod(F.xxhash64("piece"), F.lit(groups))).groupBy("pack_group")
              .applyInArrow(pack, f"piece long, {fields}, sequence_id long, sequence_words long, position long"))
    # Texts join the packed pieces afterwards: tasks that pack hold sizes only.
    return (packed.join(cut.select("piece", "text"), "piece") if with_text else packed).drop("piece")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold the whole documents table."""
    return pack_documents(read_table(spark, folder, "documents"))
