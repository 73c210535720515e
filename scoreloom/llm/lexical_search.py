"""Ranked search for texts that share words with given ones, exact and without scoring every document.

A document is a point with one coordinate for each term: what one occurrence of
the term in the query adds to its score. The score is then an inner product.
Each task puts its documents into ball trees. No document in a ball can score
more than the ball's centre does, plus its radius times the length of the query,
so whole subtrees drop out once ten better documents are known. Bounds are
rounded up; the scores of documents that remain are computed in integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

BEST = 10

# Items whose distinct terms fill this many coordinates are searched together.
BLOCK_TERMS = 4096

# Most documents in a tree, and most coordinates of all of them; bounds memory.
TREE_ROWS = 1 << 12
TREE_CELLS = 1 << 22
LEAF_ROWS = 8
SPLIT_AXES = 16

# Covers rounding in sums of doubles, for bounds that must not be too low.
ROUND_UP = 1 + 1e-9

# Stands for a missing doc_id, which ranks last among equal scores.
NO_ID = (1 << 63) - 1

# Letters and digits as lower case, other ASCII characters as spaces; bytes of all other characters stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split(b" ")


def count_terms(text: str | None) -> Counter:
    counts = Counter(terms_of(text))
    del counts[b""]
    return counts


class Block(NamedTuple):
    """Items that are searched together: their keys, the columns of their terms, and their term counts."""
    keys: list[int]
    columns: dict[bytes, int]
    counts: list[Counter]

    def matrix(self) -> np.ndarray:
        matrix = np.zeros((len(self.keys), len(self.columns)), np.int64)
        for row, counts in enumerate(self.counts):
            for term, n in counts.items():
                matrix[row, self.columns[term]] = n
        return matrix


def item_blocks(items: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[Block]:
    """Blocks of the items in ``items`` (key, text). A text with more terms than fit has a block of its own."""
    block = Block([], {}, [])
    for key, text in items.select("key", "text").toLocalIterator():
        counts = count_terms(text)
        if not counts:
            continue
        if block.keys and len(block.columns.keys() | counts.keys()) > most_terms:
            yield block
            block = Block([], {}, [])
        for term in counts:
            block.columns.setdefault(term, len(block.columns))
        block.keys.append(key)
        block.counts.append(counts)
    if block.keys:
        yield block


def term_vectors(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf): number of terms of each document that has any, and counts of those in ``columns``."""
    def count(batches):
        for batch in batches:
            ids, sizes, terms, tf = [], [], [], []
            for doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
                counts = count_terms(text)
                if counts:
                    known = counts.keys() & columns.keys()
                    ids.append(doc_id)
                    sizes.append(counts.total())
                    terms.append([columns[t] for t in known])
                    tf.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tf, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, tf array<long>")


class BallTree:
    """Balls around rows of ``points``, each split in two until few rows are left or they can't be told apart.

    Rows are split in a random projection, which is cheap, and only then measured:
    any split gives right bounds. ``order`` lists the rows so that those of a node
    stand together, from ``start`` to ``stop``. For each node there are its centre,
    its radius, and the largest squared distance from the centre along every axis,
    which gives the radius of the ball as seen by a query with few terms.
    """

    def __init__(self, points: np.ndarray):
        self.start, self.stop, self.children, leaves = [], [], [], []
        shadow = points @ np.random.default_rng(0).normal(size=(points.shape[1], SPLIT_AXES))
        self._split(shadow, np.arange(len(points)), 0, leaves)
        self.order = np.concatenate(leaves)
        self._measure(points[self.order])

    def _split(self, shadow: np.ndarray, rows: np.ndarray, start: int, leaves: list) -> int:
        node = len(self.start)
        self.start.append(start)
        self.stop.append(start + len(rows))
        self.children.append(())
        own = shadow[rows]
        one = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        nearer = own @ (other - one) < (one + other) @ (other - one) / 2
        if len(rows) > LEAF_ROWS and 0 < nearer.sum() < len(rows):
            left = self._split(shadow, rows[nearer], start, leaves)
            self.children[node] = left, self._split(shadow, rows[~nearer], self.stop[left], leaves)
        else:
            leaves.append(rows)
        return node

    def _measure(self, points: np.ndarray):
        nodes = len(self.start)
        self.centres, self.along, self.radii = np.zeros((nodes, points.shape[1])), np.zeros((nodes, points.shape[1])), np.zeros(nodes)
        for node in reversed(range(nodes)):  # children have larger numbers
            if self.children[node]:
                pair = list(self.children[node])
                weights = [self.stop[child] - self.start[child] for child in pair]
                self.centres[node] = np.average(self.centres[pair], axis=0, weights=weights)
                moved = np.abs(self.centres[pair] - self.centres[node])
                self.along[node] = ((np.sqrt(self.along[pair]) + moved) ** 2).max(axis=0)
                self.radii[node] = (self.radii[pair] + np.sqrt((moved ** 2).sum(axis=1))).max()
            else:
                own = points[self.start[node]:self.stop[node]]
                self.centres[node] = own.mean(axis=0)
                away = (own - self.centres[node]) ** 2
                self.along[node] = away.max(axis=0)
                self.radii[node] = np.sqrt(away.sum(axis=1).max())

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """(node, query): no inner product of a query with a point in the ball is larger."""
        length = np.sqrt((queries ** 2).sum(axis=1))
        seen = np.sqrt(self.along @ (queries != 0).T.astype(float))
        return (self.centres @ queries.T + np.minimum(seen, self.radii[:, None]) * length) * ROUND_UP


def _best(found: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    return sorted(found, key=lambda hit: (-hit[0], hit[1]))[:most]


def search_tree(tree: BallTree, bounds: np.ndarray, score, ids: np.ndarray, best: list, most: int = BEST) -> list:
    """``best`` (score, doc_id), improved by the points of ``tree``, whose balls are opened best first.

    ``score`` gives the exact scores of a slice of the points in tree order, ``ids`` their documents.
    """
    heap = [(-bounds[0], 0)]
    while heap:
        bound, node = heapq.heappop(heap)
        if len(best) == most and -bound < best[-1][0]:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(heap, (-bounds[child], child))
            continue
        here = slice(tree.start[node], tree.stop[node])
        scores, own = score(here), ids[here]
        least = max(1, best[-1][0]) if len(best) == most else 1
        hits = np.flatnonzero(scores >= least)
        if len(hits) > most:
            hits = hits[np.lexsort((own[hits], -scores[hits]))[:most]]
        if len(hits):
            best = _best(best + list(zip(scores[hits].tolist(), own[hits].tolist())), most)
    return best


def search_block(docs: DataFrame, block: Block, most: int = BEST) -> DataFrame:
    """(key, doc_id, score): the best documents of every task for each item of ``block``."""
    vectors = cut_lineage(term_vectors(docs, block.columns))
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(block.columns), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))))
    keys, queries = block.keys, block.matrix()

    def search(batches):
        best = [[] for _ in keys]
        used = [np.flatnonzero(query) for query in queries]
        # Weights are shared out between both sides, which makes balls smaller where terms are common.
        scale = np.sqrt(np.maximum(weights, 1))
        stretched = queries * scale
        step = min(TREE_ROWS, max(1, TREE_CELLS // len(weights)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                sizes = [100 - 75 + 75 * n * n_docs // n_terms for n in part.column(1).to_pylist()]
                lengths = part.column(2).value_lengths().to_numpy()
                rows = np.repeat(np.arange(part.num_rows), lengths)
                terms, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                gains = np.zeros((part.num_rows, len(weights)), np.int64)
                gains[rows, terms] = weights[terms] * (
                    1_000_000_000 * tf // (1000 * tf + 8 * np.array(sizes, np.int64)[rows]))
                tree = BallTree(gains / scale)
                gains, ids = gains[tree.order], part.column(0).fill_null(NO_ID).to_numpy()[tree.order]
                bounds = tree.bounds(stretched)
                for item, query in enumerate(queries):
                    columns = used[item]
                    score = lambda rows: gains[rows, columns] @ query[columns]
                    best[item] = search_tree(tree, bounds[:, item], score, ids, best[item], most)
        rows = [(key, None if doc_id == NO_ID else doc_id, score) for key, hits in zip(keys, best) for score, doc_id in hits]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 3, ["key", "doc_id", "score"])

    return vectors.mapInArrow(search, "key long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for every row of ``items`` (item_id, text).

    Only scores above 0 count, equal ones rank by doc_id, missing ids last.
    Repeated documents are ranked each; equal rows of ``items`` are searched
    once, and different texts of one item_id each. Items go through the driver
    in blocks of bounded size, and every block reads the documents once.
    """
    spark = docs.sparkSession
    numbered = cut_lineage(items.select("item_id", "text").distinct().withColumn("key", F.monotonically_increasing_id()))
    found = spark.createDataFrame([], "key long, doc_id long, score long")
    for block in item_blocks(numbered):
        found = found.unionByName(cut_lineage(search_block(docs, block, most)))
    order = Window.partitionBy("key").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(numbered.select("key", "item_id"), "key").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
