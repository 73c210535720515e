"""Search for rules: all single conditions and pairs of conditions, with the rows that meet them.

Every row becomes a line of zeros and ones, one column per condition. The
product of such a table with itself counts all pairs at once, so no row is
copied for the pairs it meets. Tasks multiply blocks of rows and send only
counts. Texts that few rows share would make the table wide; pairs with them
are counted row by row instead, from just the rows that have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cards import attach_values

STEPS = 6

# Widest table of conditions; the most frequent texts get a column.
MOST_COLUMNS = 512

BLOCK = 1 << 14

CONDITION = "feature string, condition string, threshold double"


def _numeric_conditions(rows: DataFrame, numeric: list[str]) -> dict[str, list[float]]:
    """Inner edges of ``STEPS`` equal steps between a feature's extremes; none for a feature without values."""
    x = {f: F.col(f).cast("double") for f in numeric}
    found = rows.agg(*[F.min(x[f]).alias(f"low_{i}") for i, f in enumerate(numeric)],
                     *[F.max(x[f]).alias(f"high_{i}") for i, f in enumerate(numeric)]).first()
    edges = {}
    for i, f in enumerate(numeric):
        low, high = found[f"low_{i}"], found[f"high_{i}"]
        edges[f] = [] if low is None else [low + k * ((high - low) / STEPS) for k in range(1, STEPS)]
    return edges


def _dense_pairs(rows: DataFrame, numeric: list[str], edges: dict[str, list[float]], places: dict[str, dict],
                 categorical: list[str], width: int) -> DataFrame:
    """(one, two, hits, bads) for all pairs of columns that some row meets, a column with itself included."""
    def count(batches):
        hits, bads = np.zeros((width, width), np.int64), np.zeros((width, width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                table = np.zeros((part.num_rows, width), np.float32)
                for place, f in enumerate(numeric, 1):
                    column = part.column(place)
                    missing = column.is_null().to_numpy(zero_copy_only=False)
                    x = column.fill_null(0.0).to_numpy()
                    table[:, places[f][None]] = missing
                    for k, edge in enumerate(edges[f]):
                        table[:, places[f][k, ">"]] = ~missing & (x > edge)
                        table[:, places[f][k, "<="]] = ~missing & (x <= edge)
                for place in range(1 + len(numeric), 1 + len(numeric) + len(categorical)):
                    column = part.column(place).fill_null(-1).to_numpy().astype(np.int64)
                    known = np.flatnonzero(column >= 0)
                    table[known, column[known]] = 1
                y = part.column(0).to_numpy()
                hits += (table.T @ table).astype(np.int64)
                bads += ((table * y[:, None].astype(np.float32)).T @ table).astype(np.int64)
        one, two = np.nonzero(np.triu(hits))
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(hits[one, two]), pa.array(bads[one, two])],
                                         ["one", "two", "hits", "bads"])

    return (rows.mapInArrow(count, "one long, two long, hits long, bads long")
            .groupBy("one", "two").agg(F.sum("hits").alias("hits"), F.sum("bads").alias("bads")))


def mine_rules(rows: DataFrame, numeric: list[str], categorical: list[str], label: str, key: str,
               most_columns: int = MOST_COLUMNS) -> DataFrame:
    """(condition_1, threshold_1, condition_2, threshold_2, hits, bads) of all rules that some row meets.

    Numeric features are compared with five edges between their extremes, others
    with each exact text, and every feature may be missing. Two conditions are
    on different features and stand in the order of these. ``rows`` is read a
    few times and should be materialised; NaN counts as a number here.
    """
    spark = rows.sparkSession
    edges = _numeric_conditions(rows, numeric)
    texts = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in categorical]))
                        .alias("c")).groupBy("c.feature", "c.level").count()
    space = most_columns - len(numeric) * (2 * STEPS - 1)
    frequent = texts.orderBy(F.desc("count"), "feature", "level").limit(space).collect()

    named = [(f, f"{f} is missing", None, None) for f in numeric]
    named += [(f, f"{f} {sign} e{k + 1}", edge, (k, sign)) for f in numeric for k, edge in enumerate(edges[f]) for sign in (">", "<=")]
    named += [(r.feature, f"{r.feature} is missing" if r.level is None else f"{r.feature} = {r.level}", None, r.level)
              for r in frequent]
    named.sort(key=lambda c: c[0])
    places: dict[str, dict] = {f: {} for f in numeric + categorical}
    for place, (f, _, _, what) in enumerate(named):
        places[f][what] = place
    conditions = F.broadcast(spark.createDataFrame([(i, *c[:3]) for i, c in enumerate(named)], f"place long, {CONDITION}"))

    known = [(f, level, float(place)) for f in categorical for level, place in places[f].items() if level is not None]
    table = spark.createDataFrame(known, "feature string, level string, place double")
    coded = attach_values(rows.select(key, label, *numeric, *categorical), table, categorical, "place",
                          dict.fromkeys(categorical, -1.0), key)
    column = {f: F.when(F.col(f).isNull(), F.lit(float(places[f].get(None, -1)))).otherwise(F.col(f"{f}_place"))
              for f in categorical}
    dense = _dense_pairs(coded.select(F.coalesce((F.col(label) == 1).cast("double"), F.lit(0.0)).alias("y"),
                                      *[F.col(f).cast("double").alias(f) for f in numeric], *[column[f].alias(f) for f in categorical]),
                         numeric, edges, places, categorical, len(named))
    first, second = [conditions.select(F.col("place").alias(side), F.struct("feature", "condition", "threshold").alias(f"c{side}"))
                     for side in ("one", "two")]
    pairs = dense.join(first, "one").join(second, "two").where("one = two OR cone.feature <> ctwo.feature")
    alone = F.col("one") == F.col("two")
    found = pairs.select(F.col("cone").alias("a"), F.when(~alone, F.col("ctwo")).alias("b"), "hits", "bads")
    if len(frequent) == space:
        found = found.unionByName(_rare_pairs(coded, column, numeric, edges, categorical, label))
    return found.select(F.col("a.condition").alias("condition_1"), F.col("a.threshold").alias("threshold_1"),
                        F.coalesce("b.condition", F.lit("")).alias("condition_2"), F.col("b.threshold").alias("threshold_2"),
                        "hits", "bads")


def _rare_pairs(coded: DataFrame, column: dict, numeric: list[str], edges: dict[str, list[float]], categorical: list[str],
                label: str) -> DataFrame:
    """Rules with a text that has no column: each row lists what it meets, once per such text."""
    def condition(f, text, threshold=None, rare=F.lit(False)):
        return F.struct(F.lit(f).alias("feature"), text.alias("condition"), F.lit(threshold).cast("double").alias("threshold"),
                        rare.alias("rare"))

    met = []
    for f in numeric:
        x = F.col(f).cast("double")
        met.append(F.when(x.isNull(), condition(f, F.lit(f"{f} is missing"))))
        for k, edge in enumerate(edges[f], 1):
            met.append(F.when(x > edge, condition(f, F.lit(f"{f} > e{k}"), edge)))
            met.append(F.when(x <= edge, condition(f, F.lit(f"{f} <= e{k}"), edge)))
    for f in categorical:
        text = F.coalesce(F.concat(F.lit(f"{f} = "), F.col(f)), F.lit(f"{f} is missing"))
        met.append(condition(f, text, rare=column[f] < 0))
    rows = coded.select((F.col(label) == 1).alias("y"), F.array_compact(F.array(*met)).alias("met")).where(
        F.exists("met", lambda c: c["rare"]))
    one = rows.select("y", "met", F.explode(F.filter("met", lambda c: c["rare"])).alias("one"))
    # A pair of two such texts is listed by the first of them only; a text with itself stands for the text alone.
    two = one.select("y", "one", F.explode("met").alias("two")).where(
        "one.feature = two.feature OR NOT two.rare OR one.feature < two.feature")
    swap = F.col("two.feature") < F.col("one.feature")
    bare = lambda c: F.struct(f"{c}.feature", f"{c}.condition", f"{c}.threshold")
    a, b = F.when(swap, bare("two")).otherwise(bare("one")), F.when(swap, bare("one")).otherwise(bare("two"))
    return two.groupBy(a.alias("a"), F.when(F.col("one.feature") != F.col("two.feature"), b).alias("b")).agg(
        F.count("*").alias("hits"), F.count_if("y").alias("bads"))
