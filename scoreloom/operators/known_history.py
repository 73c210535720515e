"""Customer history as it was known at a time, before later corrections arrived.

A record of an order counts from its arrival, but not before the order was made,
until a newer record of the same order arrives. Records that were never replaced
count for good, so running aggregates over them give the history at any time.
Replaced records count for a span of time. A customer's request times are
numbered, a span becomes a range of these numbers, and the range is cut into
blocks whose lengths are powers of two, aligned as in a segment tree. A request
then adds up the few blocks that hold its own number. So records are never
paired with all requests that they matter to, and most spans hold no request
time and vanish early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import completed_years, parse_birthday
from ..session import cut_lineage
from ..sources.orders import normalise_orders
from .sequence import running_aggregates
from .skew import salted_join


def record_spans(order_log: DataFrame) -> DataFrame:
    """Typed records of ``order_log`` with the span (known_from, known_until) in which each one counts.

    ``known_until`` is NULL for the last record of an order. Records without a
    valid order time count for nothing, but still replace the ones before. Of
    copies that arrived at the same time, one is left.
    """
    newer = F.lead("ingested_at").over(Window.partitionBy("order_no").orderBy("ingested_at"))
    spans = (normalise_orders(order_log).where("ingested_at IS NOT NULL").withColumn("known_until", newer)
             .withColumn("known_from", F.greatest("ingested_at", "create_time")))
    return spans.where("create_time IS NOT NULL AND (known_until IS NULL OR known_from < known_until)")


def _blocks(spans: DataFrame) -> DataFrame:
    """Cut every range [low, high) into aligned blocks: block b of a level covers [b, b + 1) times 2^level."""
    levels = spans.select("*", F.explode(F.sequence(F.lit(0), F.log2(F.col("high") - F.col("low")).cast("int"))).alias("level"))
    inner = levels.withColumns({"first": F.expr("shiftright(low + shiftleft(1L, level) - 1, level)"),
                                "end": F.expr("shiftright(high, level)")}).where("first < end")
    # An odd first block and an odd end don't fit into a block of the next level.
    return inner.select("*", F.explode(F.array_compact(F.array(
        F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1)))).alias("block"))


def features_as_known(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Manual history features per request from ``records`` (see ``record_spans``) that count at its back time.

    Returns (request_id, uid, back_time, f_age, f_history_order_num, f_overdue_num,
    f_max_overdue_days, f_mean_overdue_days); the features are NULL without
    such a record or without a back time.
    """
    values = F.struct(F.lit(1).cast("long").alias("n"), F.col("has_overdue").cast("long").alias("overdue"),
                      F.col("overdue_days").alias("days"), F.struct("create_time", "order_no", "birthday").alias("earliest"))
    lasting = F.col("known_until").isNull()
    starts = records.select("uid", F.col("known_from").alias("at"), "order_no", "ingested_at", ~lasting, values.alias("values"))
    ends = records.where(~lasting).select("uid", "known_until", "order_no", "ingested_at", F.lit(True), F.lit(None))
    marks = starts.union(ends).toDF("uid", "at", "order_no", "ingested_at", "replaced", "values")
    asked = requests.where("back_time IS NOT NULL").select("uid", F.col("back_time").cast("timestamp").alias("at")).distinct()
    # Marks stand before the request times that they are equal to.
    line = marks.withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1)), allowMissingColumns=True)
    names = ["n", "overdue", "days", "earliest"]
    line = line.withColumns({name: F.when(~F.col("replaced"), F.col(f"values.{name}")) for name in names})
    run = running_aggregates(line, ["uid"], ["at", "asked", "order_no"], sums=["asked", "n", "overdue", "days"], maxes=["days"],
                             mins=["earliest"])

    times = run.where("asked = 1").select(
        "uid", "at", (F.col("run_sum_asked") - 1).alias("number"), F.col("run_sum_n").alias("n"),
        F.col("run_sum_overdue").alias("overdue"), F.col("run_sum_days").alias("days"), F.col("run_max_days").alias("most"),
        F.col("run_min_earliest").alias("earliest"))
    spans = run.where("replaced").groupBy("uid", "order_no", "ingested_at").agg(
        F.min("run_sum_asked").alias("low"), F.max("run_sum_asked").alias("high"), F.max("values").alias("values"))
    totals = [F.sum("n").alias("n"), F.sum("overdue").alias("overdue"), F.sum("days").alias("days"),
              F.max("most").alias("most"), F.min("earliest").alias("earliest")]
    blocks = cut_lineage(_blocks(spans.where("low < high")).select("uid", "level", "block", "values.*")
                         .withColumn("most", F.col("days")).groupBy("uid", "level", "block").agg(*totals))
    top = blocks.agg(F.max("level")).first()[0] or 0
    lookups = times.select("uid", "at", "number", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")).withColumn(
        "block", F.expr("shiftright(number, level)"))
    replaced = salted_join(lookups, blocks, ["uid", "level", "block"], spread_by=["number"])
    history = times.drop("number").unionByName(replaced.drop("number", "level", "block")).groupBy("uid", "at").agg(*totals)

    timed = requests.select("request_id", "uid", F.col("back_time").cast("timestamp").alias("at"))
    return salted_join(timed, history, ["uid", "at"], spread_by=["request_id"], how="left").select(
        "request_id", "uid", F.col("at").alias("back_time"),
        completed_years(parse_birthday("earliest.birthday"), F.col("at")).alias("f_age"),
        F.col("n").alias("f_history_order_num"), F.col("overdue").alias("f_overdue_num"),
        F.col("most").alias("f_max_overdue_days"), (F.col("days") / F.col("n")).alias("f_mean_overdue_days"))
