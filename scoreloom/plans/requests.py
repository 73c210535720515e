"""Scoring requests: what was known of a customer at a time, and the risk that follows from it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cards as CD
from ..operators.evaluation import auc_exact, p_to_score
from ..operators.history import Lookback, lookback_features, manual_features_as_of
from ..operators.known_history import features_as_known, record_spans
from ..operators.positional import positional_sets
from ..session import cut_lineage, new_output_dir
from ..sources.tables import nan_to_null, read_table
from .orders import CLEAN_ORDERS_SQL, HISTORY_MANUAL_FEATURES_SQL, load_clean_orders

MANUAL = {"f_age": "orderv1_age", "f_history_order_num": "orderv1_history_order_num", "f_overdue_num": "orderv1_overdue_num",
          "f_max_overdue_days": "orderv1_max_overdue_days", "f_mean_overdue_days": "orderv1_mean_overdue_days"}
RECENT = [
    Lookback("orderv1_90_workday_application_amount_mean", 90, "mean", "application_amount", "is_weekend = 0"),
    Lookback("orderv1_90_weekend_application_amount_mean", 90, "mean", "application_amount", "is_weekend = 1"),
    Lookback("orderv1_30_has_overdue_0_order_no_cnt", 30, "cnt", "order_no", "has_overdue = 0"),
    Lookback("orderv1_180_has_overdue_1_application_amount_sum", 180, "sum", "application_amount", "has_overdue = 1"),
    Lookback("orderv1_365_application_amount_max", 365, "max", "application_amount"),
    Lookback("orderv1_365_application_term_mean", 365, "mean", "application_term"),
]
FEATURES = [*MANUAL.values(), *[f.name for f in RECENT]]

TRAIN_SHARE = 0.8
BINS = 10

# Orders of this many days after a request tell how it turned out.
OUTCOME_DAYS = 90


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven order features of every scoring request, from orders up to its back time."""
    orders, requests = load_clean_orders(spark, base_dir), read_table(spark, base_dir, "score_requests")
    manual = manual_features_as_of(orders, requests)
    recent = lookback_features(orders, requests, RECENT)
    return manual.join(recent, "request_id", "left").select(
        "request_id", "uid", "back_time", *[F.col(f).cast("double").alias(name) for f, name in MANUAL.items()],
        *[F.col(f.name) for f in RECENT])


def _filled(rows: DataFrame, keep: list[str]) -> DataFrame:
    return nan_to_null(rows).select(*keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def request_scoring(spark, base_dir):
    """Features of every scoring request, its default probability and its score.

    The model is a scorecard on the labelled order features: the first 80% by
    order number fit it, the AUC on the others is written beside it, as are the
    features of the requests.
    """
    out = new_output_dir(spark, "request_scoring")
    labelled = positional_sets(_filled(read_table(spark, base_dir, "order_features"), ["order_no", "label"]),
                               ["order_no"], [("fit", TRAIN_SHARE)], "test").withColumn("fit", F.col("set") == "fit")
    CD.fit_card(labelled, FEATURES, [], "label", "fit", "order_no", f"{out}/card", bins=BINS)
    test = CD.score_rows(labelled.where("NOT fit"), f"{out}/card", "order_no", ["label"])
    auc_exact(test.withColumn("p", CD.bad_probability("score")), "p", "label").write.parquet(f"{out}/auc")

    request_features(spark, base_dir).write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    scored = CD.score_rows(_filled(features, ["request_id"]), f"{out}/card", "request_id")
    p = scored.select("request_id", CD.bad_probability("score").alias("p"))
    return features.join(p, "request_id").withColumn("score", p_to_score("p"))


def _differs(a: str, b: str) -> F.Column:
    """True where two numbers differ by more than rounding, or one of them only is NULL."""
    gap = F.abs(F.col(a) - F.col(b)) > 1e-9 * F.greatest(F.lit(1.0), F.abs(F.col(b)))
    return ~F.col(a).eqNullSafe(F.col(b)) & F.coalesce(gap, F.lit(True))


def request_training_set(spark, base_dir):
    """What was known of each customer at each back time, and whether orders of the next 90 days fell overdue.

    The features use only order records that had arrived by then. The report
    beside the table gives the share of requests whose features would differ
    if later corrections were used. The label is NULL without later orders, or
    when the 90 days aren't over yet at the latest order.
    """
    out = new_output_dir(spark, "request_training_set")
    requests = read_table(spark, base_dir, "score_requests").select(
        "request_id", "uid", F.col("back_time").cast("timestamp").alias("back_time"))
    orders = cut_lineage(load_clean_orders(spark, base_dir))
    known = features_as_known(record_spans(read_table(spark, base_dir, "order_log")), requests)
    hindsight = manual_features_as_of(orders, requests).select(
        "request_id", *[F.col(f).alias(f"later_{f}") for f in MANUAL])

    # The outcome period is a look-back from its own end.
    end = F.unix_micros("back_time") + F.lit(OUTCOME_DAYS * 86_400_000_000)
    outcome = lookback_features(orders, requests.withColumn("back_time", F.timestamp_micros(end)), [
        Lookback("orders", OUTCOME_DAYS, "cnt", "order_no"),
        Lookback("overdue", OUTCOME_DAYS, "cnt", "order_no", "has_overdue = 1")])
    latest = orders.agg(F.max(F.unix_micros("create_time"))).first()[0]
    differs = reduce(or_, [_differs(f, f"later_{f}") for f in MANUAL])
    label = F.when((F.col("orders") > 0) & (end <= F.lit(latest)), (F.coalesce("overdue", F.lit(0)) > 0).cast("int"))
    (known.join(hindsight, "request_id").join(outcome, "request_id", "left")
     .select("request_id", "uid", "back_time", *MANUAL, differs.alias("hindsight_differs"),
             F.coalesce("orders", F.lit(0)).cast("bigint").alias("later_orders"), label.alias("label"))
     .write.parquet(f"{out}/table"))
    table = spark.read.parquet(f"{out}/table")
    table.agg(F.count("*").alias("requests"), F.avg(F.col("hindsight_differs").cast("double")).alias("changed_by_hindsight")
              ).write.parquet(f"{out}/report")
    return table


# Each request becomes a customer of its own, whose order log holds what had arrived by then.
REQUEST_TRAINING_SET_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), hindsight AS ({HISTORY_MANUAL_FEATURES_SQL}),
known AS (
  WITH order_log AS (
    SELECT l.* REPLACE (r.request_id AS uid, r.request_id || ' ' || l.order_no AS order_no)
    FROM order_log l JOIN score_requests r ON l.uid = r.uid AND l.ingested_at <= r.back_time),
  score_requests AS (SELECT * REPLACE (request_id AS uid) FROM score_requests)
  SELECT * FROM ({HISTORY_MANUAL_FEATURES_SQL})
),
outcome AS (
  SELECT request_id, count(*) AS orders, max(CASE WHEN has_overdue = 1 THEN 1 ELSE 0 END) AS overdue
  FROM score_requests r JOIN clean c ON c.uid = r.uid AND c.create_time > r.back_time
    AND c.create_time <= r.back_time + INTERVAL 90 DAY
  GROUP BY request_id)
SELECT request_id, h.uid, h.back_time, k.f_age, k.f_history_order_num, k.f_overdue_num, k.f_max_overdue_days,
  k.f_mean_overdue_days,
  k.f_age IS DISTINCT FROM h.f_age OR k.f_history_order_num IS DISTINCT FROM h.f_history_order_num
    OR k.f_overdue_num IS DISTINCT FROM h.f_overdue_num OR k.f_max_overdue_days IS DISTINCT FROM h.f_max_overdue_days
    OR round(k.f_mean_overdue_days, 9) IS DISTINCT FROM round(h.f_mean_overdue_days, 9) AS hindsight_differs,
  coalesce(o.orders, 0) AS later_orders,
  CASE WHEN h.back_time + INTERVAL 90 DAY <= (SELECT max(create_time) FROM clean) THEN o.overdue END AS label
FROM hindsight h JOIN known k USING (request_id) LEFT JOIN outcome o USING (request_id)
"""
