"""Point-in-time order-history features.

The manual features of a scoring request are aggregates over the customer's
orders up to the request's as-of time. Joining every request with every order
of its customer emits all (request, order) pairs, which explodes for a
customer with many requests and many orders. Instead requests are merged into
the customer's order stream, ordered by time (orders before requests at equal
times, so the cut is inclusive), and the features are read off running
aggregates at each request row: linear in rows, and skew-safe through
``running_aggregates``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import completed_years, gap_days, parse_birthday
from .sequence import running_aggregates

MANUAL_FEATURES = ["f_age", "f_history_order_num", "f_overdue_num",
                   "f_max_overdue_days", "f_mean_overdue_days"]


def first_birthday(orders: DataFrame, key: str = "uid") -> DataFrame:
    """Birthday text of each customer's earliest order (create_time, then order_no)."""
    return orders.groupBy(key).agg(
        F.min_by(F.col("birthday"), F.struct("create_time", "order_no")).alias("first_birthday"))


def manual_features_as_of(orders: DataFrame, requests: DataFrame,
                          request_key: str = "request_id", key: str = "uid",
                          as_of: str = "back_time") -> DataFrame:
    """Manual features per request from clean ``orders`` with create_time <= as-of.

    ``orders`` needs uid, order_no, create_time, has_overdue, overdue_days,
    birthday; ``requests`` needs the request key, uid and as-of time. Requests
    with a NULL as-of time, or no orders up to it, get NULL features.
    """
    order_events = orders.select(
        F.col(key), F.col("create_time").alias("_t"), F.lit(0).alias("_kind"),
        F.col("order_no").alias("_tie"), F.lit(None).cast("long").alias("_req"),
        F.lit(1).cast("long").alias("_one"),
        F.col("has_overdue").cast("long").alias("_od"),
        F.col("overdue_days").cast("double").alias("_days"))
    timed = requests.where(F.col(as_of).isNotNull())
    request_events = timed.select(
        F.col(key), F.col(as_of).cast("timestamp").alias("_t"), F.lit(1).alias("_kind"),
        F.col(request_key).cast("string").alias("_tie"), F.col(request_key).cast("long").alias("_req"),
        F.lit(0).cast("long").alias("_one"),
        F.lit(None).cast("long").alias("_od"), F.lit(None).cast("double").alias("_days"))
    stream = order_events.unionByName(request_events)
    run = running_aggregates(stream, [key], ["_t", "_kind", "_tie"],
                             sums=["_one", "_od", "_days"], maxes=["_days"])
    at_requests = run.where(F.col("_kind") == 1).select(
        F.col("_req").alias(request_key), F.col("run_sum__one").alias("n"),
        F.col("run_sum__od").alias("od"), F.col("run_sum__days").alias("days"),
        F.col("run_max__days").alias("max_days"))

    births = first_birthday(orders, key)
    has = F.col("n") > 0
    return (requests.select(request_key, key, F.col(as_of).cast("timestamp").alias(as_of))
            .join(at_requests, on=request_key, how="left")
            .join(births, on=key, how="left")
            .select(
                F.col(request_key), F.col(key), F.col(as_of),
                F.when(has, completed_years(parse_birthday("first_birthday"), F.col(as_of))).alias("f_age"),
                F.when(has, F.col("n")).cast("bigint").alias("f_history_order_num"),
                F.when(has, F.col("od")).cast("bigint").alias("f_overdue_num"),
                F.when(has, F.col("max_days")).cast("double").alias("f_max_overdue_days"),
                F.when(has, F.col("days") / F.col("n")).cast("double").alias("f_mean_overdue_days")))


def manual_features_grouped(history: DataFrame, key: str = "uid",
                            as_of: str = "back_time") -> DataFrame:
    """Manual features when each key already carries its own cut history.

    ``history`` holds only rows inside the cut, with the key's as-of time on
    every row; one hash aggregation by key (partial aggregation map-side).
    """
    return history.groupBy(key).agg(
        F.first(as_of).alias("_as_of"),
        F.min_by(F.col("birthday"), F.struct("create_time", "order_no")).alias("_birthday"),
        F.count(F.lit(1)).alias("f_history_order_num"),
        F.sum(F.col("has_overdue").cast("long")).alias("f_overdue_num"),
        F.max(F.col("overdue_days").cast("double")).alias("f_max_overdue_days"),
        F.avg(F.col("overdue_days").cast("double")).alias("f_mean_overdue_days"),
    ).select(
        key,
        completed_years(parse_birthday("_birthday"), F.col("_as_of")).alias("f_age"),
        "f_history_order_num", "f_overdue_num", "f_max_overdue_days", "f_mean_overdue_days")


# Windowed features: look-back windows in days, category columns with the values
# that split the history, and the measure columns with their aggregate functions.
WINDOW_DAYS = [30, 90, 180, 365]
WINDOW_CATEGORIES = {"has_overdue": [0, 1], "is_weekend": [0, 1]}
WINDOW_MEASURES = {"order_no": ["cnt"], "application_amount": ["sum", "mean", "max", "min"]}


def _window_aggregate(func: str, cond: F.Column, measure: F.Column) -> F.Column:
    inside = F.when(cond, measure)
    any_row = F.count_if(cond) > 0
    if func == "cnt":
        # rows in the cut, NULL measures included; NULL for an empty cut
        return F.when(any_row, F.count_if(cond))
    if func == "sum":
        return F.when(any_row, F.sum(inside))
    if func == "mean":
        return F.avg(inside)
    if func == "max":
        return F.max(inside)
    if func == "min":
        return F.min(inside)
    if func == "std":
        return F.stddev_pop(inside)
    raise ValueError(f"unknown aggregate {func}")


def window_features_grouped(history: DataFrame, key: str = "uid", as_of: str = "back_time",
                            time_col: str = "create_time", windows=None, categories=None, measures=None,
                            prefix: str = "order_auto") -> DataFrame:
    """Conditional aggregates per key over look-back windows, one hash aggregation.

    ``history`` holds each key's rows inside its cut (time <= as-of) with the
    as-of time on every row. A row is in window N when its whole-day gap to
    the as-of time is below N. For every window, category value and measure
    function the feature ``{prefix}_{N}_{category}_{value}_{measure}_{func}``
    aggregates the rows of that cut; an empty cut gives NULL for every
    function. All features are conditional aggregates of one ``groupBy(key)``
    (partial aggregation map-side), so a customer with a large history costs
    no more than its rows.
    """
    windows = windows or WINDOW_DAYS
    categories = categories or WINDOW_CATEGORIES
    measures = measures or WINDOW_MEASURES
    gap = gap_days(F.col(as_of), F.col(time_col))
    aggs = []
    for n in windows:
        for measure, funcs in measures.items():
            for cat, values in categories.items():
                for v in values:
                    cond = (gap < F.lit(n)) & (F.col(cat) == F.lit(v))
                    for func in funcs:
                        aggs.append(_window_aggregate(func, cond, F.col(measure)).alias(
                            f"{prefix}_{n}_{cat}_{v}_{measure}_{func}"))
    return history.groupBy(key).agg(*aggs)


_DAY = 86_400_000_000  # microseconds per day


class Lookback(NamedTuple):
    """``func`` (cnt, sum, mean, max or min) of ``value`` over orders less than ``days`` times 24 hours old
    that meet ``where``, both as SQL expressions."""
    name: str
    days: int
    func: str
    value: str
    where: str = "true"


def lookback_features(orders: DataFrame, requests: DataFrame, features: list[Lookback], request_key: str = "request_id",
                      key: str = "uid", as_of: str = "back_time", time_col: str = "create_time") -> DataFrame:
    """(request key, features): aggregates over (as-of time - days, as-of time] for every request.

    A window is made of whole days and of parts of its first and last day. Marks
    put between the orders cut such days into parts, and running aggregates over
    parts are read off at the marks; whole days come from one row per customer
    and day. So no order is copied, however many requests a customer has, and at
    any time of day, and no task holds more than a customer's day or a customer's
    list of days. Orders are sorted and shuffled as they are; only parts and days
    have a column per aggregate. Windows without a value give NULL for every
    function.
    """
    # The aggregates to run; features and window lengths share equal ones.
    slots: dict[str, list[str]] = {"sum": [], "max": []}
    used: dict[str, tuple[str, int]] = {}

    def slot(f: Lookback, kind: str, value: str) -> F.Column:
        wanted = f"CASE WHEN {f.where} THEN CAST({value} AS DOUBLE) END"
        if wanted not in slots[kind]:
            slots[kind].append(wanted)
        name = f"_{kind}{slots[kind].index(wanted)}"
        used[f"{name}_{f.days}"] = name, f.days
        return F.col(f"{name}_{f.days}")

    def feature(f: Lookback) -> F.Column:
        if f.func == "cnt":
            return slot(f, "sum", "1")
        if f.func == "mean":
            return slot(f, "sum", f.value) / slot(f, "sum", f"nvl2({f.value}, 1, NULL)")
        if f.func == "min":
            return -slot(f, "max", f"-({f.value})")
        return slot(f, f.func, f.value)

    found = [feature(f).alias(f.name) for f in features]
    values = {f"_{kind}{i}": value for kind in slots for i, value in enumerate(slots[kind])}
    aggregate = {name: F.sum if name.startswith("_sum") else F.max for name in values}
    timed_orders = orders.where(F.col(key).isNotNull()).withColumn("_t", F.unix_micros(F.col(time_col).cast("timestamp")))
    day = F.floor(F.col("_t") / F.lit(_DAY)).alias("_day")
    times = requests.where(F.col(as_of).isNotNull() & F.col(key).isNotNull()).select(
        key, F.unix_micros(F.col(as_of).cast("timestamp")).alias("_asof")).distinct()

    lengths = sorted({f.days for f in features})
    marks = times.select(key, "_asof", F.explode(F.array(*map(F.lit, [0, *lengths]))).alias("_back")).withColumn(
        "_t", F.col("_asof") - F.col("_back") * F.lit(_DAY))
    stream = timed_orders.unionByName(marks, allowMissingColumns=True).withColumn("_day", day)
    # A part is a mark and the orders up to the next one. Marks stand behind the orders of their own time.
    in_day = Window.partitionBy(key, "_day").orderBy("_t", F.col("_back").isNotNull())
    marked = F.count("_back")
    parts = (stream.withColumns({"_part": marked.over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                                 "_marks": marked.over(in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
             .where("_marks > 0").groupBy(key, "_day", "_part").agg(
                 F.max("_asof").alias("_asof"), F.max("_back").alias("_back"),
                 *[aggregate[name](F.when(F.col("_asof").isNull(), F.expr(value))).alias(name) for name, value in values.items()]))
    before = Window.partitionBy(key, "_day").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key, "_day").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_marks = parts.select(key, "_asof", "_back", *[
        F.when(F.col("_back") == 0, aggregate[name](name).over(before))
        .otherwise(aggregate[name](name).over(after)).alias(name) for name in values]).where("_back IS NOT NULL")

    daily = timed_orders.groupBy(key, day).agg(*[aggregate[name](F.expr(value)).alias(name) for name, value in values.items()])
    days = daily.unionByName(times.withColumn("_day", F.floor(F.col("_asof") / F.lit(_DAY))), allowMissingColumns=True)
    between = Window.partitionBy(key).orderBy("_day")
    whole = days.select(key, "_asof", *[
        aggregate[name](name).over(between.rangeBetween(1 - length, -1)).alias(column)
        for column, (name, length) in used.items()]).where("_asof IS NOT NULL")

    totals = at_marks.unionByName(whole, allowMissingColumns=True).groupBy(key, "_asof").agg(*[
        aggregate[name](F.when(F.col("_back").isNull(), F.col(column)).when(F.col("_back").isin(0, length), F.col(name)))
        .alias(column) for column, (name, length) in used.items()])
    timed = requests.select(request_key, key, F.unix_micros(F.col(as_of).cast("timestamp")).alias("_asof"))
    return timed.join(totals.select(key, "_asof", *found), [key, "_asof"]).select(request_key, *[f.name for f in features])


def window_features_as_of(orders: DataFrame, requests: DataFrame, request_key: str = "request_id",
                          key: str = "uid", as_of: str = "back_time", time_col: str = "create_time",
                          windows=None, categories=None, amount: str = "application_amount",
                          prefix: str = "order_auto") -> DataFrame:
    """The features of ``window_features_grouped`` per request, from orders up to its as-of time."""
    features = [Lookback(f"{prefix}_{n}_{c}_{v}_{measure}_{func}", n, func, amount, f"{c} = {v}")
                for n in windows or WINDOW_DAYS for c, values in (categories or WINDOW_CATEGORIES).items() for v in values
                for measure, func in [("order_no", "cnt"), *[(amount, f) for f in ("sum", "mean", "max", "min")]]]
    found = lookback_features(orders, requests, features, request_key, key, as_of, time_col)
    counts = {f.name: F.col(f.name).cast("bigint") for f in features if f.func == "cnt"}
    return (requests.select(request_key, key, F.col(as_of).cast("timestamp").alias(as_of))
            .join(found.withColumns(counts), request_key, "left"))
