import datetime
import os

import pytest
from scoreloom.functions.time import completed_years, parse_order_time


def test_time_parsing_edges(spark):
    rows = spark.createDataFrame(
        [("1589241600",), ("1589241600.0",), ("1589241600.5",), ("2020-02-30",), ("2020-05-12",),
         ("2020/05/12 10:30",), ("2020-05-12 10:30:01",), ("NaN",), ("",), (None,), (" 2020-05-12",),
         ("20200101120000",), ("9" * 30,)],
        "t string").select(parse_order_time("t").alias("p")).collect()
    got = [r.p for r in rows]
    ts = datetime.datetime
    assert got == [ts(2020, 5, 12), ts(2020, 5, 12), None, None, ts(2020, 5, 12),
                   ts(2020, 5, 12, 10, 30), ts(2020, 5, 12, 10, 30, 1), None, None, None, None, None, None]


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame(
        [(datetime.date(2004, 2, 29), datetime.date(2005, 2, 28)),
         (datetime.date(2004, 2, 29), datetime.date(2005, 3, 1)),
         (datetime.date(1990, 6, 15), datetime.date(2020, 6, 14)),
         (datetime.date(1990, 6, 15), datetime.date(2020, 6, 15))], "b date, a date")
    assert [r.y for r in df.select(completed_years("b", "a").alias("y")).collect()] == [0, 1, 29, 30]


def test_history_features_inclusive_cut_and_empty(spark):
    # Hand-made history: two orders of customer 1, none of customer 2.
    orders = spark.createDataFrame([
        (1, "a", datetime.datetime(2020, 1, 1), 1, 5.0, "1990-01-04"),
        (1, "b", datetime.datetime(2020, 1, 3), 0, 1.0, "1990-01-04"),
    ], "uid long, order_no string, create_time timestamp, has_overdue int, overdue_days double, birthday string")
    requests = spark.createDataFrame([
        (10, 1, datetime.datetime(2020, 1, 3)), (11, 1, datetime.datetime(2020, 1, 2)),
        (12, 2, datetime.datetime(2020, 1, 3)), (13, 1, None), (14, 1, datetime.datetime(2019, 1, 1)),
    ], "request_id long, uid long, back_time timestamp")
    from scoreloom.operators.history import manual_features_as_of
    got = {r.request_id: r for r in manual_features_as_of(orders, requests).collect()}
    assert got[10].f_history_order_num == 2 and got[10].f_max_overdue_days == 5.0
    # the 30th birthday falls one day after the as-of time
    assert got[10].f_mean_overdue_days == 3.0 and got[10].f_age == 29
    assert got[11].f_history_order_num == 1 and got[11].f_overdue_num == 1
    for k in (12, 13, 14):
        assert got[k].f_history_order_num is None and got[k].f_age is None


def test_only_whole_lists_of_orders_are_accepted(spark):
    # Made-up order books, some damaged.
    from scoreloom.sources.orders import flatten_books, rejected_books
    record = "{'order_no': 'a', 'create_time': None, 'has_overdue': 1}"
    texts = [f"[{record}, {record}]", "[]", None, f"[{record}] trailing", record, f"[{record}], [{record}]", f"[{record}", ""]
    books = spark.createDataFrame([(i, "2020-01-01", t) for i, t in enumerate(texts)], "uid long, back_time string, data string")
    assert [(r.uid, r.pos) for r in flatten_books(books).orderBy("uid", "pos").collect()] == [(0, 0), (0, 1)]
    assert sorted(r.uid for r in rejected_books(books).collect()) == [3, 4, 5, 6, 7]


def test_stream_ingest_matches_batch_across_restarts(spark, data_root, tmp_path):
    import pyarrow.parquet as pq
    from scoreloom.sources.orders import CLEAN_ORDER_COLUMNS, clean_orders
    from scoreloom.streaming.orders import compact_table, read_clean_table, start_order_ingest

    log = pq.read_table(os.path.join(data_root, "odd", "order_log.parquet")).to_pandas()
    log = log.sort_values("ingested_at", kind="stable").reset_index(drop=True)
    # uneven micro-batches in arrival order, then a late re-send of the earliest version of corrected orders
    cuts = [0, 7, len(log) // 3, len(log) // 3 + 1, len(log)]
    chunks = [log.iloc[a:b] for a, b in zip(cuts, cuts[1:])]
    corrected = log[log.duplicated("order_no", keep=False)].drop_duplicates("order_no", keep="first")
    chunks.append(corrected)
    src, table, ckpt = tmp_path / "src", str(tmp_path / "table"), str(tmp_path / "ckpt")
    src.mkdir()
    for i, chunk in enumerate(chunks):
        pq.write_table(pa_table(chunk), str(src / f"chunk_{i:03d}.parquet"))
        # a new query per chunk: every run restarts from the checkpoint
        start_order_ingest(spark, str(src), table, ckpt).awaitTermination()
        if i in (1, 3):
            compact_table(spark, table)
    # a restart with nothing new changes nothing
    start_order_ingest(spark, str(src), table, ckpt).awaitTermination()

    got = read_clean_table(spark, table)
    raw = spark.read.parquet(os.path.join(data_root, "odd", "order_log.parquet"))
    want = clean_orders(raw).select(*CLEAN_ORDER_COLUMNS)
    assert got.count() == got.select("order_no").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def pa_table(frame):
    import pyarrow as pa
    return pa.Table.from_pandas(frame, preserve_index=False)


def test_single_file_pattern():
    from scoreloom.streaming.orders import single_file_pattern
    assert single_file_pattern("/data/in/order_log.parquet") == "/data/in/order_log.parque[t]"
    assert single_file_pattern("/data/in/landing") == "/data/in/landing"
    assert single_file_pattern("/data/in/*.parquet") == "/data/in/*.parquet"


def test_lookback_windows_at_any_time_of_day(spark):
    import random

    from scoreloom.operators.history import Lookback, lookback_features
    rng = random.Random(3)
    start = datetime.datetime(2020, 1, 1)
    moment = lambda: start + datetime.timedelta(seconds=rng.randrange(90 * 24) * 3600)  # whole hours: many equal times
    orders = [(rng.choice([1, 1, 1, 2, 3]), moment(), rng.choice([None, 1.5, 20.0, 300.0]), rng.randrange(2)) for _ in range(400)]
    requests = [(i, rng.choice([1, 1, 2, 4, None]), rng.choice([moment(), moment(), None])) for i in range(120)]
    functions = {"cnt": len, "sum": sum, "mean": lambda v: sum(v) / len(v), "max": max, "min": min}
    features = [Lookback(f"{func}_{days}", days, func, "amount", "late = 1") for func in functions for days in (1, 30)]
    got = {r.request_id: r for r in lookback_features(
        spark.createDataFrame(orders, "uid long, create_time timestamp, amount double, late int"),
        spark.createDataFrame(requests, "request_id long, uid long, back_time timestamp"), features).collect()}
    for request_id, uid, at in requests:
        for f in features:
            inside = [a for u, t, a, late in orders if at and u == uid and late and at - datetime.timedelta(days=f.days) < t <= at]
            values = inside if f.func == "cnt" else [a for a in inside if a is not None]
            want = functions[f.func](values) if values else None
            assert (got[request_id][f.name] if request_id in got else None) == pytest.approx(want)


def test_lookback_shuffles_no_copies_and_sorts_no_raw_orders(spark, data_root, capsys):
    from scoreloom.operators.history import Lookback, lookback_features
    from scoreloom.sources.orders import clean_orders
    read = lambda name: spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
    features = [Lookback("amount", 30, "sum", "application_amount", "is_weekend = 1")]
    lookback_features(clean_orders(read("order_log")), read("score_requests"), features).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert "_salt" not in plan and "SortAggregate" not in plan and "birthday" not in plan


def test_tasks_that_read_the_order_log_collect_no_orders(spark, data_root, capsys):
    from scoreloom.sources.orders import clean_orders, latest_versions
    log = spark.read.parquet(os.path.join(data_root, "odd", "order_log.parquet"))
    for choose in (clean_orders, latest_versions):
        choose(log).explain()
        reading = capsys.readouterr().out.split("Exchange hashpartitioning(order_no")[1]
        assert "Scan" in reading and "Aggregate" not in reading and "Sort" not in reading
