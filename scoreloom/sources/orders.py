"""Raw order records: version choice, validation and normalisation.

``order_log`` receives every order record as it arrives: re-sent copies and
later corrections of the same order included. The clean order table keeps,
per ``order_no``, the version with the latest ``ingested_at`` and types every
field. Versions are chosen with one aggregation on ``order_no``, whose groups are
tiny, so a hot customer does not matter. Rows are dealt out by ``order_no`` before
it: hardly any order has two versions in one part of the log, and a task that
reads the log would otherwise hold its part whole to look for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import (
    iso_weekday, parse_as_of, parse_order_time, time_invalid_reason, weekend_flag,
)

RAW_ORDER_COLUMNS = ["uid", "order_no", "create_time", "has_overdue", "overdue_days",
                     "application_term", "application_amount", "birthday", "ingested_at"]

CLEAN_ORDER_COLUMNS = ["uid", "order_no", "create_time", "has_overdue", "overdue_days",
                       "application_term", "application_amount", "birthday", "weekday",
                       "is_weekend", "ingested_at"]


def _text_to_number(c: str, dtype: str, empty_value) -> F.Column:
    t = F.trim(F.col(c))
    return F.when(t.isNull() | (t == ""), F.lit(empty_value)).otherwise(t.try_cast(dtype)).cast(dtype)


def latest_versions(order_log: DataFrame) -> DataFrame:
    """One raw row per order_no: the version with the latest ingested_at.

    Rows equal in (order_no, ingested_at) are copies, so the choice among them
    does not matter.
    """
    payload = [c for c in RAW_ORDER_COLUMNS if c != "order_no"]
    picked = (order_log
              .withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
              .repartition("order_no").groupBy("order_no")
              .agg(F.max_by(F.struct(*payload), F.col("ingested_at")).alias("v")))
    return picked.select(F.col("v.uid").alias("uid"), "order_no",
                         *[F.col(f"v.{c}").alias(c) for c in payload if c != "uid"])


def normalise_orders(raw: DataFrame) -> DataFrame:
    """Type the fields of raw order rows; create_time is NULL when invalid."""
    ct = parse_order_time("create_time")
    return raw.select(
        F.col("uid").cast("bigint").alias("uid"),
        F.col("order_no"),
        ct.alias("create_time"),
        _text_to_number("has_overdue", "int", 0).alias("has_overdue"),
        F.coalesce(F.col("overdue_days").cast("double"), F.lit(0.0)).alias("overdue_days"),
        _text_to_number("application_term", "double", 0.0).alias("application_term"),
        _text_to_number("application_amount", "double", 0.0).alias("application_amount"),
        F.col("birthday"),
        iso_weekday(ct).alias("weekday"),
        weekend_flag(iso_weekday(ct)).alias("is_weekend"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )


def clean_from_latest(latest: DataFrame) -> DataFrame:
    """Clean rows from one-version-per-order raw rows: typed, valid create_time only."""
    return normalise_orders(latest).where(F.col("create_time").isNotNull())


def quarantine_from_latest(latest: DataFrame) -> DataFrame:
    """Raw rows with an invalid create_time, from one-version-per-order raw rows, with a reason."""
    return latest.withColumn("reason", time_invalid_reason("create_time")).where(F.col("reason").isNotNull())


def clean_orders(order_log: DataFrame) -> DataFrame:
    """The clean order table: latest version per order, valid create_time only.

    Fields are typed before the version is chosen, each by itself, so that those
    nobody reads are never shuffled and numbers need no sort.
    """
    typed = normalise_orders(order_log).drop("weekday", "is_weekend").repartition("order_no")
    latest = typed.groupBy("order_no").agg(*[F.max_by(c, "ingested_at").alias(c) for c in typed.columns if c != "order_no"])
    weekday = iso_weekday("create_time")
    return latest.where(F.col("create_time").isNotNull()).withColumns(
        {"weekday": weekday, "is_weekend": weekend_flag(weekday)}).select(*CLEAN_ORDER_COLUMNS)


def quarantined_orders(order_log: DataFrame) -> DataFrame:
    """Latest versions whose create_time is invalid: the raw row and a reason."""
    return quarantine_from_latest(latest_versions(order_log))


# Schema of one record of the nested order-book text.
BOOK_RECORD = T.StructType([
    T.StructField("order_no", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("has_overdue", T.StringType()),
    T.StructField("overdue_days", T.StringType()),
    T.StructField("application_term", T.StringType()),
    T.StructField("application_amount", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("is_first", T.StringType()),
])


def _literal_to_json(text) -> F.Column:
    """Python-literal list text -> JSON text, without evaluating it.

    Bare Python tokens in value position (after ':' or inside a list) become
    JSON: None and nan -> null, True/False -> true/false. Quoted strings are
    untouched because a quote follows the colon there.
    """
    t = F.regexp_replace(text, r"([:\[,]\s*)(None|nan|NaN|-?inf)(?=\s*[,}\]])", "$1null")
    t = F.regexp_replace(t, r"([:\[,]\s*)True(?=\s*[,}\]])", "$1true")
    t = F.regexp_replace(t, r"([:\[,]\s*)False(?=\s*[,}\]])", "$1false")
    return t


def parse_books(order_books: DataFrame) -> DataFrame:
    """Add ``records`` (array of record structs, NULL when the text is not one whole list)."""
    # Read as the only element of a list: text after the list, or no list at all, then fails.
    parsed = F.from_json(F.concat(F.lit("["), _literal_to_json(F.col("data")), F.lit("]")),
                         T.ArrayType(T.ArrayType(BOOK_RECORD)), {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    # A generated column is computed once, however often filters and later columns read it.
    return order_books.select("*", F.explode(F.array(parsed)).alias("_lists")).withColumn(
        "records", F.when(F.size("_lists") == 1, F.get("_lists", F.lit(0)))).drop("_lists")


def rejected_books(order_books: DataFrame) -> DataFrame:
    """Rows whose non-NULL data text does not parse, with a reason."""
    return (parse_books(order_books)
            .where(F.col("data").isNotNull() & F.col("records").isNull())
            .select("uid", "back_time", "data", F.lit("data text does not parse").alias("reason")))


def _epoch_or_text_time(c: F.Column) -> F.Column:
    return parse_order_time(c)


def flatten_books(order_books: DataFrame) -> DataFrame:
    """One row per record of each customer's nested history (uid, pos key)."""
    exploded = (parse_books(order_books)
                .select("uid", "back_time", F.posexplode("records").alias("pos", "r")))
    num = lambda c, t: F.trim(F.col(f"r.{c}")).try_cast(t)
    return exploded.select(
        F.col("uid").cast("bigint").alias("uid"),
        parse_as_of("back_time").alias("back_time"),
        F.col("pos").cast("int").alias("pos"),
        F.col("r.order_no").alias("order_no"),
        _epoch_or_text_time(F.col("r.create_time")).alias("create_time"),
        num("has_overdue", "double").cast("int").alias("has_overdue"),
        num("overdue_days", "double").alias("overdue_days"),
        num("application_term", "double").alias("application_term"),
        num("application_amount", "double").alias("application_amount"),
        F.col("r.birthday").alias("birthday"),
        F.col("r.is_first").try_cast("boolean").alias("is_first"),
    )
