"""Identity of document rows: decisions made on small tables find their rows again by it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stands for a missing doc_id in joins.
NO_ID = -(1 << 63)


def text_tag() -> Column:
    """Tells rows apart that repeat a doc_id, or have none, but differ in text."""
    return F.xxhash64("text")


def packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one struct ``row`` beside its key (``key_id``, ``key_tag``).

    Names of the table's own columns can't clash with names used on the way.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key_id"),
                       text_tag().alias("key_tag"))


def drop_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the documents listed in ``gone`` (doc_id, tag).

    Of rows that repeat both doc_id and text, one stays.
    """
    gone = gone.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key_id"), F.col("tag").alias("key_tag"))
    repeats = Window.partitionBy("key_id", "key_tag").orderBy("key_id")
    return (packed(docs).join(gone, ["key_id", "key_tag"], "left_anti")
            .withColumn("n", F.row_number().over(repeats)).filter("n = 1").select("row.*"))
