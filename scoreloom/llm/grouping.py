"""Joins by group that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group above one part in HOT_SHARE of all rows is joined by broadcast. There
# can be at most HOT_SHARE such groups, whatever the size of the input.
HOT_SHARE = 1000

# Number of slots that ``may_match`` marks: the most rows that it broadcasts.
MATCH_SLOTS = 1 << 20


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and the group's ``size``.

    Both inputs are read more than once and should be materialised. A null key
    matches nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > total / HOT_SHARE
    hot = F.broadcast(groups.filter(is_hot))
    spread = rows.join(hot.select(key), key, "left_anti").join(groups.filter(~is_hot), key)
    return rows.join(hot, key).unionByName(spread)


def may_match(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may occur in ``wanted`` and those that surely don't.

    Only slot numbers are broadcast, at most ``MATCH_SLOTS`` of them, so a later
    join needs to shuffle only the first part. When ``wanted`` fills all slots,
    the first part is everything and the join is an ordinary one.
    """
    def slot():
        return F.pmod(F.xxhash64(*keys), F.lit(MATCH_SLOTS)).alias("_slot")

    slots = F.broadcast(wanted.select(slot()).distinct())
    marked = rows.withColumn("_slot", slot())
    return (marked.join(slots, "_slot", "left_semi").drop("_slot"),
            marked.join(slots, "_slot", "left_anti").drop("_slot"))
