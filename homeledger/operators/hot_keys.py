"""Joins that keep hot keys out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.session import cut_lineage

# A key with more than this share of all rows is hot; so there are at most 1 / HOT_SHARE hot keys,
# whatever the size of the tables.
HOT_SHARE = 0.001


def join_hot_keys_apart(rows: DataFrame, groups: DataFrame, key: str, rows_per_key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key``.

    The column ``rows_per_key`` of ``groups`` says how many of the ``total`` rows hold the key. The
    few hot keys are joined by broadcast, so their rows stay spread over all tasks; the others are
    shuffled. The result has the columns of both, without ``rows_per_key``. ``groups`` is computed
    once, into the shared checkpoint folder.
    """
    groups = cut_lineage(groups)
    is_hot = F.col(rows_per_key) > F.lit(HOT_SHARE * total)
    hot = groups.where(is_hot).drop(rows_per_key)
    if hot.isEmpty():
        return rows.join(groups.drop(rows_per_key), key)
    others = groups.where(~is_hot).drop(rows_per_key)
    hot = F.broadcast(hot)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key))
