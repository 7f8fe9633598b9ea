"""Give every row a value of its group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is hot from this share of the rows on, so there are at most as many hot groups.
HOT_SHARE = 1000


def join_group_values(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``groups`` (one row per key, its number of ``rows`` and any values) to its rows; nulls are one key.

    Groups with a thousandth of all rows or more, of which there are at most a thousand, are
    broadcast, so that their rows stay where they are. Only the others are shuffled by key.
    """
    total = groups.agg(F.sum("rows")).first()[0] or 0
    named = groups.withColumnRenamed(key, "group_key").drop("rows")
    is_hot = groups["rows"] * HOT_SHARE >= total
    hot, rest = named.filter(is_hot), named.filter(~is_hot)
    same = rows[key].eqNullSafe(named["group_key"])
    found = rows.join(F.broadcast(hot), same, "inner")
    if rest.isEmpty():
        return found.drop("group_key")
    cold = rows.join(F.broadcast(hot.select("group_key")), same, "left_anti")
    return found.unionByName(cold.join(rest, cold[key].eqNullSafe(rest["group_key"]), "inner")).drop("group_key")
