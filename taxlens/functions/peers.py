"""Peer ranking inside an industry, in pieces that no single task has to hold.

The rank of a value counts the pool members of its industry that are strictly greater.
Equal values are counted first, which combines before the shuffle. The distinct values of
an industry are then dealt by their leading digits into some hundred slices, each slice
counts on its own, and the totals of the slices above it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from taxlens.session import materialize


def _entries(df: DataFrame, greater: dict[str, tuple[str, Column]]) -> Column:
    """One (rank name, exact value, float value, in pool) per value column; only one of both values is used."""
    found = []
    for name, (value, pool) in greater.items():
        is_float = isinstance(df.schema[value].dataType, (DoubleType, FloatType))
        exact, rough = (F.lit(0), F.col(value)) if is_float else (F.col(value), F.lit(0.0))
        found.append(F.struct(F.lit(name).alias("__name"), exact.cast("decimal(28,2)").alias("__exact"),
                              rough.cast("double").alias("__float"), F.when(pool, 1).otherwise(0).alias("__pool")))
    return F.explode(F.array(*found)).alias("__entry")


def _slice() -> Column:
    """The number of digits of a value and its first two: never less for a larger value."""
    value = F.col("__exact") + F.col("__float").cast("decimal(28,10)")
    digits = F.ltrim(F.translate(F.abs(value).cast("decimal(38,10)").cast("string"), ".", ""), F.lit("0"))
    return F.when(value == 0, 0).otherwise(F.signum(value.cast("double")) * (100 * F.length(digits) + F.left(digits, F.lit(2)).cast("int"))).cast("int")


def _greater_members(entries: DataFrame, by: tuple) -> DataFrame:
    """For each distinct value of a group, the number of pool members above it."""
    group = [*by, "__name"]
    distinct = entries.groupBy(*group, "__exact", "__float").agg(F.sum("__pool").alias("__members"))
    sliced = distinct.withColumn("__slice", _slice()).repartition(*group, "__slice")
    before = lambda keys, *order: Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*group, "__slice").agg(F.sum("__members").alias("__sum")).select(
        *group, "__slice", F.coalesce(F.sum("__sum").over(before(group, "__slice")), F.lit(0)).alias("__above"))
    within = F.coalesce(F.sum("__members").over(before([*group, "__slice"], "__exact", "__float")), F.lit(0))
    ranked = sliced.withColumn("__within", within).join(totals, [*group, "__slice"])
    return ranked.select(*group, "__exact", "__float", (F.col("__within") + F.col("__above")).alias("__greater"))


def peer_counts(df: DataFrame, greater: dict[str, tuple[str, Column]], group_values: dict[str, Column],
                by: tuple = ("indu_cd",), key: tuple = ("ent_tax_id",)) -> DataFrame:
    """Add peer counts to ``df``, which has one row per ``key``. A row without a group has no peers.

    ``greater`` maps a new column to (value column, pool condition): how many pool members of
    the row's group have a strictly greater value. Null values are never greater, and a null
    target has no greater peer, as in SQL. ``group_values`` maps a new column to an aggregate
    over the rows of the group. ``df`` is read three times, so it is written once first.
    """
    df = materialize(df, "peers")
    groups = df.groupBy(*by).agg(*[value.alias(name) for name, value in group_values.items()])
    entries = df.select(*key, *by, _entries(df, greater)).select(*key, *by, "__entry.*").where("__exact is not null and __float is not null")
    ranked = entries.join(_greater_members(entries, by), [*by, "__name", "__exact", "__float"])
    wide = ranked.select(*key, "__greater").withColumnRenamed("__greater", next(iter(greater))) if len(greater) == 1 else ranked.groupBy(*key).agg(
        *[F.max(F.when(F.col("__name") == name, F.col("__greater"))).alias(name) for name in greater])
    out = df.join(wide, list(key), "left").join(groups, list(by), "left")
    return out.withColumns({name: F.coalesce(name, F.lit(0)).cast("long") for name in greater})
