"""Keeping one row per key: the newest version of a line, the first load of a filing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (which must decide every tie).

    Rows of a fact table are nearly unique per key, so the rows are shuffled by key
    and sorted once there. The filter is written as ``rank - 1 == 0`` on purpose: the
    optimizer turns a plain ``rank == 1`` into an extra map-side sort and limit before
    the shuffle, which pays a second sort of the whole table to drop almost nothing.
    (Top-k windows over aggregated rows keep that map-side limit; it is what keeps a
    hot seller's counterparties from reaching one task.)
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") - 1 == 0).drop("__rn")
