"""Running totals over an ordered table of any size, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.session import materialize


def running_totals(rows: DataFrame, order: list[Column], value: str, within: list[str] | None = None) -> DataFrame:
    """Add ``before`` (sum of ``value`` over all earlier rows) and ``index`` (their number).

    Rows are dealt to partitions by ranges of ``order``, so a frequent value of the first
    columns spreads over many tasks. Each range counts on its own; the totals of the
    ranges before it (one row per range) are then added. ``order`` must tell all rows
    apart. With ``within``, whose columns must lead ``order``, totals restart at each of
    their values. An empty table stays empty.
    """
    keys = within or []
    spread = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        spread.groupBy("_range", *keys)
        .agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_range", *keys,
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        )
    )
    counted = spread.withColumns({
        "before": F.coalesce(F.sum(value).over(whole), F.lit(0)),
        "index": F.count(F.lit(1)).over(whole),
    })
    same = [counted[k].eqNullSafe(ranges[k]) for k in ["_range", *keys]]
    joined = counted.join(ranges, same, "left")
    return joined.select(
        *[counted[c] for c in rows.columns],
        (F.col("before") + F.col("_sum_before")).alias("before"),
        (F.col("index") + F.col("_rows_before")).alias("index"),
    )
