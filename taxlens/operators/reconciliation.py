"""Declared VAT against the VAT that an enterprise's invoices imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import valid_sale

PERIOD = ("ent_tax_id", "begin_date", "end_date")


def sums_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``total`` to ``periods`` (distinct): the enterprise's ``amount`` from begin to end, both included.

    A period's sum is the running total at its end less the one on the day before it begins,
    so periods may overlap and no day is ever paired with a period. ``daily`` holds one row per
    enterprise and day, which bounds the rows of the largest enterprise by its days.
    """
    ends = F.array(F.struct(F.date_sub("begin_date", 1).alias("day"), F.lit(-1).alias("sign")),
                   F.struct(F.col("end_date").alias("day"), F.lit(1).alias("sign")))
    looked_up = periods.select(*PERIOD, F.explode(ends).alias("at")).select(*PERIOD, "at.day", "at.sign")
    running = F.sum("amount").over(Window.partitionBy("ent_tax_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.unionByName(looked_up, allowMissingColumns=True).withColumn("running", F.coalesce(running, F.lit(0)))
    inside = F.when(F.col("begin_date") <= F.col("end_date"), F.col("sign") * F.col("running")).otherwise(0)
    return totals.where("sign is not null").groupBy(*PERIOD).agg(F.sum(inside).cast("decimal(28,2)").alias("total"))


def vat_reconciliation(filings: DataFrame, lines: DataFrame, input_tax_items: DataFrame) -> DataFrame:
    """One row per enterprise and declared VAT period: ``declared``, ``output_tax``, ``input_tax`` and their ``gap``.

    A gap below zero means that less tax was declared than sales and deductible purchases imply;
    above zero, that invoices are missing. Without any declared amount the gap is null.
    """
    declared = filings.where(F.col("item_nm").contains(config.VAT_RETURN_MARK)).groupBy(*PERIOD).agg(
        F.sum("tax_amt").cast("decimal(28,2)").alias("declared"))
    daily = lines.where(valid_sale(F.col("receipt_flg"))).groupBy("ent_tax_id", F.col("receipt_date").alias("day")).agg(
        F.sum("tax_amt").alias("amount"))
    items = input_tax_items.where("item_no = '12'")
    once = items.select(*[c for c in items.columns if c != "loaded_at"]).distinct()
    deducted = once.groupBy(*PERIOD).agg(F.sum("tax_amt").cast("decimal(28,2)").alias("input_tax"))
    out = declared.join(sums_in_periods(daily, declared.select(*PERIOD)), list(PERIOD)).join(deducted, list(PERIOD), "left")
    zero = F.lit(0).cast("decimal(28,2)")
    out = out.select(*PERIOD, "declared", F.col("total").alias("output_tax"), F.coalesce("input_tax", zero).alias("input_tax"))
    return out.withColumn("gap", (F.col("declared") - (F.col("output_tax") - F.col("input_tax"))).cast("decimal(28,2)"))
