"""Shared derived tables of one run, built lazily from the source tables under a root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from taxlens import config
from taxlens.operators import warehouse as wh
from taxlens.operators.reports import enterprise_names
from taxlens.session import materialize
from taxlens.sources.tables import Warehouse


class RunContext:
    """The conformed inputs every job starts from.

    Each property is a lazy DataFrame; nothing runs until a job acts. A job with one
    output is one plan, in which the optimizer reuses the exchange of a derived table
    that several branches read (the current lines feed the monthly summary, the
    profile and the main-product sums). A job that acts several times (writes its
    outputs, then returns them) sets ``shared`` so that each derived table is written
    once to the checkpoint folder and read back by every action.
    """

    def __init__(self, spark: SparkSession, root: str, today=config.DEFAULT_TODAY, shared: bool = False):
        self.spark = spark
        self.root = root
        self.today = today
        self.shared = shared
        self.src = Warehouse(spark, root)

    def _keep(self, df: DataFrame, name: str = "derived") -> DataFrame:
        """Materialize a derived table that several branches of one job read.

        The table is written once into the shared checkpoint folder: later plans start
        from a small leaf instead of re-deriving (and re-analysing) the whole lineage,
        and a lost executor costs a re-read, not a recomputation.
        """
        if not self.shared:
            return df
        return materialize(df, name)

    @cached_property
    def lines(self) -> DataFrame:
        lines = wh.current_receipt_lines(self.src.receipt_lines, self.src.tax_id_moves, wh.ANALYTIC_COLUMNS)
        return self._keep(lines, "lines")

    @cached_property
    def monthly(self) -> DataFrame:
        return self._keep(wh.monthly_sales_summary(self.lines), "monthly")

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(wh.enterprise_profile(self.lines, self.src.tax_code_names, self.today), "profile")

    @cached_property
    def names(self) -> DataFrame:
        return self._keep(enterprise_names(self.lines), "names")

    @cached_property
    def filings(self) -> DataFrame:
        return self._keep(wh.clean_filings(self.src.tax_filings), "filings")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._keep(wh.valid_purchases(self.src.purchase_lines), "purchases")

    @cached_property
    def input_tax(self) -> DataFrame:
        return self.src.input_tax_items
