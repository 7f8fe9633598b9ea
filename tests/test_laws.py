"""Laws of the merge jobs: independent of row order and partitioning, idempotent, batch-order free."""

from __future__ import annotations

from pyspark.sql import functions as F
from taxlens.operators import warehouse as wh
from taxlens.sources.tables import Warehouse

from comparing import data_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_lines_ignore_order_and_partitioning(spark):
    src = Warehouse(spark, data_dir("odd"))
    lines = src.receipt_lines
    shuffled = lines.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    _same(wh.current_receipt_lines(lines, src.tax_id_moves), wh.current_receipt_lines(shuffled, src.tax_id_moves))


def test_current_lines_are_idempotent_without_moves(spark):
    src = Warehouse(spark, data_dir("odd"))
    no_moves = src.tax_id_moves.limit(0)
    once = wh.current_receipt_lines(src.receipt_lines, no_moves)
    _same(wh.current_receipt_lines(once, no_moves), once)
