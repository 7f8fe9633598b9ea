"""Which filing pages, and which rows on them, break the rules of their form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What a page must show to be usable, checked in this order: reason, form, table, row (None: any
# row of the table) and a pattern for the row's text. Tables and rows count from 1.
ENTERPRISE = "[A-Z0-9]{15}"
PERIOD = "^[^0-9]*([0-9]+[^0-9]+){5}[0-9]+[^0-9]*$"  # the digits of two dates
PAGE_RULES = (
    ("wrong_title", "balance_sheet", 1, None, "资产负债表"),
    ("wrong_title", "profit_statement", 1, None, "利润表"),
    ("wrong_title", "purchases", 1, None, "申报抵扣明细"),
    ("no_enterprise", "index", 1, 3, ENTERPRISE),
    ("no_enterprise", "general_vat", 2, 1, ENTERPRISE),
    ("no_enterprise", "small_vat", 2, 1, ENTERPRISE),
    ("no_enterprise", "purchases", 1, 5, ENTERPRISE),
    ("bad_period", "general_vat", 1, 5, PERIOD),
    ("bad_period", "small_vat", 2, 3, PERIOD),
    ("bad_period", "input_tax", 1, 4, PERIOD),
)
# What a data row must look like: table, allowed numbers of cells, and for each number the places
# of its amounts (negative ones count from the end).
ROW_RULES = {
    "index": (2, {7: ()}),
    "balance_sheet": (2, {8: (3, 4, 7, 8)}),
    "profit_statement": (2, {4: (3, 4)}),
    "general_vat": (3, {6: (-4, -3, -2, -1), 7: (-4, -3, -2, -1)}),
    "small_vat": (3, {6: (-4, -3, -2, -1), 7: (-4, -3, -2, -1)}),
    "input_tax": (2, {3: (3,), 5: (3, 4, 5)}),
    "purchases": (2, {8: (6, 7), 9: (5, 6), 10: (6, 7)}),
}
AMOUNT = r"^(─*|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))$"
BLANKS = r"[\s 　\x1c-\x1f\x85]"


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def filing_rejects(grid: DataFrame) -> DataFrame:
    """Rejected pages (``row_no`` 0) and rows, each with its first ``reason``.

    ``grid`` holds the cells of all pages with their ``form``. A page that breaks a rule of its
    form gives one row; of the others, each data row with a wrong number of cells or with an
    amount that is no number gives one. White space never counts. Rows without digits are
    headings. Pages of an unknown form are not judged.
    """
    texts = F.transform("texts", lambda t: F.regexp_replace(t, BLANKS, ""))
    rows = grid.select("path", "form", "nth", "row_no", texts.alias("texts")).withColumn("line", F.concat_ws(" ", "texts"))
    page = Window.partitionBy("path")
    reasons = []
    for reason, form, table, row, pattern in PAGE_RULES:
        place = (F.col("nth") == table) & (F.lit(True) if row is None else F.col("row_no") == row)
        line = F.array_join("texts", "" if pattern == PERIOD else " ")
        met = F.max(place & line.rlike(pattern)).over(page)
        reasons.append(F.when((F.col("form") == form) & ~met, reason))
    judged = rows.withColumn("page_reason", F.coalesce(*reasons))

    width, wrong = F.size("texts"), []
    for form, (table, shapes) in ROW_RULES.items():
        amounts = _any([(width == cells) & ~F.replace(F.element_at("texts", place), F.lit(",")).rlike(AMOUNT)
                        for cells, places in shapes.items() for place in places])
        here = (F.col("form") == form) & (F.col("nth") == table)
        wrong.append(F.when(here & ~width.isin(*shapes), "bad_width").when(here & amounts, "bad_amount"))
    row_reason = F.when((F.col("row_no") > 0) & F.col("line").rlike("[0-9]"), F.coalesce(*wrong))
    # Every page has one line of its own, before its tables.
    reason = F.when(F.col("page_reason").isNull(), row_reason).when(F.col("nth") == 0, F.col("page_reason"))
    return judged.select(F.col("path").alias("page_path"), "form", "row_no", reason.alias("reason")).filter("reason is not null")
