"""Business constants in one place: thresholds, curves, market size and match strings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default run date and scoring date of the bundled sample warehouse.
DEFAULT_TODAY = dt.date(2019, 10, 10)
DEFAULT_AS_OF = dt.date(2019, 10, 1)

# Number of enterprises the peer ranks are scaled to ("rank among N enterprises").
MARKET_SIZE = 198765

# Sales invoice flags that count as a valid sale.
VALID_SALE_FLAGS = ("0", "1")
# Purchase deduction flag that marks a void purchase.
VOID_PURCHASE_FLAG = "*"

# Unknown product tax code: 19 zeros.
UNKNOWN_TAX_CODE = "0" * 19

# Form-name fragments used to pick filings.
VAT_MARK = "增值税"                      # any VAT form
VAT_RETURN_MARK = "增值税纳税申报表"        # a VAT return
SMALL_TAXPAYER_MARK = "小规模纳税人适用"     # small-taxpayer form
TOTAL_LABEL = "合计"                     # label of a closing total row
GAP_MONTH_SEPARATOR = "，"               # separator of gap month lists (U+FF0C)
GOODS_LIST_PLACEHOLDER = "详见销货"        # "see goods list" detail placeholder

# Indicator ids in report order.
INDICATORS = tuple(f"I{i}" for i in range(1, 14))

# Scorecard sections and their indicators.
SECTIONS = {
    "industry": ("I1",),
    "standing": ("I2", "I3", "I4", "I5", "I6", "I7"),
    "stability": ("I8", "I9", "I10"),
    "growth": ("I11", "I12", "I13"),
}

# Screening outcomes: (new apply_status, refusal reason, audit code).
OUTCOME_STATUS = {
    "gaps": ("3", "断档", "1"),
    "stale": ("4", "申报数据缺失", "1"),
    "low_score": ("14", "分低", "11"),
    "push": ("6", None, "3"),
}


@dataclass(frozen=True)
class Thresholds:
    """Gate, cutoff and warning thresholds; all comparisons are strict."""

    min_active_months: int = 10          # continuity gate
    small_taxpayer_max_age_days: int = 105
    score_cutoff: float = 40.0           # push when total > cutoff
    inactivity_days: tuple = (60, 90, 120)      # grade 1, 2, 3 when days exceed
    decline_pct: tuple = (-20.0, -30.0, -50.0)  # grade 1, 2, 3 when pct below
    rank_rise_pct: tuple = (20.0, 30.0, 50.0)   # grade 1, 2, 3 when change exceeds
    watch_days: int = 15
    funnel_growth: float = 0.087


THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Weights:
    """Scorecard weights per indicator. The default is equal weights."""

    weights: dict = field(default_factory=lambda: {i: 1.0 / 13 for i in INDICATORS})
