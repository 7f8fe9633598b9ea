"""Column-expression helpers shared by the operators (all JVM-side, no UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxlens import config


def as_date(value) -> dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month end, as SQL does."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


class YearWindows:
    """Y1 = [as_of - 1 year, as_of) and Y0 = the year before, as dates and 'yyyy-MM' bounds."""

    def __init__(self, as_of):
        self.as_of = as_of_date = as_date(as_of)
        self.y1_start = add_months(as_of_date, -12)
        self.y0_start = add_months(as_of_date, -24)
        self.end = as_of_date
        self.mon_end = as_of_date.strftime("%Y-%m")
        self.mon_y1 = self.y1_start.strftime("%Y-%m")
        self.mon_y0 = self.y0_start.strftime("%Y-%m")

    def months_y1(self) -> list[str]:
        """The 12 months of Y1 as 'yyyy-MM'."""
        return [add_months(first_of_month(self.y1_start), i).strftime("%Y-%m") for i in range(12)]

    def in_y1_date(self, c: Column) -> Column:
        return (c >= F.lit(self.y1_start)) & (c < F.lit(self.end))

    def in_y0_date(self, c: Column) -> Column:
        return (c >= F.lit(self.y0_start)) & (c < F.lit(self.y1_start))

    def in_y1_mon(self, c: Column) -> Column:
        return (c >= F.lit(self.mon_y1)) & (c < F.lit(self.mon_end))

    def in_y0_mon(self, c: Column) -> Column:
        return (c >= F.lit(self.mon_y0)) & (c < F.lit(self.mon_y1))

    def in_y1y0_mon(self, c: Column) -> Column:
        return (c >= F.lit(self.mon_y0)) & (c < F.lit(self.mon_end))

    def in_y1y0_date(self, c: Column) -> Column:
        return (c >= F.lit(self.y0_start)) & (c < F.lit(self.end))


def idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exactly: (a - a mod b) is a multiple of b."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places), half up, for non-negative integer counts; null when den is 0.

    Integer arithmetic keeps ratios such as 1/8 exact, so x.xxxx5 always rounds up.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    rounded = idiv(F.lit(2 * scale) * n + d, F.lit(2) * d)
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))


def round_half_up_int(num: Column, den: Column) -> Column:
    """round(num / den) half up, as a long, for non-negative integers; null when den is 0."""
    n = num.cast("long")
    d = den.cast("long")
    return F.when(d > 0, idiv(F.lit(2) * n + d, F.lit(2) * d))


def decimal_growth(cur: Column, base: Column, places: int = 4) -> Column:
    """round((cur - base) / base, places) as double; null when base is null or 0."""
    ratio = F.try_divide(cur - base, base)
    return F.when(base.isNotNull() & (base != 0), F.round(ratio, places).cast("double"))


def money_wan(c: Column) -> Column:
    """Amount in units of 10,000 yuan, rounded to 2 places, as double."""
    return F.round(c / F.lit(10000), 2).cast("double")


def normalise_buyer(c: Column) -> Column:
    """Delete line feeds, tabs and ASCII spaces from a buyer name (null stays null)."""
    return F.translate(c, "\n\t ", "")


def valid_sale(flag: Column) -> Column:
    return flag.isin(*config.VALID_SALE_FLAGS)


def valid_purchase(flag: Column) -> Column:
    return flag.isNotNull() & (flag != F.lit(config.VOID_PURCHASE_FLAG))
