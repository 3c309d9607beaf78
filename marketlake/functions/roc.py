"""ROC (Minguo) calendar conversions.

The ROC year is the western year minus 1911: ``115/04/01`` is 2026-04-01,
``1150415`` is 2026-04-15 and ``11503`` is March 2026.  Add 1911 before
building the date so that leap days are judged in the western year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROC_OFFSET = 1911


def roc_compact_to_date(raw: Column) -> Column:
    """``yyyMMdd`` (exactly 7 ASCII digits) -> date; any other text or an impossible date -> NULL."""
    ok = raw.rlike(r"^[0-9]{7}$")
    year = (F.substring(raw, 1, 3)).try_cast("int") + ROC_OFFSET
    text = F.format_string("%04d%s", year, F.substring(raw, 4, 4))
    return F.when(ok, F.try_to_date(text, "yyyyMMdd"))


def date_to_roc_text(d: Column) -> Column:
    """date -> ``yyy/MM/dd`` with the ROC year."""
    text = F.format_string("%d/%02d/%02d", F.year(d) - ROC_OFFSET, F.month(d), F.dayofmonth(d))
    return F.when(d.isNotNull(), text)


def roc_year_to_western(roc_year: Column) -> Column:
    return roc_year + ROC_OFFSET


def roc_month_to_date(year_month: Column) -> Column:
    """ROC ``yyyMM`` month label -> first day of that month (NULL when malformed)."""
    ok = year_month.rlike(r"^[0-9]{4,5}$")
    n = F.length(year_month)
    year = F.substring(year_month, F.lit(1), n - 2).try_cast("int") + ROC_OFFSET
    month = (F.substring(year_month, n - 1, F.lit(2))).try_cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))
