"""Technical indicators: moving-average convergence, stochastic K and D, relative strength.

Each is a recursion over a stock's bars, which no window function can express.
Spark groups the bars by stock; a group has one bar for each trading day, so
its size is that of the calendar.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.prices import valid_closes

INDICATORS = ["macd", "macd_signal", "k", "d", "rsi"]
STOCHASTIC_BARS = 9
STRENGTH_BARS = 14


def _smoothed(values: pd.Series, weight: float) -> pd.Series:
    """Each value weighs ``weight`` against all before it; missing ones leave the result as it was."""
    return values.ewm(alpha=weight, adjust=False, ignore_na=True).mean()


def _from_fifty(values: pd.Series) -> pd.Series:
    """``values`` smoothed by a third, from a start of 50 before the first."""
    return _smoothed(pd.concat([pd.Series([50.0]), values]), 1 / 3).iloc[1:]


def _average_strength(changes: pd.Series) -> pd.Series:
    """The mean of the first changes, from which later ones are smoothed in."""
    first = changes.rolling(STRENGTH_BARS).mean().iloc[STRENGTH_BARS : STRENGTH_BARS + 1]
    return _smoothed(pd.concat([first, changes.iloc[STRENGTH_BARS + 1 :]]), 1 / STRENGTH_BARS).reindex(changes.index)


def _of_stock(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("trade_date", ignore_index=True)
    close = bars["close"]
    macd = _smoothed(close, 2 / 13) - _smoothed(close, 2 / 27)
    low = bars["low"].rolling(STOCHASTIC_BARS, min_periods=1).min()
    span = bars["high"].rolling(STOCHASTIC_BARS, min_periods=1).max() - low
    place = (100 * (close - low) / span).where((span != 0) & (bars.index >= STOCHASTIC_BARS - 1))
    k = _from_fifty(place)
    change = close.diff()
    up, down = (_average_strength(c.clip(lower=0)) for c in (change, -change))
    return bars[["stock_code", "trade_date"]].assign(
        macd=macd, macd_signal=_smoothed(macd, 2 / 10), k=k, d=_from_fifty(k.where(place.notna())),
        rsi=(100 * up / (up + down)).where(up + down != 0),
    )


def technical_indicators(bars: DataFrame) -> DataFrame:
    """MACD with its signal line, stochastic K and D, and relative strength, for every bar with a usable close.

    K and D start at 50 and stay as they are before the ninth bar and while the last nine bars
    have no range.  Relative strength is NULL before the fifteenth bar and while the close never moved.
    """
    prices = valid_closes(bars).select("stock_code", "trade_date", *[F.col(c).cast("double") for c in ("high", "low", "close")])
    schema = "stock_code string, trade_date date, " + ", ".join(f"{name} double" for name in INDICATORS)
    found = prices.groupBy("stock_code").applyInPandas(_of_stock, schema)
    return found.select("stock_code", "trade_date", *[F.round(name, 6).alias(name) for name in INDICATORS])
