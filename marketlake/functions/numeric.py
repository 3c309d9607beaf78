"""Exact decimal arithmetic.

Spark divides decimals to a limited scale and then rounds again, which can
round a true ``x.xx4999996`` up.  The ratios here are computed in integers:
for ``d > 0``, ``round(n / d)`` half away from zero is
``sign(n) * ((2|n| + d) div 2d)``, which is exact for every input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _units(col: Column, scale: int) -> Column:
    """A decimal with ``scale`` fractional digits as an integral decimal(38,0)."""
    return (col.cast("decimal(38,18)") * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_quotient(num: Column, den: Column) -> Column:
    """``round(num / den)`` half away from zero for integral ``num``, ``den``.

    Returns a long; NULL when ``den`` is NULL or 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    n_pos = F.when(d < 0, -n).otherwise(n)
    d_pos = F.abs(d)
    q = F.call_function("div", F.abs(n_pos) * 2 + d_pos, d_pos * 2)
    return F.when(d != 0, F.when(n_pos < 0, -q).otherwise(q))


def ratio_round(
    num: Column,
    den: Column,
    *,
    num_scale: int = 2,
    den_scale: int = 2,
    out_scale: int = 2,
    factor: int = 1,
    precision: int = 10,
) -> Column:
    """``round(num / den * factor, out_scale)`` half away from zero, exactly.

    ``num`` and ``den`` are decimals (or integers) with at most ``num_scale`` and
    ``den_scale`` fractional digits.  The result is ``decimal(precision, out_scale)``
    and NULL when either side is NULL, ``den`` is 0 or the ratio does not fit.
    """
    num, den = _c(num), _c(den)
    n = _units(num, num_scale) * F.lit(factor * 10 ** (den_scale + out_scale))
    d = _units(den, den_scale) * F.lit(10**num_scale)
    q = rounded_quotient(n, d)
    return (q.cast("decimal(38,0)") / F.lit(10**out_scale)).try_cast(f"decimal({precision},{out_scale})")


def pct_change(cur: Column, prev: Column, *, scale: int = 2, precision: int = 10) -> Column:
    """``round((cur - prev) / prev * 100, 2)`` half away from zero for decimal(10,2) prices."""
    cur, prev = _c(cur), _c(prev)
    return ratio_round(cur - prev, prev, num_scale=2, den_scale=2, out_scale=scale,
                       factor=100, precision=precision)


def round_half_away(x: Column, scale: int, *, precision: int = 10) -> Column:
    """Round a double half away from zero through its shortest decimal text.

    ``1.005`` prints as ``1.005`` and rounds to ``1.01``, as a person reading the
    number would; the value is then held as ``decimal(precision, scale)``.
    """
    return F.round(x.cast("string").cast("decimal(38,12)"), scale).cast(f"decimal({precision},{scale})")


def nullif_zero(col: Column) -> Column:
    return F.when(col != 0, col)


EPOCH = "1970-01-01 00:00:00"
_ID_OFFSET = 2**63  # shifts any bigint id into [0, 2^64)
_ID_SPAN = 10**20  # > 2^64, so the shifted id never reaches the timestamp digits


def time_then_id_key(ts: Column, ident: Column) -> Column:
    """An exact decimal(38,0) key ordering rows by (timestamp, id).

    ``micros_since_epoch * 10^20 + (id + 2^63)``: the id part is always in
    [0, 10^20), so comparing keys compares timestamps first and ids second.
    A fixed-width key lets ``min_by`` / ``max_by`` run as hash aggregates.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))
    shifted = ident.cast("decimal(38,0)") + F.lit(str(_ID_OFFSET)).cast("decimal(38,0)")
    return (micros.cast("decimal(38,0)") * F.lit(str(_ID_SPAN)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")
