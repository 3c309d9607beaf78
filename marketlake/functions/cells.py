"""Cleaning of raw feed cells (strings) into typed values.

Feeds deliver every cell as text.  The rules shared by all loaders:

* cells are trimmed of white space (and, for CSV, of quotes);
* thousands separators are removed from amount cells;
* ``'-'`` and the empty string mean "missing";
* any other text that is not a plain number makes the whole row unusable.

``parse_*`` functions therefore return a pair: the parsed value, and a flag
telling whether the cell was malformed (present, not a missing marker, and not
a number).  Callers turn the flag into a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A signed whole number; feeds sometimes write one with a fraction of zeros.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# A stock code: exactly four ASCII digits.
STOCK_CODE_PATTERN = r"^[0-9]{4}$"
# Cell values that stand for "no value".
MISSING_MARKERS = ("-", "")


def clean_cell(cell: Column, *, strip_quotes: bool = False) -> Column:
    """Trim white space (including the ideographic space) and optionally quotes."""
    out = F.regexp_replace(cell, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    if strip_quotes:
        out = F.regexp_replace(out, r'^[\s\p{Z}"]+|[\s\p{Z}"]+$', "")
    return out


def is_missing(cleaned: Column) -> Column:
    return cleaned.isin(*MISSING_MARKERS)


def parse_decimal(cleaned: Column, dtype: str = "decimal(20,2)", *, strip_commas: bool = True):
    """Return ``(value, malformed)`` for a cleaned decimal cell; missing -> NULL."""
    text = F.regexp_replace(cleaned, ",", "") if strip_commas else cleaned
    ok = text.rlike(DECIMAL_PATTERN)
    value = F.when(~is_missing(cleaned) & ok, (text).try_cast(dtype))
    malformed = cleaned.isNotNull() & ~is_missing(cleaned) & (~ok | value.isNull())
    return value, malformed


def parse_long(cleaned: Column, *, missing_as_zero: bool = True):
    """Return ``(value, malformed)`` for a cleaned integer cell; missing -> 0 or NULL."""
    text = F.regexp_replace(cleaned, ",", "")
    ok = text.rlike(INTEGER_PATTERN)
    parsed = F.substring_index(text, ".", 1).try_cast("bigint")
    missing_value = F.lit(0).cast("bigint") if missing_as_zero else F.lit(None).cast("bigint")
    value = F.when(is_missing(cleaned) | cleaned.isNull(), missing_value).when(ok, parsed)
    malformed = cleaned.isNotNull() & ~is_missing(cleaned) & (~ok | parsed.isNull())
    return value, malformed


def is_stock_code(cleaned: Column) -> Column:
    return F.coalesce(cleaned.rlike(STOCK_CODE_PATTERN), F.lit(False))
