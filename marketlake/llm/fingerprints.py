"""Digests of whole texts that stay close when the text changes a little.

Every run of three bytes is hashed into one of 256 buckets.  The digest tells
for each bucket between which quartiles of the text's own counts it lies, after
one byte for the length on a logarithmic scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.words import pieces, text_bytes

BUCKETS = 256
# Two unrelated texts' buckets lie 1.25 quarters apart on average.
UNRELATED = 1.25 * BUCKETS
LENGTH_STEP = np.log(1.1)


def digests(texts: pa.Array) -> list[str]:
    """The digest of each text, in hex."""
    data, at = text_bytes(texts)
    wide = data.astype(np.uint32)
    # A multiplication spreads the three bytes over the top eight bits.
    runs = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for i, (start, stop) in enumerate(zip(at[:-1], at[1:])):
        if stop - start > 2:
            counts[i] = np.bincount(runs[start : stop - 2], minlength=BUCKETS)
    ranked = np.sort(counts, axis=1)
    quarter = sum((counts > ranked[:, BUCKETS * q // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3))
    packed = quarter[:, 0::4] | quarter[:, 1::4] << 2 | quarter[:, 2::4] << 4 | quarter[:, 3::4] << 6
    length = np.minimum(np.log1p(np.diff(at)) / LENGTH_STEP, 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([length, packed])]


def fingerprint(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by digests: ``columns`` maps each text column to the digest's name.

    Other columns are kept.  Equal texts have equal digests; null counts as empty.
    """
    kept = [c for c in rows.columns if c not in columns]
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` string" for c in columns.values()])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, next(iter(columns))):
                made = [pa.array(digests(piece.column(c)), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + made, [*kept, *columns.values()])

    return rows.select(*kept, *columns).mapInArrow(run, schema)


def likeness(left: Column, right: Column) -> Column:
    """1 for equal digests down to 0 for texts as different as unrelated ones; null if either is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=a.index)
        both = a.notna() & b.notna()
        if both.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), np.uint8).reshape(-1, 1 + BUCKETS // 4) for s in (a, b))
            apart = sum(np.abs((x[:, 1:] >> k & 3).astype(int) - (y[:, 1:] >> k & 3)).sum(axis=1) for k in (0, 2, 4, 6))
            length = np.abs(x[:, 0].astype(int) - y[:, 0])
            out[both] = 1 - np.minimum(apart + length, UNRELATED) / UNRELATED
        return out

    return F.nanvl(compare(left, right), F.lit(None).cast("double"))
