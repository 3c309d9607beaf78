"""CSV bodies held as text columns.

A landed CSV file is one string.  It is split into lines (CR, LF and CRLF all
end a line), numbered from 0 (the header), and each line is split into cells
by a quote-aware pattern, so a quoted ``"1,234"`` stays one cell.  Blank lines
are skipped.  All of this runs as column expressions inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"  # UTF-8 byte-order mark as decoded text
LINE_BREAK = r"\r\n|\r|\n"
# One cell after its comma: a quoted string (with doubled quotes inside) or any run of
# non-commas.  Runs are possessive, so that a cell's length costs no stack.
CELL_PATTERN = r',("[^"]*+"(?:"[^"]*+")*+|[^,]*+)'


def body_lines(body: Column) -> Column:
    """The lines of a CSV body with the byte-order mark removed."""
    return F.split(F.regexp_replace(body, "^" + BOM, ""), LINE_BREAK)


def split_cells(line: Column) -> Column:
    """Raw cells of one CSV line (quotes still attached)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)
