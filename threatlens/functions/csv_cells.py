"""Parse single-line CSV records whose column count isn't known in advance.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Here each file
has its own columns, and lines with malformed quoting must be detected and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def split_record(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a cell from :func:`split_record`."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
