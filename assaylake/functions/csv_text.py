"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader aligns the columns of all files in a scan by position and does not number
records. Each delivered file has its own header and needs exact lineage, so it is parsed with
these expressions instead.

A quote opens a quoted cell only at the start of a cell, and a backslash is an ordinary character.
All quantifiers are possessive: matching takes linear time and constant stack for any cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.names import normal_header

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_NEXT_RECORD_PATTERN = rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_RECORD_PATTERN})"


def records(content: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(_NEXT_RECORD_PATTERN), 1), ""
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def cells(record: Column) -> Column:
    """Split a record into an array of unquoted values."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    unquoted = F.transform(raw_cells, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record has an unterminated quoted cell."""
    closed_cell_pattern = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
    return ~line.rlike(rf"\A{closed_cell_pattern}(?:,{closed_cell_pattern})*+\z")


def header(content: Column) -> Column:
    """Return a file's normalized column names, or an empty array if it has no records."""
    header_record = F.regexp_extract(content, _NEXT_RECORD_PATTERN, 1)
    column_names = F.transform(cells(header_record), normal_header)
    return F.when(header_record != "", column_names).otherwise(F.array())
