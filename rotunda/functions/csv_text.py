"""Parse CSV files stored as values in a string column.

Spark's CSV reader assumes one header for all input and ``from_csv`` parses a single record with a
fixed schema, whereas each landed roster has its own columns. The patterns use possessive
quantifiers, so matching takes linear time and long cells cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The closing quote is optional so that a file truncated inside a quoted cell still parses.
_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"?+'
_CELL_PATTERN = f"(?:{_QUOTED_PATTERN})?+[^,]*"
# A quote opens a quoted cell only at the start of a cell, and a CR is special only at end of line.
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n|\z))++'


def parse_csv_header(text: Column) -> Column:
    """Parse the first line into an array of column names."""
    return csv_cells(F.rtrim(F.substring_index(text, "\n", 1), F.lit("\r")))


def split_csv_records(text: Column) -> Column:
    """Split a file into LF- or CRLF-terminated records, header included. Skips blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def csv_cells(record: Column) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"((?:[^"]+|"")*+)"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
