"""Parsing helpers and options for the pipeline's three CSV dialects.

* **Source CSV** is sent by sites: a header, LF or CRLF, and doubled quotes inside quoted cells.
* **Landing CSV** is written by the streaming jobs: no header, trimmed values and backslash escapes.
* **Plain split** is how a delimited text table reads either one: every comma is a delimiter, quotes
  are literal characters and `\\N` is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweir.functions.text import empty_as_null

# Set the line separator explicitly: a carriage return inside a value breaks auto-detection.
LINE_OPTIONS = {"lineSep": "\n"}
LANDING_CSV_OPTIONS = {"multiLine": "true", **LINE_OPTIONS}

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
# A record ends at the first line terminator outside a quoted cell. Empty lines don't match.
_SOURCE_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_CELL}|"|\r(?!\n))++'
_CELL_AND_COMMA = rf"({_QUOTED_CELL}|[^,]*+),"


def split_csv_records(csv_text: Column) -> Column:
    """Split a source CSV file into an array of record strings, starting with the header."""
    without_bom = F.when(
        csv_text.startswith(_BYTE_ORDER_MARK), F.substr(csv_text, F.lit(2))
    )
    return F.regexp_extract_all(
        without_bom.otherwise(csv_text), F.lit(_SOURCE_RECORD), 0
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def source_cells(record: Column) -> Column:
    """Split a source CSV record into unquoted, untrimmed cells. Empty cells become null."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    cells = F.when(record.contains('"'), F.transform(quoted_cells, _unquote))
    return F.transform(cells.otherwise(F.split(record, ",")), empty_as_null)
