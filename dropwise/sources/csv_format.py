"""Spark CSV options for the files that the library reads and writes."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# A Unicode noncharacter, which is reserved for internal use and so does not occur in exchanged text.
NONCHARACTER = chr(0xFDD0)

# Sentinel value that will not collide with real data.
_NULL_MARKER = f"{NONCHARACTER}null-4f1c9a7e52d8b036{NONCHARACTER}"

TIMESTAMP_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]"

# Escape quotes by doubling them (RFC 4180) and use UTC. Without charToEscapeQuoteEscaping, NUL also acts as an escape.
_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "timeZone": "UTC"}

# With column pruning enabled, a "" followed by a quoted comma misaligns the remaining columns. Disabling it
# tokenizes every cell, at about 5% overhead. Type conversion still applies only to the columns a query needs.
_BASE_READ_OPTIONS = _DIALECT | {"columnPruning": "false"}

# Options for upstream files. Require a full date, since Spark's default parser reads "202308" as a year.
READ_OPTIONS = _BASE_READ_OPTIONS | {
    "timestampFormat": TIMESTAMP_FORMAT,
    "enableDateTimeParsingFallback": "false",
}

# Options for files exported from typed data. With the null sentinel, only an unquoted empty cell is null and ""
# is an empty string. Timestamps need no validation, so use Spark's default parser, which is five times as fast.
EXPORT_READ_OPTIONS = _BASE_READ_OPTIONS | {"nullValue": _NULL_MARKER}

# Disable Spark's default whitespace trimming on write. Readers strip a byte order mark (BOM) at the start of a
# line; setting it as the comment character forces the writer to quote such a cell.
WRITE = _DIALECT | {
    "comment": "\ufeff",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Round-trips values written with WRITE. Set the line separator explicitly so it is not inferred from a quoted cell.
OUTPUT_READ_OPTIONS = EXPORT_READ_OPTIONS | {"multiLine": "true", "lineSep": "\n"}


def truncate_extra_cells(line: Column, num_cells: int) -> Column:
    """Replace everything after the first `num_cells` cells with one empty cell. Spark fails on too many cells."""
    cell_pattern = r'(?:"[^"]*+")*+[^,]*+'
    return regexp_replace(line, rf"(?s)\A((?:{cell_pattern},){{{num_cells}}}).+", "$1")
