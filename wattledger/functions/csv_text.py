"""Record counting for CSV text stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, regexp_count

# A quote opens a quoted section only at the start of a field. Possessive quantifiers keep
# matching iterative rather than recursive, regardless of record length.
_CELL = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD = rf"(?![\r\n]|\z){_CELL}(?:,{_CELL})*+"


def csv_row_count(content: Column) -> Column:
    """Count the records after the header, ignoring empty lines and newlines in quoted fields."""
    return greatest(regexp_count(content, lit(_RECORD)) - 1, lit(0)).cast("bigint")
