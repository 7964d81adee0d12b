"""Field-level helpers for CSV lines that are too wide to split into columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_FIELD_PATTERN = r'^("(?:[^"]++|"")*+"|[^,]*+)'


def first_csv_field(line: Column) -> Column:
    """Return the line's first field verbatim, including any quotes."""
    quoted = F.regexp_extract(line, FIRST_FIELD_PATTERN, 1)
    return F.when(line.startswith('"'), quoted).otherwise(
        F.substring_index(line, ",", 1)
    )


def require_single_line(field: Column) -> Column:
    """Return the field, raising an error if it contains a line break. One record per line keeps files splittable."""
    escaped = F.replace(
        F.replace(field, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")
    )
    error = F.raise_error(
        F.concat(
            F.lit("A field of a delimited file must not hold a line break: "), escaped
        )
    )
    return F.when(field.contains("\n") | field.contains("\r"), error).otherwise(field)


def quote_csv(field: Column) -> Column:
    """Quote the field if it is empty or contains a comma or a quote."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(require_single_line(field).rlike('^$|[",]'), quoted).otherwise(field)


def unquote_csv(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Inverse of `quote_csv`."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike('(?s)^".*"$'), unquoted).otherwise(field)


def strip_prefix_bytes(text: Column, n_bytes: Column | int) -> Column:
    """Drop the first `n_bytes` bytes of the text. Slicing by bytes avoids scanning every character."""
    return F.substr(text.cast("binary"), F.lit(n_bytes) + 1).cast("string")


def count_cells(fields: Column) -> Column:
    """Count the cells in a string of unquoted, comma-prefixed cells."""
    return F.octet_length(fields) - F.octet_length(F.replace(fields, F.lit(",")))
