"""String parsing expressions for ids, paths, numbers and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    try_element_at,
    url_decode,
    when,
)

# A plain cast would also accept "NaN", "inf" and "5d".
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def strip_agency_prefix(identifier: Column) -> Column:
    """Drop everything up to and including the first underscore, if there is one."""
    return substr(identifier, instr(identifier, "_") + 1)


def parent_folder(path: Column) -> Column:
    """Return the path segment before the file name, or null if there is none."""
    return nullif(try_element_at(split(path, "/"), lit(-2)), lit(""))


def decode_uri(path: Column) -> Column:
    """Percent-decode a file URI without converting plus signs to spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def relative_path(uri: Column, depth: int) -> Column:
    """Return the decoded path of a file URI with its first ``depth`` directories removed."""
    return decode_uri(
        regexp_replace(uri, rf"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    )


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other input."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_rounded_int(text: Column) -> Column:
    """Parse a decimal string as an integer, rounding half away from zero."""
    return F.round(to_double(text)).try_cast("int")


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. ``from_csv`` needs a fixed column count."""
    quote_aware_split = regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
