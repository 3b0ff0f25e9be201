"""Column expressions for parsing the CSV dialect shared by all sources.

Fields are separated by commas and records end in LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from creditlake.functions.parsing import full_match

# Field values treated as null, matched exactly. These are the defaults of pandas' CSV reader.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
SAFE_INTEGER_PATTERN = r"[+-]?\d{1,18}"

# All quantifiers are possessive, so a field of any length is matched without backtracking or recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, keeping the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a raw record into unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def present(field: Column) -> Column:
    """Return the field, or null if it is one of `NULL_MARKERS`."""
    return when(find_in_set(field, lit(",".join(NULL_MARKERS))) == 0, field)


def decimal_number(field: Column) -> Column:
    """Parse the field as a double, returning null unless it is a plain decimal number."""
    return when(full_match(field, DECIMAL_PATTERN), field.try_cast("double"))
