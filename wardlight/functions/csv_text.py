"""Expressions for parsing CSV stored in a string column: records, fields, null tokens and type casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in source files, whether quoted or not.
NULL_TOKENS = (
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

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED = r'(?:"(?:[^"]++|"")*+"?+)?+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_WHOLE_NUMBER = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(_strip_bom(content), F.lit(_RECORD), 0)


def first_line(content: Column) -> Column:
    """Return the first non-empty line of the file content, or an empty string if there is none."""
    return F.regexp_extract(
        content, rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without removing their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+)"), 1
    )


def unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(header: Column) -> Column:
    return F.transform(split_raw_fields(header), unquote)


def parse_typed_value(name: str, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null for null tokens and invalid values.

    Strings are not trimmed, so codes keep their leading zeros. Integers may be padded with spaces
    or have a zero fractional part, as is common for IDs exported from a spreadsheet.
    """
    column = f"`{name}`"
    value = f"try_cast({column} AS {data_type})"
    if data_type == "double":
        value = f"nanvl({value}, NULL)"
    elif data_type in ("int", "bigint"):
        value = f"if({column} RLIKE r'{_WHOLE_NUMBER}', try_cast(substring_index({column}, '.', 1) AS {data_type}), NULL)"
    return F.expr(f"if({column} IN {NULL_TOKENS}, NULL, {value})")


def parse_decimal(name: str) -> Column:
    """Cast decimal strings, with optional sign, exponent and padding, to double. Other values become null."""
    return F.when(F.col(name).rlike(_DECIMAL_NUMBER), F.col(name).try_cast("double"))


def _strip_bom(content: Column) -> Column:
    return F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
