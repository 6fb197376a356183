"""Expressions for splitting raw CSV lines into fields and strictly parsing their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketline.functions.numbers import is_finite

# Tokens treated as null in source files when they match the entire field.
MISSING_TOKENS = (
    "",
    "null",
    "NULL",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear on long names. Only a leading quote starts a quoted field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_INTEGER = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed."""
    has_balanced_quotes = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_balanced_quotes, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional ``.0`` suffix, without an intermediate cast to double."""
    return F.when(
        text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite number in ASCII digits. A plain cast would also accept padding, hex and suffixes."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse a number like :func:`parse_decimal`, also accepting the infinity literals in typed table exports."""
    return F.when(
        text.rlike(r"(?i)\A[+-]?inf(?:inity)?\z"), text.try_cast("double")
    ).otherwise(parse_decimal(text))


def parse_text(text: Column) -> Column:
    """Return the text unchanged, preserving case and whitespace."""
    return text
