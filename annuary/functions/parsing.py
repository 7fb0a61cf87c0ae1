"""Parse provider text into typed values. Invalid input becomes null, with or without ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, rint, substring, upper, when

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A bare cast would also accept "1d", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming a set of characters is slow, and nearly all text has printable ASCII at both ends.
    is_trimmed = text.between("!", "~") & _last_byte(text).between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(_WHITESPACE)))


def country_key(name: Column) -> Column:
    """Normalize a country name to the trimmed, uppercase key used in fact tables."""
    return upper(strip(name))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so they don't propagate into sums and maxima."""
    return when(value.between(-sys.float_info.max, sys.float_info.max), value)


def int_or_null(value: Column) -> Column:
    """Cast to a 32-bit integer, returning null for fractional or out-of-range values."""
    return when(value == rint(value), value.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and ASCII padding; null if invalid."""
    return finite_or_null(_parse_double(text))


def parse_year(text: Column) -> Column:
    """Parse a whole number in any numeric format: ``2019.0`` is 2019 and ``2019.5`` is null."""
    return int_or_null(_parse_double(text))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def _parse_double(text: Column) -> Column:
    # If the text starts with a nonzero digit and ends with a digit, the cast is strict enough.
    can_skip_regex = text.between("1", ":") & _last_byte(text).between(b"0", b"9")
    return when(can_skip_regex | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _last_byte(text: Column) -> Column:
    return substring(text.cast("binary"), -1, 1)
