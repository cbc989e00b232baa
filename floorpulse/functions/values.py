"""Column expressions for validating and converting scalar values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, length, lit, lpad, when

ColumnOrName = Column | str

DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def or_blank(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Uses a range check to allow predicate pushdown."""
    number = as_column(number)
    return number.isNotNull() & number.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(number: ColumnOrName) -> Column:
    return when(is_finite(number), as_column(number))


def parse_number(text: ColumnOrName, pattern: str = DECIMAL_PATTERN) -> Column:
    """Cast a string to double if it fully matches `pattern`, otherwise return null."""
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast("double"))


def first_match(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def status_bits(status_word: ColumnOrName, min_digits: int = 8) -> Column:
    """Format a 32-bit status word as a binary string, zero-padded to `min_digits` and never truncated.

    Negative values return the full 32-bit two's complement.
    """
    bits = F.bin(as_column(status_word).cast("long").bitwiseAND(0xFFFFFFFF))
    return lpad(bits, greatest(length(bits), lit(min_digits)), "0")
