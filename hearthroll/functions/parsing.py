"""Parse typed values from manually entered text. Invalid input returns null instead of raising.

Each parser avoids referencing a subexpression twice. Spark would generate its code twice, and a stage
whose code exceeds 8,000 bytes is interpreted by the JVM instead of JIT-compiled, at a third of the speed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed as padding or thousands separators: ASCII whitespace and the no-break space.
NUMBER_WHITESPACE = " \t\n\v\f\r\N{NO-BREAK SPACE}"

# Accepted number formats. Whitespace may appear anywhere, and the decimal separator may be a comma.
_SPACES = f"[{NUMBER_WHITESPACE}]*"
_SIGN = f"{_SPACES}(?:[+-]{_SPACES})?"
_DIGITS = f"[0-9][0-9{NUMBER_WHITESPACE}]*"
_FRACTION = f"[.,][0-9{NUMBER_WHITESPACE}]*"
NUMBER_PATTERN = rf"\A{_SIGN}(?:{_DIGITS}(?:{_FRACTION})?|[.,]{_SPACES}{_DIGITS})(?:[eE]{_SIGN}{_DIGITS})?\z"
ID_PATTERN = rf"\A{_SIGN}{_DIGITS}(?:{_FRACTION})?\z"
BLANK_PATTERN = rf"\A{_SPACES}\z"


def text_or_null(text: Column) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and other whitespace are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def number_text(text: Column) -> Column:
    """Remove whitespace and replace commas with dots: ``2 661,10`` becomes ``2661.10``."""
    # These chained byte-level replacements are faster than a single ``translate``.
    for space in NUMBER_WHITESPACE:
        text = F.replace(text, F.lit(space))
    return F.replace(text, F.lit(","), F.lit("."))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = F.when(text.rlike(NUMBER_PATTERN), number_text(text)).cast("double")
    # Modulo infinity leaves finite values unchanged and yields NaN for values that overflowed to infinity.
    return F.nanvl(number % float("inf"), F.lit(None))


def to_int(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null on 32-bit overflow."""
    return to_double(text).try_cast("int")


def to_bigint(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null on 64-bit overflow."""
    # Exclude exactly 2^63, which the cast would clamp to the maximum bigint.
    return F.nullif(to_double(text), F.lit(2.0**63)).try_cast("bigint")


def to_id(text: Column) -> Column:
    """Parse an integer without casting to double, so IDs above 2^53 stay exact. Any fractional part is dropped."""
    return F.when(
        text.rlike(ID_PATTERN), F.substring_index(number_text(text), ".", 1)
    ).try_cast("bigint")


def is_valid_id(house_id: Column) -> Column:
    """Return true if a cleaned ID is non-null and non-negative. The result is never null."""
    return F.coalesce(house_id >= 0, F.lit(False))


def to_year(text: Column, first: int, last: int) -> Column:
    """Parse a year, truncating any fractional part. Return null outside the inclusive range ``first..last``."""
    valid_years = F.sequence(F.lit(first), F.lit(last), F.lit(1))
    return F.get(valid_years, F.try_subtract(to_int(text), F.lit(first)))
