"""Numeric parsing for raw feed columns, and arithmetic that is safe on invalid values.

The parsers are applied to dozens of columns at once, so they are SQL templates that need only one JVM
call. They are deliberately short: the JVM does not JIT-compile generated methods larger than
8,000 bytes, and exceeding that limit makes cleaning three times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT = 2**31 - 1

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER_PATTERN = r"[+-]?+\d++(?:\.\d*+)?+"


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'^\s*+{pattern}\s*+\z'"


def _is_safe_to_cast(column: str) -> str:
    """Return a SQL predicate that rejects the extra formats a cast accepts: padding, ``1f`` or ``0x1p3``.

    This fast path lets nearly all values skip a regex match that costs more than the cast itself.
    """
    quoted = f"`{column}`"
    ends_in_digit = f"contains('0123456789', substr({quoted}, -1))"
    return f"{quoted} >= '+' AND {ends_in_digit} AND NOT contains({quoted}, 'x') AND NOT contains({quoted}, 'X')"


def parse_int(column: str) -> Column:
    """Parse a string column as a 32-bit integer, truncating fractions (``3.7`` is 3); invalid values become null."""
    integer_part = f"substring_index(`{column}`, '.', 1)"
    return F.expr(
        f"try_cast(if({_matches_pattern(column, _INTEGER_PATTERN)}, {integer_part}, NULL) AS INT)"
    )


def parse_float(column: str) -> Column:
    """Parse decimal or scientific notation as a finite 32-bit float; anything else, including ``NaN``, becomes null."""
    is_parsable = (
        f"{_is_safe_to_cast(column)} OR {_matches_pattern(column, DECIMAL_PATTERN)}"
    )
    value = f"try_cast(if({is_parsable}, `{column}`, NULL) AS FLOAT)"
    # Overflow yields infinity, and inf - inf is NaN. Spark evaluates the common subexpression only once.
    return F.expr(f"if(isnan({value} - {value}), NULL, {value})")


def sql_double(number: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{number!r}')"


def safe_divide(dividend: str | Column, divisor: str | Column) -> Column:
    """Divide in double precision, returning null unless the divisor is positive."""
    return F.try_divide(dividend, F.greatest(divisor, F.lit(0.0)))


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents so that sums are exact, rounding half away from zero."""
    cents = F.col(column).cast("double") * 100
    return F.when(cents < 0, F.ceil(cents - 0.5)).otherwise(F.floor(cents + 0.5))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
