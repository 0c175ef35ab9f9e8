"""Column-level cleaning rules. Invalid values become null; rows are never dropped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanmart.functions.numbers import MAX_INT

_NUMBER_PLACEHOLDER_PATTERN = r"(?s)^ *+__.*__ *+\z"

# Match the components of a duration such as "10 Years and 9 Months".
_YEARS_PATTERN = r"(?<!\d)(\d++)\s++Years"
_MONTHS_PATTERN = r"(?<!\d)(\d++)\s++Months"


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"if(`{column}` = '', NULL, `{column}`)")


def strip_underscores(column: str) -> Column:
    """Remove all underscores, which source exports leave around numbers, as in ``40_``."""
    return F.expr(f"replace(`{column}`, '_', '')")


def is_number_placeholder(column: str) -> Column:
    """Return whether the value is a placeholder wrapped in double underscores, such as ``__10000__``."""
    return F.expr(f"`{column}` RLIKE r'{_NUMBER_PLACEHOLDER_PATTERN}'")


def clean_number_text(column: str) -> Column:
    """Prepare a numeric string for parsing: return null for a placeholder, otherwise strip underscores."""
    return F.expr(
        f"if(`{column}` RLIKE r'{_NUMBER_PLACEHOLDER_PATTERN}', NULL, replace(`{column}`, '_', ''))"
    )


def null_if_out_of_range(column: str, lower_bound: int, upper_bound: int) -> Column:
    """Replace values outside the inclusive range ``[lower_bound, upper_bound]`` with null."""
    value = F.col(column)
    return F.when(value.between(lower_bound, upper_bound), value)


def null_if_negative(column: str) -> Column:
    """Replace negative values with null."""
    return F.expr(f"if(`{column}` < 0, NULL, `{column}`)")


def zero_if_negative(column: str) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = F.col(column)
    return F.when(value < 0, 0).otherwise(value)


def null_if_underscores(column: str) -> Column:
    """Trim the string, returning null if it contains only underscores."""
    trimmed = F.trim(column)
    return F.when(~trimmed.rlike(r"^_+\z"), trimmed)


def null_if_token(column: str, token: str) -> Column:
    """Trim the string, returning null if it equals the missing-value sentinel ``token``."""
    return F.nullif(F.trim(column), F.lit(token))


def duration_in_months(column: str) -> Column:
    """``10 Years and 9 Months`` as 129; null if either part is missing or the total overflows."""
    years, months = (
        F.regexp_extract(column, pattern, 1).try_cast("double")
        for pattern in (_YEARS_PATTERN, _MONTHS_PATTERN)
    )
    total_months = years * 12 + months
    return F.when(total_months.between(0, MAX_INT), total_months.cast("int"))
