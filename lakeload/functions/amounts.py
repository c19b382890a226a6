"""Parse amounts from strings. All expressions are independent of the session's ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(38,2)"
MONEY_LIMIT = 1e15

# A decimal number with an optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for the common amount format. Matches are always in range and need no further check.
PLAIN_NUMBER_PATTERN = r"^-?+[0-9]{1,15}+(?:[.][0-9]*+)?+\z"
# Values just below the limit round up to it as doubles. A first nonzero digit of 9 identifies them.
_LEADING_NINE_PATTERN = "^[^1-9]*+9"

# SQL equivalent of ``amount_value`` for a column named amount.
AMOUNT_VALUE_SQL = f"""CASE
    WHEN amount RLIKE r'{PLAIN_NUMBER_PATTERN}' THEN try_cast(amount AS {MONEY_TYPE})
    WHEN NOT amount RLIKE r'{NUMBER_PATTERN}' THEN NULL
    WHEN abs(try_cast(amount AS DOUBLE)) < 0.001 THEN 0
    WHEN abs(try_cast(amount AS DOUBLE)) < {MONEY_LIMIT}
      OR abs(try_cast(amount AS DOUBLE)) = {MONEY_LIMIT} AND amount RLIKE '{_LEADING_NINE_PATTERN}'
    THEN try_cast(amount AS {MONEY_TYPE})
END"""


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def is_numeric(text: Column | str) -> Column:
    """Check that the text is a finite number, unlike ``NaN``, ``$5`` or ``1,5``. Null stays null."""
    text = _as_column(text)
    is_finite = F.abs(text.try_cast("double")) <= sys.float_info.max
    return text.rlike(PLAIN_NUMBER_PATTERN) | (text.rlike(NUMBER_PATTERN) & is_finite)


def amount_number(text: Column | str) -> Column:
    """Parse the text to the nearest double, or null if it is not numeric."""
    text = _as_column(text)
    return F.when(is_numeric(text), text.try_cast("double"))


def amount_value(text: Column | str) -> Column:
    """Parse the text to a decimal with two places, rounding half away from zero.

    Returns null if the text is not numeric or its absolute value is 1e15 or more. The string is
    cast directly to decimal, never through a double, so ``1.005`` rounds to 1.01.
    """
    text = _as_column(text)
    decimal_value = text.try_cast(MONEY_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    in_range = (magnitude < MONEY_LIMIT) | (
        (magnitude == MONEY_LIMIT) & text.rlike(_LEADING_NINE_PATTERN)
    )
    return (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), decimal_value)
        .when(~text.rlike(NUMBER_PATTERN), None)
        # Special-case near-zero values: the decimal cast cannot handle exponents like 1e-999999999.
        .when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE))
        .when(in_range, decimal_value)
    )


def sum_money(value: Column | str) -> Column:
    """Sum money values exactly, with enough precision for any row count; null if there are none."""
    return F.sum(_as_column(value).cast("decimal(28,2)"))


def cast_amount(
    column: Column | str, to: str = "double", strict: bool = True
) -> Column:
    """Cast an amount string to ``"double"`` or ``"decimal"`` (exact cents). Null stays null.

    Invalid values fail the query if ``strict`` is set, and become null otherwise.
    """
    converters = {"double": amount_number, "decimal": amount_value}
    if to not in converters:
        raise ValueError(f"amounts convert to {' or '.join(converters)}, not to {to!r}")
    text = _as_column(column).cast("string")
    converted = converters[to](text)
    if not strict:
        return converted
    error_reason = F.when(is_numeric(text), "too large for cents").otherwise(
        "not numeric"
    )
    cast_error = F.raise_error(
        F.format_string("amount is %s: '%s'", error_reason, text)
    )
    return F.coalesce(converted, F.when(text.isNotNull(), cast_error))
