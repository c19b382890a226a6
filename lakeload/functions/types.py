"""Type inference for string columns.

Each value maps to a bitmask of candidate types. A bitwise AND over the column leaves the types
compatible with all values, so inference is a single built-in aggregate over every value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.dates import DATE_PATTERN, parse_iso_date

_ALL_TYPES = _BOOLEAN, _WHOLE, _BIGINT, _DOUBLE, _DATE, _TIMESTAMP = 1, 2, 4, 8, 16, 32

# Reject leading zeros so that codes such as 007 remain strings.
_INTEGER_PATTERN = "-?+(?:0|[1-9][0-9]*+)"
_DOUBLE_PATTERN = _INTEGER_PATTERN + "(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_TIMESTAMP_PATTERN = (
    DATE_PATTERN + "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]++)?+"
)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^(?:{pattern})\z")


def parse_bigint(text: Column) -> Column:
    """Parse an unpadded integer string as a bigint, returning null if it is invalid."""
    return F.when(_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def candidate_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a value, or null for a null or empty string."""
    sorts_after_digits = text >= ":"
    is_boolean = (F.octet_length(text) <= 5) & _full_match(text, "(?i)true|false")
    bigint_bit = F.when(text.try_cast("bigint").isNotNull(), _BIGINT).otherwise(0)
    is_timestamp = (
        _full_match(text, _TIMESTAMP_PATTERN)
        & parse_iso_date(text.substr(1, 10)).isNotNull()
    )
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(sorts_after_digits, F.when(is_boolean, _BOOLEAN).otherwise(0))
        .when((F.octet_length(text) == 10) & parse_iso_date(text).isNotNull(), _DATE)
        .when(
            ~text.contains(".") & _full_match(text, _INTEGER_PATTERN),
            bigint_bit + (_WHOLE | _DOUBLE),
        )
        .when(_full_match(text, _DOUBLE_PATTERN), _DOUBLE)
        .when(is_timestamp, _TIMESTAMP)
        .otherwise(0)
    )


def narrowest_type_name(type_mask: Column) -> Column:
    """Return the name of the narrowest Spark type in a :func:`candidate_type_mask` bitmask.

    Integers that overflow 64 bits remain ``string``, because a double would lose precision.
    """

    def has_bit(bit: int) -> Column:
        return type_mask.bitwiseAND(bit) != 0

    return (
        F.when(has_bit(_BOOLEAN), "boolean")
        .when(has_bit(_BIGINT), "bigint")
        .when(has_bit(_WHOLE), "string")
        .when(has_bit(_DOUBLE), "double")
        .when(has_bit(_DATE), "date")
        .when(has_bit(_TIMESTAMP), "timestamp")
        .otherwise("string")
    )


def infer_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits every value, or ``string`` if there are none."""
    return narrowest_type_name(F.bit_and(candidate_type_mask(text)))


def infer_dominant_type(type_mask: Column, count: Column, share: float) -> Column:
    """Aggregate bitmask counts to the narrowest type that fits at least ``share`` of the values."""

    def bit_if_dominant(bit: int) -> Column:
        match_count = F.sum(F.when(type_mask.bitwiseAND(bit) != 0, count))
        return F.when(
            match_count >= share * F.sum(F.when(type_mask.isNotNull(), count)), bit
        ).otherwise(0)

    return narrowest_type_name(sum(map(bit_if_dominant, _ALL_TYPES)))
