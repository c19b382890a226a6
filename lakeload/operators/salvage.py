"""Recover values that a typed load rejects only because of their formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.amounts import amount_value
from lakeload.functions.dates import parse_iso_date
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete
from lakeload.functions.types import parse_bigint
from lakeload.operators.cleaning import filter_complete_transactions, get_rejected_rows

# (pattern, replacement) pairs that normalize alternative formats, applied in order after trimming.
ID_REWRITE_RULES = [
    (r"^(?:[A-Za-z]+-)?0*([0-9]+?)(?:[.]0+)?\z", "$1"),
]
AMOUNT_REWRITE_RULES = [
    (r"^\p{Sc} ?| ?(?:\p{Sc}|(?<= )[A-Z]{3})\z", ""),
    (r"^([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2"),
]
DATE_REWRITE_RULES = [
    (r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?\z", ""),
    (r"^([0-9]{4})/?([0-9]{2})/?([0-9]{2})\z", "$1-$2-$3"),
    (r"^([0-9]{2})[/.]([0-9]{2})[/.]([0-9]{4})\z", "$3-$2-$1"),
]
_CURRENCY_PATTERN = r"^\p{Sc}|\p{Sc}\z|(?<= )[A-Z]{3}\z"


def salvage_rows(raw: DataFrame) -> DataFrame:
    """Return the complete rows that a typed load rejects, with best-effort parsed values.

    Prefixes and padding are stripped from ids, currency markers from amounts, and the time of day
    from dates. Decimal commas become points, and dates that end in the year are parsed day first.
    The original strings are kept alongside ``id``, ``value`` and ``day``, which are null if parsing
    fails. ``currency`` is reported, but amounts are not converted. ``day_is_ambiguous`` flags dates
    that give a different valid date when parsed month first. ``recovered`` is true if all three
    values were parsed unambiguously.
    """
    parsed_columns = {
        "id": parse_bigint(_apply_rewrite_rules("transaction_id", ID_REWRITE_RULES)),
        "value": amount_value(_apply_rewrite_rules("amount", AMOUNT_REWRITE_RULES)),
        "day": parse_iso_date(_apply_rewrite_rules("date", DATE_REWRITE_RULES)),
    }
    rejected_rows = get_rejected_rows(filter_complete_transactions(raw)).select(
        "file_id", *TRANSACTION_FIELDS
    )
    parsed_rows = rejected_rows.withColumns(parsed_columns)
    month_first_rules = [
        *DATE_REWRITE_RULES[:-1],
        (DATE_REWRITE_RULES[-1][0], "$3-$1-$2"),
    ]
    is_ambiguous = F.coalesce(
        parse_iso_date(_apply_rewrite_rules("date", month_first_rules)) != F.col("day"),
        F.lit(False),
    )
    return parsed_rows.withColumns(
        {
            "currency": F.regexp_substr(F.trim("amount"), F.lit(_CURRENCY_PATTERN)),
            "day_is_ambiguous": is_ambiguous,
            "recovered": is_complete(parsed_rows, list(parsed_columns)) & ~is_ambiguous,
        }
    )


def _apply_rewrite_rules(column_name: str, rules: list[tuple[str, str]]) -> Column:
    text = F.trim(column_name)
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text
