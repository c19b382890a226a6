"""Normalize and profile free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Spaces, tabs, line breaks and no-break spaces.
_WHITESPACE_PATTERN = r"[ \t\r\n\u00a0]+"


def _normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC, for which Spark has no built-in function.

    ASCII is already in NFC, so only non-ASCII values are sent to the Python worker. The UDF is
    defined locally so that it is pickled by value and executors do not need this package.
    """

    @F.pandas_udf(StringType())
    def nfc_udf(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC")

    return F.coalesce(
        nfc_udf(F.when(F.octet_length(text) > F.length(text), text)), text
    )


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), _WHITESPACE_PATTERN, " "))


def normalize_text(text: Column) -> Column:
    """Apply NFC, then :func:`normalize_case_and_whitespace`. Use on distinct values, not all rows."""
    return normalize_case_and_whitespace(_normalize_nfc(text))


def mask_value_pattern(text: Column) -> Column:
    """Replace each run of ASCII digits with ``9`` and each run of ASCII letters with ``A``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of a single ASCII ``character`` in the text."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(character), F.lit(""))
    )
