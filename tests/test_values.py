"""Tests for value parsing and casting, checked against pure-Python reference implementations."""

import decimal
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.amounts import (
    AMOUNT_VALUE_SQL,
    amount_number,
    amount_value,
    cast_amount,
)
from lakeload.functions.dates import parse_iso_date
from lakeload.functions.text import normalize_text, mask_value_pattern
from lakeload.functions.types import infer_type
from lakeload.operators.validation import validation_summary
from lakeload.settings import session_settings
from lakeload.workspace import create_literal_df
from tests.awkward_data import AMOUNTS, DATES
from tests.support import (
    DAY,
    parse_date,
    parse_amount,
    collect_rows,
    sale,
    make_stored_df,
)

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
EXTREME_AMOUNTS = [
    "999999999999999.99",
    "999999999999999.995",
    "9.9999999999999999999999999999999999999999999e14",
    "1000000000000000",
    "-1000000000000000.001",
    "0000000000000000000000000000000000000000012.345",
    "0.004999999999999999999999999999999999999999999999",
    "0e999",
    "1e-999999999",
    "1.7976931348623157e308",
    "1.8e308",
]


def evaluate(spark, texts, *expressions):
    return collect_rows(
        create_literal_df(spark, [(t,) for t in texts], "amount string").select(
            *expressions
        )
    )


def round_to_cents(text):
    if parse_amount(text) is None:
        return None
    if abs(parse_amount(text)) < 1e-9:
        return Decimal(0)
    exact_amount = Decimal(text)
    if exact_amount.copy_abs() >= Decimal("1e15"):
        return None
    return exact_amount.quantize(Decimal("0.01"), decimal.ROUND_HALF_UP)


@hypothesis_settings
@given(st.lists(st.text("0123456789.+-eE ", max_size=8), min_size=150, max_size=150))
@example([*AMOUNTS, *EXTREME_AMOUNTS, "", None])
def test_amount_parsing_matches_python_reference(spark, texts):
    expressions = (
        amount_number("amount"),
        amount_value("amount"),
        F.expr(AMOUNT_VALUE_SQL),
    )
    expected = [
        (parse_amount(text), round_to_cents(text), round_to_cents(text))
        for text in texts
    ]
    assert evaluate(spark, texts, *expressions) == expected


@hypothesis_settings
@given(
    st.lists(
        st.from_regex("[012][09]0[04]-[01][0-3]-[0-3][0189]", fullmatch=True),
        min_size=80,
    )
)
@example([*DATES, "", None, "+024-03-01", "2024-03-1T", "12024-03-01"])
def test_parses_only_valid_dates_in_strict_iso_format(spark, texts):
    assert evaluate(spark, texts, parse_iso_date("amount")) == [
        (parse_date(text),) for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_rejects_non_numeric_text_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, ["1.5", None], cast_amount("amount")) == [
            (1.5,),
            (None,),
        ]
        assert evaluate(spark, ["NaN"], cast_amount("amount", strict=False)) == [
            (None,)
        ]
        with pytest.raises(PySparkException, match="amount is not numeric: 'NaN'"):
            evaluate(spark, ["1.5", "NaN"], cast_amount("amount", "decimal"))


def test_cast_rejects_unsupported_target_type(spark):
    with pytest.raises(ValueError, match="not to 'int'"):
        cast_amount("amount", "int")


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-2", "", None], "bigint"),
        (["9223372036854775807", "-9223372036854775808"], "bigint"),
        (["99999999999999999999", "1"], "string"),
        (["99999999999999999999", "1.5"], "double"),
        (["1.5", "3", "2e-3"], "double"),
        (["1.", "2"], "string"),
        (["true", "FALSE"], "boolean"),
        (["true", "1"], "string"),
        (["007", "010"], "string"),
        (["1", " 2"], "string"),
        (["1", "2\n"], "string"),
        (["2024-03-01", "2024-02-29"], "date"),
        (["2024-02-30", "2024-03-01"], "string"),
        (["2024-03-01 10:00:00", "2024-03-10T02:30:00.25"], "timestamp"),
        (["2024-03-01 24:00:00"], "string"),
        (["2024-03-01 10:00:00", "2024-03-01"], "string"),
        ([None, ""], "string"),
    ],
)
def test_infers_narrowest_type_that_fits_all_values(spark, values, expected):
    assert evaluate(spark, values, infer_type(F.col("amount"))) == [(expected,)]


def test_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    texts = ["Caf\u00e9  Duo", " CAFE\u0301\u00a0duo\r\n", "Cafe Duo", "\u00a0", None]
    assert evaluate(spark, texts, normalize_text(F.col("amount"))) == [
        ("caf\u00e9 duo",),
        ("caf\u00e9 duo",),
        ("cafe duo",),
        ("",),
        (None,),
    ]


def test_value_pattern_masks_only_ascii_digits_and_letters(spark):
    patterns = evaluate(
        spark,
        [" -12.50", "TX-41", "\u00d6l 7\u0663"],
        mask_value_pattern(F.col("amount")),
    )
    assert patterns == [(" -9.9",), ("A-9",), ("\u00d6A 9\u0663",)]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,;|\t"\\', max_size=5), min_size=1, max_size=4), min_size=60
    ),
    st.sampled_from(list(csv_text.SEPARATORS.values())),
)
def test_csv_fields_round_trip(spark, records, separator):
    # A backslash cannot end a quoted value, as it would escape the closing quote.
    records = [[value.rstrip("\\") for value in record] for record in records]

    def serialize_field(value):
        needs_quotes = separator in value or value.startswith('"') or len(value) == 2
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    lines = [separator.join(map(serialize_field, record)) for record in records]
    fields = csv_text.parse_fields(F.col("amount"), separator)
    assert evaluate(spark, lines, fields) == [(record,) for record in records]


def test_exact_and_inexact_summaries_match_on_large_and_invalid_amounts(spark):
    def summarize(amounts, **options):
        df = make_stored_df(
            spark, [(*sale(1, amount=amount), DAY) for amount in amounts]
        )
        return collect_rows(validation_summary(df, **options))

    for exact in (True, False):
        assert summarize(["1e15", "0.50", "NaN"], exact=exact, strict=False) == [
            (3, 1, 1e15 + 0.5, 1)
        ]
        assert summarize(["1e15"], exact=exact) == [(1, 1, 1e15, 0)]
