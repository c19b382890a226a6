"""Recover transactions from malformed CSV lines that a standard read would drop or misparse.

A line whose field count differs from the header's is parsed under several hypotheses: a decimal
comma in the amount was treated as a separator, the product contains separators, fields are missing
at some position, or there are extra trailing fields. The parse in which the most fields match
their expected patterns is selected. Repairs are row-level and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions import csv_text
from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.functions.fields import TRANSACTION_FIELDS, is_complete
from lakeload.sources.uploads import explode_lines, with_header

_CUSTOMER_ID_PATTERN = r" *[A-Za-z]{1,3}[0-9]+ *\z"
_COMPACT_DATE_PATTERN = (
    r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01]) *\z"
)
_NUMBER_PATTERN = (
    rf"(?!{_COMPACT_DATE_PATTERN})[+-]?(?:[0-9]+|[0-9]*[.,][0-9]+)(?:[eE][+-]?[0-9]+)?"
)
# Expected format of each field, lenient enough to match common dirty values.
FIELD_PATTERNS = {
    "transaction_id": r"^ *(?:[A-Za-z]+-)?[0-9]+(?:[.]0)? *\z",
    "customer_id": f"^{_CUSTOMER_ID_PATTERN}",
    "amount": rf"^ *\p{{Sc}}?{_NUMBER_PATTERN}(?: [A-Z]{{3}})? *\z",
    "product": rf"^(?!{_CUSTOMER_ID_PATTERN})[^\p{{L}}0-9]*+\p{{L}}",
    "date": rf"^ *(?:[0-9]{{2,4}}[-/.][0-9]{{2}}[-/.][0-9]{{2,4}}|{_COMPACT_DATE_PATTERN})",
}
# Score penalty for each repair. By comparison, each field that matches its pattern scores 1.
REPAIR_COSTS = {
    "decimal_comma": 0.1,
    "extra_fields": 0.2,
    "missing_fields": 0.2,
    "split_product": 0.3,
}

_DECIMAL_COMMA_PATTERN = r"^ *[+-]?[0-9]+,[0-9]{1,2} *\z"
_FIELD_INDEX_COLUMNS = {name: f"{name}_place" for name in TRANSACTION_FIELDS}
_LAYOUT_COLUMNS = [
    "header",
    "has_header",
    "separator",
    "width",
    *_FIELD_INDEX_COLUMNS.values(),
]


def repair_lines(uploads_df: DataFrame) -> DataFrame:
    """Return one row per data line with its five fields, applied ``repairs`` and ``outcome``.

    Each file is parsed with its own separator and column order; files without a header use the
    default order. The outcome is ``intact``, ``repaired``, ``incomplete`` (a field is still
    missing, as values are never imputed) or ``not_data`` (a repeated header, or no values).
    """
    line = F.col("line")
    has_header = F.col("has_header")
    parsed = F.col("reading")
    lines_df = explode_lines(
        _with_layout(uploads_df), ["upload_id", "header_no", *_LAYOUT_COLUMNS]
    )
    body_df = lines_df.filter(~has_header | (F.col("line_no") > F.col("header_no")))
    tokenized_df = body_df.withColumn(
        "texts", csv_text.parse_fields(line, F.col("separator"))
    )
    is_header = (has_header & (line == F.col("header"))) | F.array_contains(
        "texts", TRANSACTION_FIELDS[0]
    )
    is_data = ~is_header & (F.array_max("texts") != "")
    parsed_df = with_columns_no_inline(
        tokenized_df, {"reading": F.when(is_data, _select_best_parse())}
    )

    amount = parsed["amount"]
    has_decimal_comma = amount.rlike(_DECIMAL_COMMA_PATTERN)
    fields = {name: parsed[name] for name in TRANSACTION_FIELDS}
    fields["amount"] = F.when(
        has_decimal_comma, F.translate(amount, ",", ".")
    ).otherwise(amount)
    repair_flags = {
        "no_header": ~has_header,
        "separator": F.col("separator") != ",",
        "column_order": F.array(*_FIELD_INDEX_COLUMNS.values())
        != F.lit(list(range(len(TRANSACTION_FIELDS)))),
        **{name: parsed[name] for name in REPAIR_COSTS},
        "decimal_comma": has_decimal_comma,
    }
    applied_repairs = [
        F.when(parsed.isNotNull() & is_applied, name)
        for name, is_applied in repair_flags.items()
    ]
    repaired_df = parsed_df.withColumns(
        {**fields, "repairs": F.concat_ws(",", *applied_repairs)}
    )
    outcome = (
        F.when(parsed.isNull(), "not_data")
        .when(~is_complete(repaired_df, TRANSACTION_FIELDS), "incomplete")
        .when(F.col("repairs") != "", "repaired")
        .otherwise("intact")
    )
    return repaired_df.select(
        "upload_id", "line_no", *TRANSACTION_FIELDS, "repairs", outcome.alias("outcome")
    )


def _with_layout(uploads_df: DataFrame) -> DataFrame:
    """Add each file's separator, column count and the index of each field (-1 if absent)."""
    default_names = F.lit(list(TRANSACTION_FIELDS))
    names = F.col("names")
    headers_df = (
        with_header(uploads_df)
        .withColumn("separator", csv_text.detect_separator(F.col("header")))
        .withColumn("names", csv_text.parse_header(F.col("header"), F.col("separator")))
        .withColumn("has_header", F.arrays_overlap(names, default_names))
        .withColumn(
            "names", F.when(F.col("has_header"), names).otherwise(default_names)
        )
    )
    field_indices = {
        index_column: csv_text.find_column_index(names, name)
        for name, index_column in _FIELD_INDEX_COLUMNS.items()
    }
    return with_columns_no_inline(
        headers_df, {"width": F.array_size(names), **field_indices}
    )


def _select_best_parse() -> Column:
    """Parse a line as is if its field count matches, otherwise with the best-scoring hypothesis."""
    width = F.col("width")
    field_count = F.array_size("texts")
    zero = F.lit(0)
    extra_count = field_count - width
    # The number of hypotheses is fixed regardless of line length.
    long_line_hypotheses = [
        _build_parse_hypothesis(F.lit(amount_separators), product_separators, width)
        for amount_separators in (0, 1)
        for product_separators in (
            zero,
            F.least(extra_count - amount_separators, F.lit(1)),
            extra_count - amount_separators,
        )
    ]
    short_line_hypotheses = [
        _build_parse_hypothesis(
            zero, zero, F.least(F.greatest(field_index, zero), field_count)
        )
        for field_index in [*map(F.col, _FIELD_INDEX_COLUMNS.values()), field_count]
    ]
    hypotheses = F.when(extra_count > 0, F.array(*long_line_hypotheses)).otherwise(
        F.array(*short_line_hypotheses)
    )
    best_parse = F.array_max(
        F.transform(F.transform(hypotheses, _parse_with_hypothesis), _scored)
    )["reading"]
    direct_parse = F.struct(
        width.alias("gap_at"),
        *[
            csv_text.get_field_at(F.col("texts"), F.col(index_column)).alias(name)
            for name, index_column in _FIELD_INDEX_COLUMNS.items()
        ],
        *[F.lit(False).alias(name) for name in REPAIR_COSTS],
    )
    return F.when(extra_count == 0, direct_parse).otherwise(best_parse)


def _build_parse_hypothesis(
    amount_separators: Column, product_separators: Column, gap_start: Column
) -> Column:
    """Build a struct of the separator counts in amount and product and the first missing index."""
    return F.struct(
        amount_separators.alias("amount"),
        product_separators.alias("product"),
        gap_start.alias("gap_at"),
    )


def _parse_with_hypothesis(assumed: Column) -> Column:
    """Parse the five fields under a hypothesis, with a flag per repair in :data:`REPAIR_COSTS`."""
    tokens = F.col("texts")
    embedded_separators = {name: assumed[name] for name in ("amount", "product")}
    extra_count = (
        F.array_size(tokens)
        - F.col("width")
        - embedded_separators["amount"]
        - embedded_separators["product"]
    )
    gap_start = assumed["gap_at"]
    gap_size = F.greatest(-extra_count, F.lit(0))

    def extract_field(name: str) -> Column:
        field_index = F.col(_FIELD_INDEX_COLUMNS[name])
        start = field_index - F.when(field_index >= gap_start, gap_size).otherwise(0)
        for other_field, separator_count in embedded_separators.items():
            start += F.when(
                F.col(_FIELD_INDEX_COLUMNS[other_field]).between(0, field_index - 1),
                separator_count,
            ).otherwise(0)
        field_tokens = F.slice(
            tokens, start + 1, embedded_separators.get(name, F.lit(0)) + 1
        )
        text = F.call_function("array_join", field_tokens, F.col("separator"))
        is_present = (field_index >= 0) & ~field_index.between(
            gap_start, gap_start + gap_size - 1
        )
        return F.when(is_present, F.nullif(text, F.lit(""))).alias(name)

    repair_flags = {
        "decimal_comma": embedded_separators["amount"] > 0,
        "extra_fields": extra_count > 0,
        "missing_fields": gap_size > 0,
        "split_product": embedded_separators["product"] > 0,
    }
    return F.struct(
        gap_start.alias("gap_at"),
        *map(extract_field, TRANSACTION_FIELDS),
        *[repair_flags[name].alias(name) for name in REPAIR_COSTS],
    )


def _scored(reading: Column) -> Column:
    """Return a (score, parse) struct. Ties favour the later gap, as truncation is most common."""
    match_scores = [
        F.when(reading[name].rlike(pattern), 1.0).otherwise(0.0)
        for name, pattern in FIELD_PATTERNS.items()
    ]
    costs = [
        F.when(reading[name], cost).otherwise(0.0)
        for name, cost in REPAIR_COSTS.items()
    ]
    is_valid = ~reading["decimal_comma"] | reading["amount"].rlike(
        _DECIMAL_COMMA_PATTERN
    )
    score = F.when(is_valid, sum(match_scores) - sum(costs))
    return F.struct(score.alias("score"), reading.alias("reading"))
