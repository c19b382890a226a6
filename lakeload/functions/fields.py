"""Transaction field names and missing-value checks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

TRANSACTION_FIELDS = ("transaction_id", "customer_id", "amount", "product", "date")
PROCESSED_DATE_COLUMN = "processed_date"

# Spark pushes separate predicates down to Parquet, but takes a minute to plan thousands of them.
_MAX_SEPARATE_PREDICATES = 16


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that dots and spaces in a CSV header are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def has_value(df: DataFrame, name: str) -> Column:
    """Check whether the column has a value. The result is never null.

    An empty string counts as missing, because CSV cannot distinguish it from null. A
    floating-point NaN also counts as missing. Spaces and strings such as ``NULL`` are valid values.
    """
    column = F.col(quoted(name))
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return column.isNotNull() & (column != "")
    if isinstance(data_type, (FloatType, DoubleType)):
        return column.isNotNull() & ~F.isnan(column)
    return column.isNotNull()


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check whether all ``columns`` (default: all of ``df``) have a value. Never returns null."""
    names = columns or df.columns
    if len(names) <= _MAX_SEPARATE_PREDICATES:
        return reduce(and_, [has_value(df, name) for name in names])
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    values = [
        quoted(n) if n in string_columns else F.when(has_value(df, n), "filled")
        for n in names
    ]
    # array_contains returns false only if no value is empty or null.
    return F.array_contains(F.array(*values), "").eqNullSafe(False)


def missing_fields(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS
) -> Column:
    """Return the comma-separated names of ``columns`` with missing values, or an empty string."""
    return F.concat_ws(",", *[F.when(~has_value(df, name), name) for name in columns])


def row_hash(columns: Sequence[str], *seeds: Column) -> Column:
    """Compute a 64-bit hash of ``columns`` that also depends on which of them are null."""
    values = [F.col(quoted(name)) for name in columns]
    return F.xxhash64(*seeds, *values, *[value.isNull() for value in values])
