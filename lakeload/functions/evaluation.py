"""Prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent the optimizer from inlining them.

    Use this for columns that parse text and are then filtered on or repeated. Spark inlines a
    regular column's expression into every downstream filter that references it, and defers its
    evaluation until after an explode. It does neither for generator output, so the columns are
    wrapped in a single-row generator.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    computed_df = df.withColumn("_computed", F.explode(F.array(columns_struct)))
    return computed_df.withColumns(
        {name: computed_df["_computed"][name] for name in columns}
    ).drop("_computed")
