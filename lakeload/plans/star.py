"""Star schema of transaction facts, with stable surrogate keys for customers and products."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.fields import TRANSACTION_FIELDS, PROCESSED_DATE_COLUMN
from lakeload.operators.cleaning import filter_complete_transactions
from lakeload.operators.skew import join_lookup
from lakeload.sources.catalog import read_table, register_table
from lakeload.sources.parquet_files import (
    append_parquet,
    read_parquet_or_empty,
    replace_partitions,
)
from lakeload.workspace import Stored, materialize

# Maps each dimension to its natural key column. Values are matched exactly, without normalization.
DIMENSIONS = {"customer": "customer_id", "product": "product"}
_SURROGATE_KEYS = [f"{name}_key" for name in DIMENSIONS]


class StarSchema:
    """The ``facts``, ``customer`` and ``product`` tables in ``database``, stored under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self._spark = spark
        self._database = database
        self._root = root

    def load(self, raw: DataFrame, as_of: dt.date) -> None:
        """Load the complete rows as the facts for ``as_of`` and add any new dimension values.

        Dimensions are append-only and are written first. Each load overwrites its own fact
        partition, so a load interrupted at any point can safely be rerun.
        """
        complete_df = filter_complete_transactions(raw).select(*TRANSACTION_FIELDS)
        facts_df = complete_df
        for name, natural_key in DIMENSIONS.items():
            facts_df = join_lookup(
                facts_df, self._extend(name, complete_df, as_of), [natural_key], "left"
            ).drop(natural_key)
        facts_df = facts_df.withColumn(PROCESSED_DATE_COLUMN, F.lit(as_of))
        folder = f"{self._root}/facts"
        replace_partitions(facts_df, folder, PROCESSED_DATE_COLUMN)
        register_table(
            self._spark,
            self._table("facts"),
            folder,
            facts_df.schema,
            partition_by=[PROCESSED_DATE_COLUMN],
        )
        self.validate(as_of)

    def validate(self, as_of: dt.date) -> None:
        """Raise unless every fact for ``as_of`` matches exactly one row in each dimension."""
        facts_df = read_table(self._spark, self._table("facts")).filter(
            F.col(PROCESSED_DATE_COLUMN) == as_of
        )
        for name, key in zip(DIMENSIONS, _SURROGATE_KEYS):
            key_counts_df = (
                read_table(self._spark, self._table(name)).groupBy(key).count()
            )
            unique_keys_df = key_counts_df.filter(F.col("count") == 1)
            if (
                not facts_df.select(key)
                .distinct()
                .join(unique_keys_df, key, "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    f"some facts of {as_of} do not find exactly one {name}"
                )

    def joined(self) -> DataFrame:
        """Return denormalized facts with their transaction fields, surrogate keys and load dates."""
        df = read_table(self._spark, self._table("facts"))
        for name, key in zip(DIMENSIONS, _SURROGATE_KEYS):
            df = join_lookup(
                df, materialize(read_table(self._spark, self._table(name))), [key]
            )
        return df.select(
            *TRANSACTION_FIELDS,
            *_SURROGATE_KEYS,
            *[f"{name}_since" for name in DIMENSIONS],
            PROCESSED_DATE_COLUMN,
        )

    def _extend(self, name: str, df: DataFrame, as_of: dt.date) -> Stored:
        """Append new values to the dimension and return all values with their surrogate keys."""
        natural_key = DIMENSIONS[name]
        key = f"{name}_key"
        folder = f"{self._root}/{name}"
        schema = StructType.fromDDL(
            f"{key} bigint, {natural_key} string, {name}_since date"
        )
        existing_df = read_parquet_or_empty(self._spark, folder, schema)
        # Materialize first, so that a retried task assigns keys to the same values.
        new_values = materialize(
            df.select(natural_key)
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        if new_values.count:
            (max_key,) = existing_df.agg(F.zeroifnull(F.max(key))).first()
            new_key = F.monotonically_increasing_id() + max_key + 1
            append_parquet(
                new_values.rows.select(new_key, natural_key, F.lit(as_of)).toDF(
                    *schema.names
                ),
                folder,
            )
        new_values.release()
        register_table(self._spark, self._table(name), folder, schema)
        return materialize(
            read_table(self._spark, self._table(name)).select(natural_key, key)
        )

    def _table(self, name: str) -> str:
        return f"{self._database}.{name}"
