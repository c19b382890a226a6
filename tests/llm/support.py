"""Helpers for building small synthetic test corpora."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.datasets import dataset_path
from lakeload.workspace import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id row count hash keep_id kept score predicted family size label root blob place keys spans "
    "leaf epoch n_tokens uses rule verdict host path lang_pred sample block _salt a.b "
    "weight rank range words n_words template findings cluster distance vector state"
).split()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text dict or tuples with optional trailing fields."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_literal_df(
        spark, [(*row, "en", "src0")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings", "benchmark"):
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return connection.execute(sql).fetchall()
