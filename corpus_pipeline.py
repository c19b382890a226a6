"""Convert raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. All but the last return unmodified rows of
``documents``. Null and empty texts count as duplicates of each other and have no tokens, so source
mixing drops them. Exact dedup drops rows with a null id and all but one of the rows that share an
id. Texts of any length are processed in full and never truncated. An empty table produces an
empty result, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.corpus import read_corpus_table
from lakeload.llm.exact_dedup import drop_exact_duplicates
from lakeload.llm.jaccard import drop_near_duplicates
from lakeload.llm.mixing import MixtureConfig, mix_documents
from lakeload.llm.pieces import sample_pieces
from lakeload.llm.queries import get_piece_model_path, build_training_levels
from lakeload.llm.toxicity import drop_toxic, train_toxicity_model
from lakeload.workspace import materialize, temporary_steps

# Fraction of the remaining tokens to sample, leaving headroom to meet the target weights.
MIX_SHARE = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = train_toxicity_model(
        training_docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id for each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement towards the target domain and language weights."""
    return mix_documents(
        docs, MixtureConfig(build_training_levels(), share=MIX_SHARE, max_epochs=1)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as two distinct sampled SentencePiece segmentations."""
    return sample_pieces(docs, get_piece_model_path())


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    *filter_stages, (_, encode) = PIPELINE_STAGES
    for _, stage in filter_stages:
        with temporary_steps() as keep:
            materialized = keep(materialize(stage(spark, docs, sf_dir)))
        if previous:
            previous.release()
        docs, previous = materialized.rows, materialized
    return encode(spark, docs, sf_dir)
