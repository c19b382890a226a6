"""Predefined jobs that each apply one operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url), ``benchmark`` (text) and ``embeddings`` (vec_id, embedding), each stored
as ``<name>.parquet``.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.clustering import cluster_vectors
from lakeload.llm.corpus import read_corpus_table
from lakeload.llm.exact_dedup import find_duplicate_groups
from lakeload.llm.jaccard import similar_groups
from lakeload.llm.language import identify_language, train_language_model
from lakeload.llm.license_scan import scan_licenses
from lakeload.llm.license_templates import FAMILY_NAME_TEMPLATES
from lakeload.llm.mixing import MixtureLevel, MixtureConfig, build_mix_schedule
from lakeload.llm.pieces import sample_pieces
from lakeload.llm.resampling import NgramFeatures, resample
from lakeload.llm.secret_scan import BASE_RULES, scan_for_secrets
from lakeload.llm.suffix_dedup import remove_repeats
from lakeload.llm.toxicity import score_toxicity, train_toxicity_model
from lakeload.llm.url_filter import UrlRule, apply_url_rules
from lakeload.llm.vector_search import build_index, search_index
from lakeload.sources.storage import ManagedFolder
from lakeload.workspace import create_literal_df, shared_folder

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Fallbacks for URLs that no rule above matches: block mobile mirrors, ads, forms and executables.
URL_WILDCARD_RULES = (
    UrlRule("block", "m.*", priority=-1),
    UrlRule("block", "ads.*", priority=-1),
    UrlRule("block", "*", "/*login", priority=-1),
    UrlRule("block", "*", "/*wp-admin/", priority=-1),
    UrlRule("block", "*", "/??/search/", priority=-1),
    UrlRule("block", "*", "/*.exe", priority=-1),
)

# Sources of the two curated domains. All other sources belong to the web crawl.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "forums": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "forums": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def build_training_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domain, then language, then equally weighted sources."""
    domain = F.lit("web")
    for name, sources in CURATED_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        MixtureLevel("domain", domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", F.col("source")),
    ]


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILENAME}"
        )
    return os.path.join(model_dir, PIECE_MODEL_FILENAME)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query for job ``name``, which expects the tables as views."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    return similar_groups(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct tokenizations per document and report whether they decode to its text."""
    return sample_pieces(
        read_corpus_table(spark, data_dir, "documents"), get_piece_model_path()
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""
    ledger_dir = ManagedFolder(spark, shared_folder(spark), "ledger")
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_for_secrets(docs, ledger_dir.path, keys=["doc_id"])
    ledger_dir.remove_at_exit()

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix from the target weights, with at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_mix_schedule(
        docs, MixtureConfig(build_training_levels(), share=1.0, max_epochs=3)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        _assign_fold(5) != 0
    )
    scored_df = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, verdict and the matched ``rule`` or wildcard ``pattern``."""
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES + URL_WILDCARD_RULES
    )
    matched_rule = F.col("rule")
    is_explicit = F.col("rule").isin([rule.name for rule in URL_RULES])
    rule = F.when(is_explicit, matched_rule)
    pattern = F.when(~is_explicit, matched_rule)
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spans of 50+ bytes duplicated from earlier documents and hash the remaining text."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th vector, quantized in steps of 1/64."""
    quantized = F.transform(
        "embedding", lambda x: _floor_to_bigint(x.cast("double") * 64)
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    hits = search_index(build_index(vectors), queries, k=20, exclude_own_id=True)
    return hits.withColumn("score", F.col("score").try_cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the newest (largest id) as the one to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_groups(docs, keep="largest", with_digest=True)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the documents with at least 20 words, weighted by benchmark similarity."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(
        docs,
        target,
        0.1,
        NgramFeatures(longest=1, buckets=10_000),
        min_words=20,
        seed=2024,
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vectors to 40 clusters, adding cluster and total inertia and a centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = cluster_vectors(
        embeddings, clusters=40, dimensions=64, rounds=5, scale=256, seed=2
    )
    inertias = dict(result.clusters().select("cluster", "inertia").collect())
    total = sum(2**63 if inertia is None else inertia for inertia in inertias.values())
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
        for c in result.centroids
    ]
    cluster_stats_df = create_literal_df(
        spark,
        [
            (cluster_id, inertia, total if total < 2**63 else None, digests[cluster_id])
            for cluster_id, inertia in inertias.items()
        ],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    enriched_df = result.members.join(F.broadcast(cluster_stats_df), "cluster")
    return enriched_df.select(*result.members.columns, *cluster_stats_df.columns[1:])


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, positions of common family names and highest similarity."""
    findings = F.col("findings")
    family_labels = [template.label for template in FAMILY_NAME_TEMPLATES]
    family_findings = F.filter(
        findings, lambda finding: finding["label"].isin(family_labels)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_findings).cast("bigint").alias("n_base"),
        F.array_min(family_findings["start"]).alias("first_word"),
        F.array_max(family_findings["start"]).alias("last_word"),
        format_labels(family_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["similarity"]), F.lit(0.0)).alias("score"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _floor_to_bigint(number: Column) -> Column:
    """Return the floor of ``number``, or null if it is not finite or overflows a bigint."""
    return F.when(F.abs(number) < 2.0**63, F.floor(number))
