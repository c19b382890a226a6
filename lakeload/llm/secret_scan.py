"""Incrementally scan all file versions for secrets, without rescanning identical content.

Each content blob is identified by its SHA-256. A ledger, stored as a Parquet directory, records
which rule versions have scanned each blob and where they matched. It stores only match offsets,
never the secrets. The scan uses only built-in Spark expressions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.evaluation import with_columns_no_inline
from lakeload.llm.corpus import column
from lakeload.operators.skew import join_lookup
from lakeload.sources.storage import exists, isolated_write_options
from lakeload.workspace import create_literal_df, materialize

LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "matches array<struct<rule: string, start: bigint, end: bigint>>"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose ``pattern`` is a Java regex that must not match the empty string.

    A match is reported only if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Changing the rule causes it to rescan every blob."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Base rules: values assigned to credential-like names, cloud access key ids and long hex strings.
_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", "(?i)" + _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials that can be identified by their documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJhbGci[\w-]{4,200}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,100}:[^\s/@]{3,100}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("path", "version"),
    text_column: str = "text",
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``keys``, ``blob`` hash and ``findings`` for every row of ``versions_df``.

    A finding has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point
    offsets. Each rule produces leftmost, non-overlapping matches. Findings are sorted by start,
    then by rule.

    Only (blob, rule) pairs missing from the ledger are scanned, and the results are appended to it.
    Each ledger row is self-contained, so an interrupted run is safe to retry.

    Null text is treated as empty and has no findings. Every input row produces an output row,
    including duplicates and rows with null keys. No other columns are read. Key columns may have
    any name except ``blob`` and ``findings``.
    """
    spark = versions_df.sparkSession
    text = F.coalesce(column(text_column), F.lit(""))
    contents_df = versions_df.select(
        F.struct(*map(column, keys)).alias("keys"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    ).withColumn("place", F.xxhash64("keys"))
    blob_refs_df = materialize(contents_df.drop("text")).rows

    unscanned = materialize(
        _find_unscanned_blobs(blob_refs_df, read_ledger(spark, ledger_path), rules)
    )
    if unscanned.count:
        matches_df = _find_matches(
            join_lookup(contents_df.drop("keys"), unscanned, ["blob", "place"]), rules
        )
        entries_df = unscanned.rows.join(matches_df, "blob", "left").select(
            "blob", "rules", "matches"
        )
        entries_df.write.options(**isolated_write_options()).mode("append").parquet(
            ledger_path
        )
    unscanned.release()

    findings = materialize(_collect_findings(read_ledger(spark, ledger_path), rules))
    return join_lookup(blob_refs_df, findings, ["blob"], "left").select(
        "keys.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per ``blob`` scan, with its ``rules`` versions and ``matches``."""
    if not exists(spark, ledger_path):
        return create_literal_df(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _find_unscanned_blobs(
    blob_refs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs with pending ``rules``, each with the key hash (``place``) of one source row."""
    blobs_df = blob_refs_df.groupBy("blob").agg(F.min("place").alias("place"))
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_list("rules")).alias("seen")
    )
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    return (
        blobs_df.join(scanned_df, "blob", "left")
        .select(
            "blob",
            "place",
            F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
                "rules"
            ),
        )
        .filter(F.size("rules") > 0)
    )


def _find_matches(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return its ``matches``, omitting blobs with none.

    Spark has no function that returns the offsets of all regex matches, so they are computed as a
    running sum of the lengths of the matches and the gaps between them.
    """
    scans = F.array(*[_scan_with_rule(rule) for rule in rules])
    segments_df = (
        with_columns_no_inline(blobs_df, {"scans": scans})
        .select("blob", F.inline("scans"))
        .select(
            "blob", "rule", "min_length", F.posexplode("steps").alias("number", "step")
        )
        .filter(F.col("step.whole").isNotNull())
        .select(
            "blob",
            "rule",
            "number",
            F.length("step.gap").alias("gap"),
            F.length("step.whole").alias("length"),
            (F.length("step.value") >= F.col("min_length")).alias("counts"),
        )
        # Exact duplicate rows share a key hash, so their blob is read more than once.
        .distinct()
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    match = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        segments_df.withColumn("end", end)
        .filter("counts")
        .groupBy("blob")
        .agg(F.collect_list(match).alias("matches"))
    )


def _scan_with_rule(rule: SecretRule) -> Column:
    """Split the text into gap/match ``steps`` for one rule. Non-matching text is read only once."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    should_extract = F.array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return F.struct(
        F.lit(rule.version).alias("rule"),
        F.lit(rule.min_length).alias("min_length"),
        F.when(should_extract, segments).alias("steps"),
    )


def _collect_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's sorted ``findings`` for the current rules, omitting blobs with none."""
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    rank = F.array_position(rule_versions, F.col("rule")).cast("int").alias("rank")
    matches_df = ledger_df.select("blob", F.inline("matches")).select(
        "blob", "start", rank, "end"
    )

    def to_finding(match: Column) -> Column:
        kind = F.element_at(kinds, match["rank"])
        return F.struct(
            kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
        )

    sorted_matches = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))
    return (
        matches_df.filter(F.col("rank") > 0)
        .groupBy("blob")
        .agg(F.transform(sorted_matches, to_finding).alias("findings"))
    )
