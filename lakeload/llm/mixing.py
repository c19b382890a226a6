"""Sample a training mix whose token counts follow target weights over a hierarchy of groups."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.budgets import allocate_budgets, exclusive_running_sum
from lakeload.llm.corpus import column, deduplicate_by_id
from lakeload.operators.skew import join_lookup
from lakeload.workspace import Stored, create_literal_df, materialize, temporary_steps

# Target number of leaves sorted together in a single task.
LEAVES_PER_SLICE = 2**17
_WEIGHT_DIGITS = 9
_SIZE_CLASSES_PER_DOUBLING = 4
_SCHEDULE_COLUMNS = ["doc_id", "leaf", "epoch", "n_tokens"]


@dataclass(frozen=True, eq=False)
class MixtureLevel:
    """One level of the hierarchy: the ``key`` that assigns rows to nodes, and the node weights.

    Weights are relative to the non-empty sibling nodes. Unlisted nodes, including one with a null
    key, get the ``default`` weight. A weight of 0 excludes a node.
    """

    name: str
    key: Column
    weights: Mapping[str | None, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def weight(self, node: Column) -> Column:
        """Return the node's weight as an integer, scaled so the level's maximum has nine digits."""
        max_weight = max([self.default, *self.weights.values()]) or 1
        unit = 10.0 ** (math.ceil(math.log10(max_weight)) - _WEIGHT_DIGITS)

        def quantize(weight: float) -> Column:
            return F.lit(max(1, round(weight / unit)) if weight else 0).cast("bigint")

        names = [name for name in self.weights if name is not None]
        weights = F.array(*[quantize(self.weights[name]) for name in names]).cast(
            "array<bigint>"
        )
        weight_map = F.map_from_arrays(F.lit(names).cast("array<string>"), weights)
        return F.when(
            node.isNull(), quantize(self.weights.get(None, self.default))
        ).otherwise(
            F.coalesce(F.try_element_at(weight_map, node), quantize(self.default))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The hierarchy levels from the top down, the mix size, and the maximum uses per document.

    The size is ``tokens`` if set, otherwise ``share`` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a mix needs a level, an epoch and a size that is not negative"
            )


def word_count(text_column: str) -> Column:
    """Count whitespace-separated words, to approximate the token count without a tokenizer."""
    return F.regexp_count(column(text_column), F.lit(r"\S+"))


def plan_budgets(available: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``budget`` for each ``leaf`` (a JSON array of its keys), given its available ``tokens``.

    Each node splits its budget among its children by weight. If a child cannot fill its budget
    within ``max_epochs``, the shortfall is redistributed to its siblings, and only their combined
    shortfall moves to the parent's siblings. Budgets sum to the mix size if the corpus is large
    enough. Excluded leaves are omitted. There is no limit on the number of nodes per level.
    """
    leaves = materialize(available, tokens=F.sum("tokens"))
    path = F.from_json("leaf", "array<string>")
    weights = [level.weight(path[depth]) for depth, level in enumerate(mixture.levels)]
    included = leaves.rows.filter(F.array_min(F.array(*weights)) > 0)

    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(mixture.share * (leaves.measures["tokens"] or 0))
    budgets = create_literal_df(
        available.sparkSession, [("[]", total_budget)], "node string, budget bigint"
    )
    for depth, weight in enumerate(weights):
        children = included.groupBy(
            F.to_json(F.slice(path, 1, depth)).alias("parent"),
            F.to_json(F.slice(path, 1, depth + 1)).alias("node"),
            weight.alias("weight"),
        ).agg((F.sum("tokens") * mixture.max_epochs).alias("capacity"))
        slices = leaves.count // LEAVES_PER_SLICE + 1
        budgets = materialize(allocate_budgets(children, budgets, slices)).rows
    return leaves.rows.join(budgets.withColumnRenamed("node", "leaf"), "leaf")


def build_mix_schedule(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per document use: ``doc_id``, a column per level, ``epoch`` and ``n_tokens``.

    Each leaf is read in epochs, each with its own seeded order, until its budget is exhausted. The
    last epoch is truncated using running totals over slices of that order, which avoids sorting a
    whole leaf in one task. Documents are never split, so a leaf is within one document of its
    budget. Rounding errors offset each other, so many small leaves still meet their combined weight.

    ``tokens`` defaults to the word count of ``text``. Documents with no tokens or a null id are
    never selected, and duplicate ids keep the row with the most tokens. A null key is treated as a
    regular node. A level name that collides with another column is suffixed with ``_``.
    """
    column_names = ["doc_id", "epoch", "n_tokens"]
    for level in mixture.levels:
        column_names.append(level.name)
        while column_names[-1].lower() in map(str.lower, column_names[:-1]):
            column_names[-1] += "_"
    with temporary_steps() as keep:
        token_counts = _materialize_token_counts(
            docs, mixture, id_column, word_count("text") if tokens is None else tokens
        )
        schedule = keep(
            materialize(
                _schedule_documents(
                    deduplicate_by_id(token_counts, "doc_id", "n_tokens"), mixture
                )
            )
        )
    path = F.from_json("leaf", "array<string>")
    level_columns = [
        path[depth].alias(name) for depth, name in enumerate(column_names[3:])
    ]
    return schedule.rows.select("doc_id", *level_columns, "epoch", "n_tokens")


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents selected by :func:`build_mix_schedule` with all columns, once per use.

    Duplicate ids are deduplicated by keeping the row with the greatest text.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    with temporary_steps() as keep:
        uses = _schedule_documents(
            _materialize_token_counts(
                docs, mixture, id_column, word_count(text_column)
            ),
            mixture,
        )
        uses = keep(
            materialize(
                uses.groupBy("doc_id").agg(F.count("*").cast("int").alias("uses"))
            )
        )
    keyed_docs = docs.select(
        column(id_column).alias("doc_id"), F.struct("*").alias("row")
    )
    copies = F.explode(F.array_repeat("row", F.col("uses"))).alias("row")
    return join_lookup(keyed_docs, uses, ["doc_id"]).select(copies).select("row.*")


def _materialize_token_counts(
    docs: DataFrame, mixture: MixtureConfig, id_column: str, tokens: Column
) -> DataFrame:
    """Materialize ``doc_id``, ``leaf`` and ``n_tokens`` so that the texts are read only once."""
    token_counts = docs.select(
        column(id_column).alias("doc_id"),
        F.to_json(
            F.array(*[level.key.cast("string") for level in mixture.levels])
        ).alias("leaf"),
        tokens.cast("bigint").alias("n_tokens"),
    )
    return materialize(token_counts).rows


def _schedule_documents(counted: DataFrame, mixture: MixtureConfig) -> DataFrame:
    non_empty_docs = counted.filter(F.col("n_tokens") > 0)
    plans = _plan_leaf_epochs(non_empty_docs, mixture)
    planned_docs = join_lookup(non_empty_docs, plans, ["leaf"])
    full_epochs = planned_docs.filter(F.col("epochs") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    partial_epoch = materialize(
        _select_partial_epoch(
            planned_docs.withColumnRenamed("epochs", "epoch"), mixture.seed
        )
    ).rows
    fits_budget = F.col("wanted") >= F.col("n_tokens")
    boundary_sample = _sample_boundary_documents(
        partial_epoch.filter(~fits_budget), mixture, plans.count // LEAVES_PER_SLICE + 1
    )
    return (
        full_epochs.select(_SCHEDULE_COLUMNS)
        .union(partial_epoch.filter(fits_budget).select(_SCHEDULE_COLUMNS))
        .union(boundary_sample)
    )


def _sample_boundary_documents(
    boundary_docs: DataFrame, mixture: MixtureConfig, slices: int
) -> DataFrame:
    """Apply systematic sampling to the documents that straddle the end of their leaf's budget.

    A document's inclusion probability is its ``wanted`` fraction. Probabilities are accumulated in
    order of top-level branch and then size, and a document is selected when the running sum crosses
    an integer. One leaf's overshoot is thus offset by the next leaves of the same branch and of
    similar document size.
    """
    inclusion_prob = F.col("wanted") / F.col("n_tokens")
    path = F.from_json("leaf", "array<string>")
    stratified = boundary_docs.withColumns(
        {
            "slice": F.pmod(F.xxhash64("leaf"), F.lit(slices)),
            "branch": F.slice(path, 1, min(1, len(mixture.levels) - 1)),
            "size_class": F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2("n_tokens")),
        }
    )
    random_start = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "slice"), 12) / 2**52
    )
    running_sum = random_start + exclusive_running_sum(
        inclusion_prob, ["slice"], ["branch", "size_class", "leaf"]
    )
    is_selected = F.floor(F.col("before") + inclusion_prob) > F.floor("before")
    return (
        stratified.withColumn("before", running_sum)
        .filter(is_selected)
        .select(_SCHEDULE_COLUMNS)
    )


def _plan_leaf_epochs(rows: DataFrame, mixture: MixtureConfig) -> Stored:
    """Compute each leaf's full ``epochs``, remaining tokens (``rest``) and ``slices`` for sorting."""
    available = rows.groupBy("leaf").agg(
        F.sum("n_tokens").alias("tokens"), F.floor(F.sqrt(F.count("*"))).alias("slices")
    )
    plans = plan_budgets(available, mixture).select(
        "leaf",
        F.expr("budget div tokens").cast("int").alias("epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        "slices",
    )
    return materialize(plans)


def _select_partial_epoch(planned_docs: DataFrame, seed: int) -> DataFrame:
    """Select the documents that start within the first ``rest`` tokens of their leaf's seeded order.

    ``wanted`` is the token budget remaining at the start of each document.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "doc_id"), 12)
    sliced_docs = (
        planned_docs.filter(F.col("rest") > 0)
        .withColumn("turn", sort_key)
        .withColumn("slice", F.floor(F.col("turn") / 2**52 * F.col("slices")))
    )
    tokens = F.col("n_tokens")
    slice_totals = sliced_docs.groupBy("leaf", "slice").agg(
        F.sum(tokens).alias("n_tokens")
    )
    offset = exclusive_running_sum(tokens, ["leaf"], ["slice"]).alias("offset")
    slice_offsets = slice_totals.select("leaf", "slice", offset)
    doc_offset = F.col("offset") + exclusive_running_sum(
        tokens, ["leaf", "slice"], ["turn", "doc_id"]
    )
    return (
        sliced_docs.join(slice_offsets.hint("merge"), ["leaf", "slice"])
        .filter(F.col("offset") < F.col("rest"))
        .select(*_SCHEDULE_COLUMNS, (F.col("rest") - doc_offset).alias("wanted"))
        .filter(F.col("wanted") > 0)
    )
