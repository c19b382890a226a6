"""Toxicity scoring with mean-pooled subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its words' character n-grams, so an unseen
misspelling shares most of its features with the intended word. The hash bucket embeddings and the
softmax layer are trained jointly on a bounded sample.

A group sparsity penalty on each embedding's norm keeps it at zero until its gradient is
statistically significant, so updates are sparse. Training uses an active set: a Spark job computes
the gradient of every bucket, then NumPy optimizes the nonzero and newly activated embeddings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.arrays import chunk_by_size, iter_arrow_rows
from lakeload.llm.char_ngrams import build_ngram_bags
from lakeload.llm.corpus import column, select_unique_text_bytes, to_utf8_bytes
from lakeload.operators.skew import join_lookup
from lakeload.workspace import Stored, create_literal_df, materialize, temporary_steps

ORDERS = range(3, 7)
BUCKET_BITS = 21
# Padding n-grams added to every mean, so that a word fragment cannot dominate a short text's score.
PADDING = 500
# The mean is scaled to this many n-grams, which keeps embedding norms moderate.
UNIT = 100
# Lower bound on the standard error of a bucket's gradient.
_MIN_ERROR = 0.01
# The penalty is halved at this embedding norm, so that well-supported embeddings barely shrink.
_NORM_DECAY_SCALE = 0.01
_BUCKETS_PER_PART = 2**16
_BYTES_PER_TASK = 2**21
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The sample holds at most ``max_documents`` rows and ``max_bytes`` of text, half for each label,
    selected by a hash of the id. Training runs up to ``sweeps`` passes over all buckets, each
    followed by ``steps`` optimizer steps. An embedding can become nonzero once its gradient exceeds
    ``penalty`` standard errors.
    """

    max_documents: int = 20_000
    max_bytes: int = 2**25
    dimensions: int = 8
    sweeps: int = 6
    steps: int = 200
    learning_rate: float = 0.2
    penalty: float = 2.5
    decay: float = 0.0003
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The nonzero ``embeddings``, their hash ``buckets``, and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each bucket's contribution to the toxic logit minus the non-toxic logit.

        The output layer is linear, so it is applied once per embedding instead of once per text.
        """
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return margins

    def toxic_chance(self, mean_margins: np.ndarray) -> np.ndarray:
        """Return the softmax probability of the toxic class."""
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_margins))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = self.margins()
        margin_sums = np.zeros(len(texts))
        ngram_counts = np.full(len(texts), float(PADDING))
        for bags in build_ngram_bags(texts, ORDERS, BUCKET_BITS):
            np.add.at(
                margin_sums,
                bags.texts,
                bags.sums(margins.take(bags.buckets) * bags.counts),
            )
            np.add.at(ngram_counts, bags.texts, bags.sums(bags.counts))
        return self.toxic_chance(UNIT * margin_sums / ngram_counts)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels``.

    Other labels, such as null, are ignored, and a document with conflicting labels counts as toxic.
    If there are no toxic examples, the model never predicts toxic.
    """
    labels_df = labels.select(
        column(id_column).cast("bigint").alias("doc_id"),
        column(label_column).cast("int").alias("toxic"),
    )
    labels_df = (
        labels_df.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with temporary_steps():
        texts = select_unique_text_bytes(docs, id_column, text_column)
        sizes_df = texts.select("doc_id", F.length("text").alias("size"))
        labelled = materialize(
            join_lookup(sizes_df, materialize(labels_df), ["doc_id"]),
            toxic=F.sum("toxic"),
        )
        toxic_prior = ((labelled.measures["toxic"] or 0) + 0.5) / (labelled.count + 2)
        return fit(
            _build_training_sample(texts, labelled.rows, toxic_prior, training),
            toxic_prior,
            training,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column (0 to 1) and a ``predicted`` column (1 if the score is at least 0.5).

    Text that is null or has no letters gets the bias-only score. Rows are scored independently,
    without truncation or a shuffle. Existing columns with these names are overwritten, and only the
    text column affects the result.
    """
    scored_df = docs.withColumn(
        "score", _build_score_column(docs.sparkSession, model, text_column)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, text_column) < threshold
    )


def _build_score_column(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    model_params_bc = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            ToxicityModel(**model_params_bc.value).scores(texts.to_pylist())
        )

    return score(to_utf8_bytes(text_column))


def _build_training_sample(
    texts: DataFrame,
    labelled_df: DataFrame,
    toxic_prior: float,
    training: TrainingConfig,
) -> Stored:
    """Build a stratified sample of indexed examples whose ``weight`` restores the class prior."""
    sizes_by_label = [
        _sample_label_examples(labelled_df, toxic, training) for toxic in (0, 1)
    ]
    num_examples = sum(map(len, sizes_by_label))
    rows = []
    for toxic, (sizes, prior) in enumerate(
        zip(sizes_by_label, (1 - toxic_prior, toxic_prior))
    ):
        for doc_id in sizes:
            rows.append((doc_id, len(rows), toxic, prior * num_examples / len(sizes)))
    # The broadcast has at most ``max_documents`` rows.
    schema = "doc_id bigint, example int, toxic int, weight double"
    selected_df = F.broadcast(create_literal_df(texts.sparkSession, rows, schema))
    num_partitions = (
        sum(sum(sizes.values()) for sizes in sizes_by_label) // _BYTES_PER_TASK + 1
    )
    sample = texts.join(selected_df, "doc_id").select(
        "example", "toxic", "weight", "text"
    )
    return materialize(
        sample.repartitionById(num_partitions, F.col("example") % num_partitions)
    )


def _sample_label_examples(
    labelled_df: DataFrame, toxic: int, training: TrainingConfig
) -> dict[int, int]:
    """Sample ids and sizes for one label, skipping texts that exceed the remaining byte budget."""
    sort_key = F.xxhash64(F.lit(training.seed), "doc_id")
    candidates_df = labelled_df.filter(F.col("toxic") == toxic).orderBy(
        sort_key, "doc_id"
    )
    sizes_by_id = {}
    remaining_bytes = training.max_bytes // 2
    for doc_id, size, _ in candidates_df.limit(training.max_documents // 2).collect():
        if size <= remaining_bytes:
            sizes_by_id[doc_id] = size
            remaining_bytes -= size
    return sizes_by_id


def fit(sample: Stored, toxic_prior: float, training: TrainingConfig) -> ToxicityModel:
    """Minimize the regularized cross-entropy of the sample, keeping its texts on the executors."""
    rng = np.random.default_rng(training.seed)
    model = ToxicityModel(
        np.zeros(0, np.int64),
        np.zeros((0, training.dimensions)),
        _normalize_output_layer(rng.normal(size=(training.dimensions, 2))),
        np.log([1 - toxic_prior, toxic_prior]),
    )
    examples = sample.rows.drop("text").toArrow().sort_by("example")
    penalties = np.zeros(0)
    for _ in range(training.sweeps):
        new_buckets, new_penalties = _find_buckets_to_activate(
            sample.rows, model, toxic_prior, training.penalty
        )
        if not len(new_buckets):
            break
        new_embeddings = rng.normal(0, 0.01, (len(new_buckets), training.dimensions))
        model = replace(
            model,
            buckets=np.append(model.buckets, new_buckets),
            embeddings=np.vstack([model.embeddings, new_embeddings]),
        )
        penalties = np.append(penalties, new_penalties)
        _optimize_with_adam(
            model,
            _collect_feature_columns(sample.rows, model.buckets),
            examples,
            penalties,
            training,
        )
        is_nonzero = model.embeddings.any(axis=1)
        model = replace(
            model,
            buckets=model.buckets[is_nonzero],
            embeddings=model.embeddings[is_nonzero],
        )
        penalties = penalties[is_nonzero]
    return model


def _iter_mean_pooling_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the example ids, labels, weights and mean-pooling matrix for each chunk of examples.

    The sparse matrix is in COO format: row indices, buckets and values.
    """
    for chunk in chunk_by_size(
        iter_arrow_rows(batches), lambda row: len(row[-1]), _CHUNK_BYTES
    ):
        *metadata, texts = zip(*chunk)
        entries = [
            (bags.spread(np.arange(len(texts))), bags.buckets, bags.counts)
            for bags in build_ngram_bags(texts, ORDERS, BUCKET_BITS)
        ]
        if entries:
            rows, buckets, counts = map(np.concatenate, zip(*entries))
            scales = UNIT / (np.bincount(rows, counts) + PADDING)
            yield *map(np.array, metadata), rows, buckets, counts * scales[rows]


def _find_buckets_to_activate(
    sample: DataFrame, model: ToxicityModel, toxic_prior: float, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inactive buckets whose gradient exceeds their penalty, and those penalties.

    Buckets with less than half the largest gradient-to-penalty ratio are deferred to a later sweep,
    because the stronger features may account for their gradient.
    """
    model_params = vars(model)
    active_buckets = model.buckets

    def accumulate_gradients(batches):
        model = ToxicityModel(**model_params)
        margins = model.margins()
        sums = np.zeros((2, 1 << BUCKET_BITS), np.float32)
        for _, toxic, weights, rows, buckets, values in _iter_mean_pooling_batches(
            batches
        ):
            probabilities = model.toxic_chance(
                np.bincount(rows, values * margins[buckets], len(toxic))
            )
            terms = (weights * (probabilities - toxic))[rows] * values, weights[
                rows
            ] * values**2
            for total, term in zip(sums, terms):
                np.add.at(total, buckets, term.astype(np.float32))
        for start in range(0, 1 << BUCKET_BITS, _BUCKETS_PER_PART):
            payload = sums[:, start : start + _BUCKETS_PER_PART].tobytes()
            yield pa.record_batch({"start": [start], "sums": [payload]})

    def select_candidates(group: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(partial_sum.as_buffer(), np.float32).astype(float)
            for partial_sum in group["sums"]
        )
        gradients, squared_sums = sums.reshape(2, -1)
        penalties = penalty * (
            np.sqrt(squared_sums * toxic_prior * (1 - toxic_prior)) + _MIN_ERROR
        )
        buckets = group["start"][0].as_py() + np.arange(len(gradients))
        gradient_ratios = np.where(
            np.isin(buckets, active_buckets), 0, abs(gradients) / penalties
        )
        return pa.table(
            {"bucket": buckets, "penalty": penalties, "pull": gradient_ratios}
        ).filter(gradient_ratios > 1)

    grouped_sums = sample.mapInArrow(
        accumulate_gradients, "start bigint, sums binary"
    ).groupBy("start")
    candidates = grouped_sums.applyInArrow(
        select_candidates, "bucket bigint, penalty double, pull double"
    ).toArrow()
    buckets, penalties, gradient_ratios = (
        values.to_numpy() for values in candidates.sort_by("bucket").columns
    )
    is_selected = gradient_ratios >= gradient_ratios.max(initial=0) / 2
    return buckets[is_selected], penalties[is_selected]


def _collect_feature_columns(
    sample: DataFrame, active_buckets: np.ndarray
) -> list[np.ndarray]:
    """Collect the pooling matrix for ``active_buckets`` as example ids, indices and values."""

    def extract_features(batches):
        feature_indices = np.full(1 << BUCKET_BITS, -1, np.int32)
        feature_indices[active_buckets] = np.arange(len(active_buckets))
        for example_ids, _, _, rows, buckets, values in _iter_mean_pooling_batches(
            batches
        ):
            selected = np.flatnonzero(feature_indices[buckets] >= 0)
            entries = (
                example_ids[rows[selected]].astype("i4"),
                feature_indices[buckets[selected]],
                values[selected].astype("f4"),
            )
            yield pa.record_batch(list(entries), ["example", "place", "value"])

    entries = sample.mapInArrow(
        extract_features, "example int, place int, value float"
    ).toArrow()
    return [values.to_numpy() for values in entries.sort_by("example").columns]


def _optimize_with_adam(
    model: ToxicityModel,
    feature_matrix: list[np.ndarray],
    examples: pa.Table,
    penalties: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Update the model in place with Adam, soft-thresholding each embedding after every step."""
    (rows, feature_indices, values), contrast = feature_matrix, np.array([-1.0, 1.0])
    toxic = examples["toxic"].to_numpy()
    weights = examples["weight"].to_numpy()
    parameters = embeddings, output, _ = model.embeddings, model.output, model.bias
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter[..., :1]) for parameter in parameters]
    for step in range(1, training.steps + 1):
        margins = embeddings @ output @ contrast
        probabilities = model.toxic_chance(
            np.bincount(rows, values * margins[feature_indices], len(toxic))
        )
        errors = weights * (probabilities - toxic)
        logit_gradients = np.outer(
            np.bincount(feature_indices, values * errors[rows], len(embeddings)),
            contrast,
        )
        gradients = (
            logit_gradients @ output.T + training.decay * embeddings,
            embeddings.T @ logit_gradients,
            errors.sum() * contrast,
        )
        step_sizes = []
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (
                (gradient**2).sum(axis=-1, keepdims=True) - second_moment
            )
            step_sizes.append(
                training.learning_rate
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
            parameter -= step_sizes[-1] * first_moment / (1 - 0.9**step)
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-12
        shrinkage = step_sizes[0] * penalties[:, None] / (1 + norms / _NORM_DECAY_SCALE)
        embeddings *= np.maximum(0, 1 - shrinkage / norms)
        output[:] = _normalize_output_layer(output)


def _normalize_output_layer(output: np.ndarray) -> np.ndarray:
    """Normalize the output layer so that it cannot grow to offset the embedding penalty."""
    return output / np.linalg.norm(output[:, 1] - output[:, 0])
