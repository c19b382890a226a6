"""Test that results are unchanged when tasks fail after emitting rows, as on executor loss."""

import random

import pytest
from pyspark import TaskContext

from lakeload.llm.clustering import cluster_vectors
from lakeload.llm.jaccard import similar_groups
from lakeload.llm.language import identify_language, train_language_model
from lakeload.llm.license_scan import scan_licenses
from lakeload.llm.license_templates import LicenseTemplate
from lakeload.llm.pieces import sample_pieces
from lakeload.llm.queries import get_piece_model_path
from lakeload.llm.resampling import resample
from lakeload.llm.suffix_dedup import remove_repeats
from lakeload.settings import session_settings
from lakeload.workspace import materialize
from tests.llm.support import make_documents_df, apply_random_edits, generate_text
from tests.support import INJECTED_FAULT_MESSAGE, collect_rows

VECTOR_EXPRS = "doc_id AS vec_id", "array(doc_id % 7, length(text)) AS embedding"
OPERATORS = {
    "near copies": similar_groups,
    "repeated passages": remove_repeats,
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "resampling": lambda docs: resample(docs, docs.filter("doc_id < 9"), 0.3),
    "licenses": lambda docs: scan_licenses(
        docs, [LicenseTemplate("own", docs.first().text, 0.8)]
    ),
    "clusters": lambda docs: cluster_vectors(
        docs.selectExpr(*VECTOR_EXPRS), 4, 2, rounds=2
    ).members,
    "pieces": lambda docs: sample_pieces(docs, get_piece_model_path()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_result(spark, name):
    rng = random.Random(1)
    originals = [generate_text(rng, 80) for _ in range(10)]
    rows = [
        (n, apply_random_edits(rng, originals[n % 10], n % 3), f"l{n % 4}")
        for n in range(60)
    ]
    docs = materialize(make_documents_df(spark, [(*row, "src0") for row in rows])).rows

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(INJECTED_FAULT_MESSAGE)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        rows_after_retry = collect_rows(
            OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema))
        )
    assert sorted(rows_after_retry, key=repr) == sorted(
        collect_rows(OPERATORS[name](docs)), key=repr
    )
