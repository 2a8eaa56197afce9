"""Tests that corpus jobs expressible in SQL match their reference queries."""

import pytest

from barflow.llm import definitions, jobs
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, read_documents, table


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        pytest.param(
            jobs.assess_quality, definitions.DOCUMENT_QUALITY_SQL, id="quality"
        ),
        pytest.param(
            jobs.group_near_duplicates,
            definitions.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_data, tmp_path, job, definition):
    documents = [
        *read_documents(sample_data["small"]),
        *enumerate(EDGE_CASE_TEXTS, 10_000),
    ]
    table(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        job(spark, str(tmp_path)), run_sql(definition, str(tmp_path), ["documents"])
    )
