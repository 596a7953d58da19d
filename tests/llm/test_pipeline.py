from collections import Counter

import pytest

import corpus_pipeline
from notelake.llm import queries
from notelake.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.llm.test_exact_dedup import brute_force_dedup as exact_groups
from tests.llm.test_packing import get_sequence_sizes
from tests.llm.test_simhash import brute_force as near_groups
from tests.support import assert_rows_equal, rows_of

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    stage_rows = [rows_of(docs, "doc_id", "text", "source")]
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = stage(transform(spark, docs, small_data))
        assert docs.dtypes == input_docs.dtypes
        stage_rows.append(rows_of(docs, "doc_id", "text", "source"))
        assert set(stage_rows[-1]) <= set(stage_rows[-2])
    _, quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row[0] for row in rows] for rows in stage_rows
    )

    labels = run_duckdb_query(
        small_data, "labels", "SELECT doc_id, quality FROM labels"
    )
    assert all((doc_id in quality_ids) == quality for doc_id, quality in labels)
    assert sorted(exact_dedup_ids) == sorted(
        row[0] for row in exact_groups(stage_rows[1]) if row[3]
    )
    assert sorted(near_dedup_ids) == sorted(
        {row[2] for row in near_groups(stage_rows[2])}
    )
    assert set(Counter(mixed_ids).values()) == {1, 2}
    assert set(mixed_ids) < set(near_dedup_ids)

    layout = corpus_pipeline.run(spark, small_data).collect()
    assert sorted(piece.doc_id for piece in layout if piece.piece == 0) == sorted(
        mixed_ids
    )
    assert get_sequence_sizes(layout, queries.SEQUENCE_LENGTH)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, small_data, name):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = STAGES[name](spark, docs, small_data)
    if name == "packing":
        assert_rows_equal(
            result.filter("piece = 0").select("doc_id"), docs.select("doc_id")
        )
    else:
        assert result.dtypes == docs.dtypes
        assert set() < set(rows_of(result)) <= set(rows_of(docs))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, small_data, name):
    assert STAGES[name](spark, documents(spark, []), small_data).count() == 0
