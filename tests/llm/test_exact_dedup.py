import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from notelake.llm import queries
from notelake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    md5_bytes,
)
from notelake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpus import EDGE_CASE_ROWS, documents, run_duckdb_query
from tests.support import assert_rows_equal, rows_of


def colliding_hash(content):
    return F.length(content) % 2


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def test_sample_corpus_duplicates_match_reference_sql(spark, medium_data):
    expected = run_duckdb_query(medium_data, "documents", EXACT_DUPLICATES_SQL)
    assert_rows_equal(queries.exact_duplicates(spark, medium_data), expected)


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_groups_edge_cases_by_content_despite_hash_collisions(spark, content_hash):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert_rows_equal(
        find_duplicate_groups(docs, content_hash), brute_force_dedup(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_deduplication_leaves_retained_rows_unchanged(spark, content_hash):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    deduped = drop_exact_duplicates(docs, content_hash)
    rows = rows_of(deduped)
    assert deduped.dtypes == docs.dtypes
    assert all(row[:3] in EDGE_CASE_ROWS and set(row[3:]) == {"extra"} for row in rows)
    assert_rows_equal(
        [row[:1] for row in rows],
        [row[:1] for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]],
    )


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
