from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from notelake.llm import queries
from notelake.llm.mixing import mix_sources
from notelake.llm.running_totals import with_running_total
from tests.llm.corpus import EDGE_CASE_ROWS, documents, run_duckdb_query, split_words
from tests.support import assert_rows_equal, make_df, rows_of, settings

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not capped:
            break
        targets |= {
            source: 2 * sizes[source] for source in capped if weights.pop(source)
        }
    return targets | {source: weight * scale for source, weight in weights.items()}


def check_report(report, rows):
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_rows_equal([(row.doc_id, row.source, row.size) for row in report], doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    assert sum(row.taken for row in report) <= 1.5 * sum(source_sizes.values())


def test_each_source_is_within_one_document_of_target(spark, medium_data):
    rows = run_duckdb_query(
        medium_data, "documents", "SELECT doc_id, text, source FROM documents"
    )
    check_report(queries.source_mix(spark, medium_data).collect(), rows)


def test_edge_case_mix_is_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    mix = queries.build_production_mix(docs)
    report = mix.report().collect()
    check_report(report, EDGE_CASE_ROWS)
    reordered = documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5)
    assert_rows_equal(
        queries.build_production_mix(reordered).report(), list(map(tuple, report))
    )

    mixed = mix.documents(docs)
    assert mixed.dtypes == docs.dtypes
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.uses)]
    assert_rows_equal(mixed.select("doc_id", "source"), expected)


def test_ordered_mix_interleaves_sources_in_target_proportions(spark):
    docs = documents(spark, [(n, f"word{n}", "abcd"[n % 4]) for n in range(400)])
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0), ("c", None), ("z", 9.0)]
    )
    mixed = mix_sources(docs, weights, budget_share=0.5, max_uses=2).documents(
        docs, in_order=True
    )
    rows = rows_of(mixed, "doc_id", "source")
    assert "".join(source for _, source in rows) == "aaab" * 50
    first_epoch = [doc_id for doc_id, source in rows if source == "a"][:100]
    assert sorted(first_epoch) == list(range(0, 400, 4)) != first_epoch


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input(spark, rows):
    report = queries.build_production_mix(documents(spark, rows)).report()
    assert rows_of(report, "target", "taken") == [(0.0, 0)] * len(rows)


def test_running_totals_carry_across_partitions_of_hot_key(spark):
    df = spark.range(1000).select(
        "id", F.when(F.col("id") % 10 == 0, "rare").alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = rows_of(
            with_running_total(df, "total", "id", ["id"], ["key"]), "id", "total"
        )
    groups = [range(0, 1000, 10), [n for n in range(1000) if n % 10]]
    assert_rows_equal(
        totals, [pair for ids in groups for pair in zip(ids, accumulate(ids))]
    )
