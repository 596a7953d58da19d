"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

import os
import zlib

import pytest

from notelake.llm import queries
from notelake.llm.labelled import (
    classify,
    filter_by_prediction,
    collect_training_sample,
)
from notelake.llm.quality import train_quality_classifier
from notelake.llm.toxicity import train_toxicity_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, run_duckdb_query
from tests.support import assert_rows_equal, make_df, rows_of

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ["grumblewort", "snarf", "dullard"]
parametrize_trainers = pytest.mark.parametrize(
    "train", [train_quality_classifier, train_toxicity_classifier]
)


def insulting(seed):
    return f"{generate_text(seed, 30)} {TOXIC_WORDS[seed % 3]} {generate_text(-seed, 30)}, {TOXIC_WORDS[seed % 2]}!"


def stuttering(seed):
    return " ".join(word for word in generate_text(seed, 15).split() for _ in range(4))


def make_training_data(spark, make_negative, make_positive):
    rows = [
        (n, (make_positive if n % 4 == 0 else make_negative)(n))
        for n in range(100, 340)
    ]
    return documents(spark, rows), make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n, _ in rows]
    )


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_precision_and_recall_for_both_labels(spark, query, column, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = dict(
        run_duckdb_query(data_dir, "labels", f"SELECT doc_id, {column} FROM labels")
    )
    scores = query(spark, data_dir).collect()
    assert len(scores) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    for label in (0, 1):
        num_correct = pairs.count((label, label))
        assert num_correct >= least * sum(actual == label for actual, _ in pairs)
        assert num_correct >= least * sum(predicted == label for _, predicted in pairs)


def test_training_labels_exclude_held_out_documents(spark, medium_data):
    ids = rows_of(queries.read_training_labels(spark, medium_data, "toxic"), "doc_id")
    assert {zlib.crc32(str(doc_id).encode()) % 3 for (doc_id,) in ids} == {0, 2}


def test_detects_toxic_words_at_end_of_long_text(spark):
    model = train_toxicity_classifier(
        *make_training_data(spark, lambda n: generate_text(n, 60), insulting)
    )
    long_text = generate_text(1, 50_000)
    rows = [(1, long_text), (2, f"{long_text} You DULLARD,snarf."), (3, None)]
    docs = documents(spark, rows, clashing=True)
    assert_rows_equal(
        classify(docs, model, 0.7).drop("score"), [(1, 0), (2, 1), (3, 0)]
    )
    non_toxic = filter_by_prediction(docs, model, 0.7, label=0)
    assert non_toxic.dtypes == docs.dtypes
    assert_rows_equal(non_toxic.select("doc_id"), [(1,), (3,)])


def test_detects_repetition_of_out_of_vocabulary_words(spark):
    model = train_quality_classifier(
        *make_training_data(spark, stuttering, lambda n: generate_text(n, 60))
    )
    docs = documents(
        spark,
        [(1, generate_text(1, 200)), (2, "zyx " * 4 + "qq " * 4), (3, stuttering(3))],
    )
    assert_rows_equal(
        classify(docs, model, 0.5).drop("score"), [(1, 1), (2, 0), (3, 0)]
    )


@parametrize_trainers
def test_edge_case_scores_depend_only_on_text(spark, train):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(row[0], n % 2) for n, row in enumerate(EDGE_CASE_ROWS)] + [(4, None)],
    )
    model = train(docs, labels)
    scores = rows_of(classify(docs, model, 0.5))
    assert_rows_equal([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    for same_text_ids in ({1, 2, 3}, {8, -5, 2**62}):
        assert (
            len({score for doc_id, score, _ in scores if doc_id in same_text_ids}) == 1
        )
    assert classify(documents(spark, []), model, 0.5).count() == 0


@parametrize_trainers
def test_scores_default_to_one_half_without_labels(spark, train):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = train(docs, make_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(classify(docs, model, 0.5), [(1, 0.5, 1), (2, 0.5, 1)])


def test_training_sample_is_bounded_and_excludes_conflicting_labels(spark):
    docs = documents(
        spark, [(n, f"text {n:05}") for n in range(200)] + [(200, "text 00001")]
    )
    label_rows = [(n, int(n < 5)) for n in range(201)] + [
        (0, 0),
        (2, 7),
        (999, 1),
        (None, 1),
    ]
    labels = make_df(spark, LABELS_SCHEMA, label_rows)
    texts, sample_labels = collect_training_sample(
        docs, labels, max_docs=500, max_bytes=105
    )
    assert sorted(texts.filter(sample_labels == 1).to_pylist()) == [
        f"text {n:05}" for n in (2, 3, 4)
    ]
    assert (sample_labels == 0).sum() == 10
    assert (
        collect_training_sample(docs, labels, max_docs=20, max_bytes=10**6)[1] == 0
    ).sum() in (19, 20)
