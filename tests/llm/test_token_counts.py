from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from notelake.llm import pair_merging, queries
from notelake.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_query,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal

FRAGMENTS = st.sampled_from([" ", "  ", "\n", *"▁ a aa in the = -- <s> é 1".split()])
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def compute_expected_counts(tokenizer, rows):
    texts = ((doc_id, text or "") for doc_id, text, *_ in rows)
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]


def test_sample_corpus_matches_sentencepiece(spark, medium_data, library):
    counts = compute_expected_counts(
        library, run_duckdb_query(medium_data, "documents", "FROM documents")
    )
    assert_rows_equal(
        queries.token_counts(spark, medium_data), [(*c, c[2] > 4096) for c in counts]
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "blank", "none"]
)
def test_edge_case_rows_match_sentencepiece(spark, model_path, library, rows):
    docs_df = documents(spark, rows, clashing=True)
    assert_rows_equal(
        count_tokens(docs_df, model_path), compute_expected_counts(library, rows)
    )


@pytest.mark.parametrize("lockstep_symbols", [0, 512], ids=["heap", "lockstep"])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_both_merge_strategies_match_sentencepiece(
    model_path, library, lockstep_symbols, texts
):
    counter = TokenCounter.load(Path(model_path).read_bytes())
    with patch.object(pair_merging, "LOCKSTEP_SYMBOLS", lockstep_symbols):
        counts = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(library.encode(text)) for text in texts]
