import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from notelake.llm import packing_plan, queries, token_ids
from notelake.llm.packing import assemble_sequences, pack_pieces
from notelake.llm.token_ids import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_duckdb_query,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, make_df, rows_of

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\xa0",
        "The",
        "É",
        "J",
        "̌",
        "Σ",
        "'s",
        "'",
        ".",
        ",",
        "7",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=2), max_size=25).map("".join), max_size=6
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(get_tokenizer_path(queries.PACKING_TOKENIZER)).read_text("utf-8")
    )


def encode_with_eos(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_sizes(layout, capacity):
    """Return each sequence's token count, asserting its pieces are contiguous and fit `capacity`."""
    sizes = defaultdict(int)
    for piece in sorted(layout, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(size <= capacity for size in sizes.values())
    return list(sizes.values())


def check_layout(layout, rows, tokenizer):
    expected = []
    for doc_id, text, *_ in rows:
        ids = encode_with_eos(tokenizer, text)
        for index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    assert_rows_equal([piece[:5] for piece in layout], expected)
    sizes = get_sequence_sizes(layout, 4096)
    assert len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


def test_sample_corpus_packing_is_near_optimal(spark, small_data, library):
    rows = run_duckdb_query(
        small_data, "documents", "SELECT doc_id, text FROM documents"
    )
    check_layout(queries.packed_sequences(spark, small_data).collect(), rows, library)


def test_packs_edge_cases_and_boundary_length_documents(spark, library):
    rows = EDGE_CASE_ROWS + [
        (20 + n, "a " * num_words, "a")
        for n, num_words in enumerate((4095, 4096, 8191))
    ]
    layout = queries.build_packing_layout(
        documents(spark, rows, clashing=True)
    ).collect()
    check_layout(layout, rows, library)
    assert_rows_equal(
        queries.build_packing_layout(documents(spark, rows[::-1])),
        list(map(tuple, layout)),
    )


def test_empty_input(spark):
    assert queries.build_packing_layout(documents(spark, [])).count() == 0


def test_documents_round_trip_through_packed_sequences(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(n, generate_text(n, 3 * n)) for n in range(30)]
    packed = pack_pieces(tokenize_into_pieces(documents(spark, rows), path, 64, 1), 64)
    pieces = {
        (piece.doc_id, piece.piece): sequence.ids[4 * piece.offset :][
            : 4 * piece.length
        ]
        for sequence in assemble_sequences(packed).collect()
        for piece in sequence.pieces
    }
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        reassembled = b"".join(
            ids
            for (piece_doc_id, _), ids in sorted(pieces.items())
            if piece_doc_id == doc_id
        )
        assert reassembled == encode_with_eos(tokenizer, text).tobytes()


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces = make_df(
        spark, "length long, offset string", [(None,), (0,), (9,), (5,), (3,)]
    )
    packed = rows_of(pack_pieces(pieces, 8), "length", "sequence_id", "offset")
    assert_rows_equal(
        packed, [(5, 0, 0), (3, 0, 5), *((n, None, None) for n in (None, 0, 9))]
    )


def test_least_squares_finds_a_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert packing_plan.plan_packing(histogram, 3) == {(4, 3, 3): 1000}
    assert packing_plan.pack_residuals(histogram.tolist()).total() == 1167


def test_fitted_patterns_cover_nearly_all_of_large_corpus():
    lengths = np.arange(513)
    histogram = (1e6 * lengths * np.exp(-lengths / 60)).astype(np.int64)
    patterns = packing_plan.enumerate_patterns(histogram, 8)
    repeats = packing_plan.fit_repeats(patterns, histogram)
    fitted, residuals = packing_plan.round_repeats(patterns, repeats, histogram)
    assert sum(residuals) < 0.01 * histogram.sum()
    assert (
        fitted + packing_plan.pack_residuals(residuals)
    ).total() < 1.0001 * histogram @ lengths / 512


@DETERMINISTIC_SETTINGS
@given(counts=st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000]), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned = Counter()
    for pattern, repeats in packing_plan.plan_packing(
        np.array([0, *counts]), 3
    ).items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            assigned[length] += repeats
    assert assigned == Counter(dict(enumerate(counts, 1)))


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    expected = [encode_with_eos(library, text)[:-1].tobytes() for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 500)
    for text in (generate_text(seed, 200) for seed in range(6)):
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == encode_with_eos(library, text)[:-1].tobytes()
        )
