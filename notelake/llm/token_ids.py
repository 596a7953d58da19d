"""Tokenize with a `tokenizers` file and split the ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from notelake.llm.texts import (
    Words,
    iter_block_slices,
    sizes_to_offsets,
    prepare_workers,
    segment_indices,
    sanitize_text,
)
from notelake.operators.skew import repartition_scan

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 24 << 20
TEXTS_PER_CALL = 2000
# A tokenizer with exactly these steps ignores case and whitespace, and splits off punctuation.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
TRAILING_PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]?$"


def _supports_wordwise_encoding(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            token["content"].startswith("<") and len(token["content"].split()) == 1
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Encode texts as little-endian 32-bit token ids, without adding special tokens.

    `tokenizers` encodes only about 1 MB/s. If the tokenizer handles words independently, each worker
    therefore caches the ids per word, lowercased and stripped of trailing punctuation.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_wordwise_encoding(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._word_by_word:
            return self._ask(texts)
        words = Words.of(texts)
        vocab = words.distinct.cast(pa.string())
        is_plain = pc.match_substring_regex(vocab, PLAIN_WORD_PATTERN)
        normalized = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(vocab, TRAILING_PUNCTUATION)), vocab
        )
        has_punctuation = pc.less(pc.binary_length(normalized), pc.binary_length(vocab))
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(vocab, -1), ""
        )
        punctuation = punctuation.dictionary_encode()
        punctuation_ids = self._ask(punctuation.dictionary).take(punctuation.indices)
        ids = pc.binary_join_element_wise(
            self._recall(normalized), punctuation_ids, b""
        ).take(words.tokens)
        return pc.binary_join(pa.LargeListArray.from_arrays(words.bounds, ids), b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding and caching any misses.

        A full cache evicts its newer half, because the words seen first tend to be the most common.
        """
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._ask(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices[encoded.indices])

    def _ask(self, texts: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        return pa.array(ids, pa.binary())


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, piece_length: int
) -> pa.RecordBatch:
    """Split token ids into pieces without copying, using new offsets into the same buffer."""
    token_counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // piece_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = segment_indices(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * piece_length, piece_length
    )
    offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), ids.buffers()[2]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * piece_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of up to `piece_length` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (binary, little-endian 32-bit integers). The tokenizer file is read on the driver. A null or
    empty text produces one piece containing only `end_id`. Rows with a null or duplicate id each
    produce their own pieces. Empty input returns an empty DataFrame.
    """
    if piece_length < 1:
        raise ValueError("a piece needs room for at least one token")
    prepare_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                ids = _get_worker_encoder(definition.value).encode(batch["text"][block])
                terminated_ids = pc.binary_join_element_wise(ids, end_id_bytes, b"")
                yield _split_into_pieces(
                    batch["doc_id"][block], terminated_ids, piece_length
                )

    input_df = repartition_scan(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return input_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
