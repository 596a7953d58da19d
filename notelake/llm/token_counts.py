"""Exact token counts for a SentencePiece BPE model, using rank-synchronous array merging.

Each task normalizes and pre-tokenizes a block of texts, applies vectorized merges to the distinct
pre-tokens and counts the remaining symbols. Token ids are never materialized, and counting needs no
shuffle. The SentencePiece library supplies only the vocabulary and the normalization.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from notelake.llm.pair_merging import MergeTable, count_symbols_after_merges
from notelake.llm.texts import (
    Words,
    sizes_to_offsets,
    to_code_points,
    map_text_blocks,
    segment_sums,
)
from notelake.operators.skew import repartition_scan

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def _pre_tokenize(texts: list[bytes]) -> Words:
    """Split normalized texts before each run of spaces, a boundary no vocabulary piece can span."""
    content = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
    encoded = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


@dataclass(frozen=True)
class TokenCounter:
    """Token counter that matches the model's own encoder, excluding BOS and EOS tokens.

    A character's symbol id is its code point; longer pieces get ids above the Unicode range.
    """

    normalize: Callable[[str], str]
    merges: MergeTable
    extra_bytes: (
        np.ndarray
    )  # Byte-fallback tokens beyond the first, indexed by code point

    @classmethod
    @lru_cache(maxsize=1)
    def load(cls, model: bytes) -> "TokenCounter":
        """Build a counter from a serialized model.

        Raises ValueError unless the model is BPE with byte fallback and no piece spans words.
        """
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): processor.get_score(i)
            for i in range(processor.vocab_size())
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        symbols = {
            piece: symbol_id
            for symbol_id, piece in enumerate(scores, sys.maxunicode + 1)
        }
        symbols |= {
            character: ord(character) for piece in scores for character in piece
        }
        merges = [
            (
                symbols[piece[:split]],
                symbols[piece[split:]],
                ranks[score],
                symbols[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        extra_bytes = np.digitize(
            np.arange(sys.maxunicode + 1), UTF8_LENGTH_THRESHOLDS
        ).astype(np.int8)
        extra_bytes[[ord(piece) for piece in scores if len(piece) == 1]] = 0
        counter = cls(processor.normalize, MergeTable.of(merges), extra_bytes)
        probe = "".join(scores) + chr(sys.maxunicode)
        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        if spans_words or counter.count(pa.array([probe]))[0] != len(
            processor.encode(probe)
        ):
            raise ValueError(
                "the model is not BPE with byte fallback and pieces within words"
            )
        return counter

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = (
            self.normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        )
        words = _pre_tokenize([text.encode() for text in normalized])
        code_points, offsets = to_code_points(words.distinct)
        symbol_counts = count_symbols_after_merges(
            code_points.astype(np.int64), offsets, self.merges
        )
        token_counts = symbol_counts + segment_sums(
            self.extra_bytes[code_points], offsets
        )
        return segment_sums(token_counts[words.tokens], words.bounds)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document.

    The model file is read on the driver and broadcast to the executors. Special token strings such
    as `<s>` are treated as plain text. Null and empty texts have zero tokens, and long texts and
    words are never truncated. Rows with a null or duplicate id are preserved. Empty input returns
    an empty DataFrame.
    """
    model_bytes = Path(model_path).read_bytes()
    TokenCounter.load(model_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def count_block(texts: pa.Array) -> np.ndarray:
        return TokenCounter.load(broadcast_model.value).count(texts)

    return repartition_scan(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        map_text_blocks(docs.sparkSession, count_block, "long").alias("n_tokens"),
    )
