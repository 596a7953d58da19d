"""Text and word utilities for Spark columns and for Arrow blocks inside tasks.

A word is a maximal sequence of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from notelake.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays use about 30 times as much memory as the input text.
BLOCK_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    A batch is copied off-heap several times during transfer to Python, which costs hundreds of
    megabytes per task at Spark's default size. A text over the cap produces a larger batch and is
    not truncated.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the segments with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide a batch into blocks of about `block_bytes`, never splitting a text.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each block.
    """
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(
        np.diff(text_offsets // block_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def map_text_blocks(
    spark: SparkSession, block_fn: Callable[[pa.Array], np.ndarray], result_type: str
) -> Column:
    """Apply `block_fn` to `text` block by block, returning a column with one number per row."""
    prepare_workers(spark)

    @F.arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [block_fn(texts[block]) for block in iter_block_slices(texts)]
            )
        )

    return map_blocks(sanitize_text())


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a stable unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 finalizer."""
    bits = keys.astype(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words as a flat array, and the word offsets into it."""
    joined = "".join(words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(words).to_numpy())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text block, so expensive work runs once per distinct word."""

    distinct: pa.Array
    tokens: np.ndarray  # Every word in order, as an index into `distinct`
    bounds: np.ndarray  # Offsets of each text in `tokens`

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split_texts = pc.ascii_split_whitespace(texts)
        flat = split_texts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(is_word).dictionary_encode()
        sizes = segment_sums(is_word, split_texts.offsets.to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)
