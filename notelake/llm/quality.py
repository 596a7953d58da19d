"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to label probabilities. Both layers
are trained by stochastic gradient descent on a bounded sample; scoring is one pass over the
corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from notelake.llm.labelled import collect_training_sample
from notelake.llm.texts import (
    Words,
    iter_block_slices,
    sizes_to_offsets,
    to_code_points,
    hash_words,
    segment_indices,
    segment_sums,
)

BUCKET_BITS = 18
CHAR_NGRAM_SIZES = (3, 4)
MAX_LOGIT_STEP = 1.0
# Odd, with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Reserved hashes for the end-of-text feature (one per text) and for any repeated-word bigram.
END_OF_TEXT, STUTTER = np.uint64(1), np.uint64(2)


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _extract_subword_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams, with per-word offsets."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    chars_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    word_buckets = np.zeros(len(code_points), np.int32)
    word_buckets[offsets[1:] - 1] = _hashes_to_buckets(hash_words(words))
    buckets = [word_buckets]
    masks = [chars_left == 1]
    rolling_hash = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(CHAR_NGRAM_SIZES) + 1):
        rolling_hash = rolling_hash * HASH_MULTIPLIER + np.roll(code_points, 1 - size)
        if size in CHAR_NGRAM_SIZES:
            buckets.append(_hashes_to_buckets(rolling_hash))
            masks.append(chars_left >= size)
    counts = 1 + sum(
        np.maximum(np.diff(offsets) - size + 1, 0) for size in CHAR_NGRAM_SIZES
    )
    return np.column_stack(buckets)[np.column_stack(masks)], sizes_to_offsets(counts)


def _extract_bigram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of word bigrams and end-of-text features, with per-text offsets.

    All repeated-word bigrams share a bucket, so repetition is also detected for unseen words.
    """
    hashes = hash_words(words.distinct)[words.tokens]
    next_hashes = np.roll(hashes, -1)
    bigrams = np.where(
        hashes == next_hashes, STUTTER, hashes * HASH_MULTIPLIER + next_hashes
    )
    bigrams[words.bounds[1:][words.sizes > 0] - 1] = END_OF_TEXT
    bigrams = np.insert(bigrams, words.bounds[1:][words.sizes == 0], END_OF_TEXT)
    return _hashes_to_buckets(bigrams), sizes_to_offsets(np.maximum(words.sizes, 1))


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature buckets of each text and their relative frequencies."""
    for block in iter_block_slices(texts):
        words = Words.of(pc.utf8_lower(texts[block]))
        (subwords, offsets), (bigrams, bigram_offsets) = _extract_subword_features(
            words.distinct
        ), _extract_bigram_features(words)
        per_text = np.split(words.tokens, words.bounds[1:-1]), np.split(
            bigrams, bigram_offsets[1:-1]
        )
        for tokens, text_bigrams in zip(*per_text):
            text_subwords = subwords[
                segment_indices(offsets[tokens], offsets[tokens + 1] - offsets[tokens])
            ]
            buckets, counts = np.unique(
                np.concatenate((text_subwords, text_bigrams)), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier with one embedding per hash bucket and one output column per label."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        dimensions: int,
        steps: int,
        rate: float,
    ) -> "SubwordClassifier":
        """Train on one document per step, alternating labels and decaying the learning rate to 0.

        Updates are clipped so that a step changes its document's logits by at most
        `MAX_LOGIT_STEP`. Very short texts and label noise would otherwise make both layers diverge.
        """
        rng = np.random.default_rng(0)
        bags = list(_iter_feature_bags(texts))
        embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
        output = rng.normal(size=(dimensions, 2)).astype(np.float32)
        indices_by_label = [
            np.flatnonzero(labels == label) for label in np.unique(labels)
        ]
        indices_by_label = [rng.permutation(indices) for indices in indices_by_label]
        for step in range(steps if indices_by_label else 0):
            indices = indices_by_label[step % len(indices_by_label)]
            index = indices[step // len(indices_by_label) % len(indices)]
            buckets, weights = bags[index]
            vectors = embeddings.take(buckets, axis=0)
            average = weights @ vectors
            error = _softmax(average @ output)
            error[labels[index]] -= 1
            sensitivity = (
                weights @ weights * np.vdot(output, output) + average @ average
            )
            error *= min(rate, MAX_LOGIT_STEP / sensitivity) * (1 - step / steps)
            embeddings[buckets] = vectors - np.outer(weights, output @ error)
            output -= np.outer(average, error)
        return cls(embeddings, output)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(label = 1). The output layer is linear, so it is applied before averaging."""
        logits = (self.embeddings @ self.output).astype(np.float64)
        words = Words.of(pc.utf8_lower(texts))
        (subwords, offsets), (bigrams, bigram_offsets) = _extract_subword_features(
            words.distinct
        ), _extract_bigram_features(words)
        word_logits = segment_sums(logits.take(subwords, axis=0), offsets)
        totals = segment_sums(word_logits.take(words.tokens, axis=0), words.bounds)
        totals += segment_sums(logits.take(bigrams, axis=0), bigram_offsets)
        feature_counts = segment_sums(
            np.diff(offsets)[words.tokens], words.bounds
        ) + np.diff(bigram_offsets)
        return _softmax(totals / feature_counts[:, None])[:, 1]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 2500,
    max_bytes: int = 10 << 20,
    dimensions: int = 8,
    steps: int = 12_000,
    rate: float = 8.0,
) -> SubwordClassifier:
    """Train to predict `label` on at most `max_docs` whole documents and `max_bytes` per label.

    Both labels are weighted equally in training. With no labelled documents, every text scores 0.5.
    Empty texts are scored by the end-of-text feature. Use the model with
    `labelled.classify` or `labelled.filter_by_prediction`.
    """
    texts, targets = collect_training_sample(docs, labels, max_docs, max_bytes)
    return SubwordClassifier.fit(texts, targets, dimensions, steps, rate)
