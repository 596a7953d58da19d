"""Toxicity classification by compression distance, with one zstandard dictionary per label.

A toxic document is mostly non-toxic text, so as a whole it compresses like any other. The
classifier therefore uses single-word windows. The toxic dictionary is trained on the windows that
distinguish toxic documents, and the ordinary dictionary on windows from non-toxic documents. A
window is a hit if it compresses well with the toxic dictionary and clearly worse with the ordinary
one. A logistic regression maps a document's hit count to its score. Both hit thresholds and the
regression are calibrated on held-out documents.

Text in scripts without spaces between words must be segmented first.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import product
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from notelake.llm.labelled import collect_training_sample
from notelake.llm.texts import Words, hash_words, segment_sums, splitmix64

PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# A toxic window is at least this many times as common in toxic documents as in ordinary ones.
MIN_LIFT = 10.0
DICTIONARY_WINDOWS = 10_000
# The window delimiter is as long as the minimum match, so a partial word match costs two matches.
DELIMITER = b"\x1c\x1d\x1e\x1f"
# zstandard stores tiny inputs raw unless it can save space, so each window gets compressible padding.
PADDING = b"\x01" * 24
# Calibration grid: the minimum log-likelihood ratio for a window to count as toxic in training,
# and the two hit thresholds in bytes. Ties go to the earliest values.
MIN_EVIDENCES = (6.0, 9.0)
MAX_LENGTHS = (3, 4, 5, 6)
MIN_SAVINGS = (1, 2, 3, 4)
# Prior on the logistic intercept and slope, which dominates when the labels are uninformative.
PRIOR_CURVE, PRIOR_WEIGHT = (0.0, 5.0), 0.05
NUM_FOLDS = 3
WINDOW_CACHE_SIZE = 1 << 19


def _extract_windows(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    lower = pc.utf8_lower(texts)
    _, offsets, content = lower.buffers()
    cleaned = pa.py_buffer(bytes(content or b"").translate(PUNCTUATION_TO_SPACES))
    return Words.of(
        pa.Array.from_buffers(lower.type, len(lower), [None, offsets, cleaned])
    )


def _near_dedup_mask(windows: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask that keeps the first of each set of near-duplicates per label, using MinHash.

    Without deduplication, the rare words of duplicated documents would appear predictive.
    """
    hashes = hash_words(windows.distinct)[windows.tokens]
    has_words = windows.sizes > 0
    shingle_hashes = hashes + 3 * np.roll(hashes, 1) + 9 * np.roll(hashes, 2)
    is_first = np.ones_like(has_words)
    for _ in range(3):
        shingle_hashes = splitmix64(shingle_hashes)
        min_hashes = np.minimum.reduceat(shingle_hashes, windows.bounds[:-1][has_words])
        is_first[has_words] &= ~pd.Index(min_hashes + labels[has_words]).duplicated()
    return is_first


def _train_dictionary(windows: list[str]) -> bytes:
    """Train a zstandard dictionary on the windows.

    The trainer needs several samples and a minimum length, so the text is repeated, or used as a
    raw-content dictionary if it is too short.
    """
    text = DELIMITER.join([b"", *map(str.encode, windows), bytes(8)])
    if len(text) < 64:
        return text
    dict_size = len(text) + 1024
    segment_size = len(text)
    return zstandard.train_dictionary(
        dict_size, [text] * 8, k=segment_size, d=6, split_point=1.0
    ).as_bytes()


def _make_compressed_length_fn(dictionary: bytes) -> Callable[[str], int]:
    """Build a function that returns a window's compressed size in bytes, minus frame overhead."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=len(DELIMITER),
        window_log=18,
        hash_log=14,
        chain_log=14,
        search_log=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    overhead = len(compress(PADDING))
    return (
        lambda window: len(compress(DELIMITER.join((b"", window.encode(), PADDING))))
        - overhead
    )


def _train_dictionaries(
    windows: Words, labels: np.ndarray, train_mask: np.ndarray, min_llr: float
) -> list[bytes]:
    """Train the toxic and ordinary dictionaries on the documents selected by `train_mask`."""
    vocab_size = len(windows.distinct)
    doc_indices, tokens = np.divmod(
        pd.unique(windows.owners * vocab_size + windows.tokens), max(vocab_size, 1)
    )
    class_masks = [train_mask & (labels == label) for label in (1, 0)]
    counts = np.array(
        [
            np.bincount(tokens[mask[doc_indices]], minlength=vocab_size)
            for mask in class_masks
        ]
    )
    class_priors = np.array([[mask.sum() + 1] for mask in class_masks]) / (
        train_mask.sum() + 2
    )
    lifts = counts / (class_priors * np.maximum(counts.sum(axis=0), 1))
    llr = (counts * np.log(np.where(counts > 0, lifts, 1))).sum(axis=0)
    is_toxic = (llr >= min_llr) & (lifts[0] >= MIN_LIFT * lifts[1])
    dictionaries = []
    for weights in (llr * is_toxic, counts[1] * ~is_toxic):
        top_indices = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)][
            :DICTIONARY_WINDOWS
        ]
        dictionaries.append(
            _train_dictionary(windows.distinct.take(top_indices[::-1]).to_pylist())
        )
    return dictionaries


def _compute_out_of_fold_lengths(
    windows: Words, labels: np.ndarray, min_llr: float
) -> np.ndarray:
    """Return each token's out-of-fold compressed length and saving with the toxic dictionary."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % NUM_FOLDS
    features = np.zeros((2, len(windows.tokens)), np.int32)
    for fold in range(NUM_FOLDS):
        dictionaries = _train_dictionaries(windows, labels, folds != fold, min_llr)
        toxic_length, ordinary_length = map(_make_compressed_length_fn, dictionaries)
        in_fold = np.repeat(folds == fold, windows.sizes)
        codes, distinct = pd.factorize(windows.tokens[in_fold])
        vocab = windows.distinct.take(distinct).to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(toxic_length, vocab), np.int32, len(vocab))
        savings = np.zeros_like(lengths)
        is_short = lengths <= max(MAX_LENGTHS)
        savings[is_short] = (
            np.fromiter(map(ordinary_length, vocab[is_short]), np.int32)
            - lengths[is_short]
        )
        features[:, in_fold] = lengths[codes], savings[codes]
    return features


def _logistic(hits: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -coefficients[0] - coefficients[1] * np.log1p(hits)))


def _fit_logistic(hits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit `_logistic` with Newton's method and return the squared error and the coefficients."""
    features = np.column_stack((np.ones(len(hits)), np.log1p(hits)))
    coefficients = np.zeros(2)
    for _ in range(30):
        scores = _logistic(hits, coefficients)
        hessian = features.T * (
            scores * (1 - scores)
        ) @ features + PRIOR_WEIGHT * np.eye(2)
        gradient = features.T @ (scores - labels) + PRIOR_WEIGHT * (
            coefficients - PRIOR_CURVE
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return ((_logistic(hits, coefficients) - labels) ** 2).sum(), coefficients


@dataclass(frozen=True)
class CompressionClassifier:
    """Toxicity model made up of two dictionaries, hit thresholds and logistic coefficients."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_length: int
    min_saving: int
    curve: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "CompressionClassifier":
        """Calibrate by cross-validation, then train on all folds."""
        dedup_mask = _near_dedup_mask(_extract_windows(texts), labels)
        windows = _extract_windows(texts.filter(dedup_mask))
        labels = labels[dedup_mask]
        trials = []
        for min_llr in MIN_EVIDENCES:
            lengths, savings = _compute_out_of_fold_lengths(windows, labels, min_llr)
            for max_length, min_saving in product(MAX_LENGTHS, MIN_SAVINGS):
                hits = segment_sums(
                    (lengths <= max_length) & (savings >= min_saving), windows.bounds
                )
                error, coefficients = _fit_logistic(hits, labels)
                trials.append((error, min_llr, max_length, min_saving, coefficients))
        _, min_llr, *calibration = min(trials, key=lambda trial: trial[0])
        train_mask = np.ones(len(labels), bool)
        return cls(
            *_train_dictionaries(windows, labels, train_mask, min_llr), *calibration
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows = _extract_windows(texts)
        vocab = windows.distinct.to_numpy(zero_copy_only=False)
        is_hit = np.fromiter(map(self._is_hit, vocab), bool, len(vocab))
        return _logistic(
            segment_sums(is_hit[windows.tokens], windows.bounds), self.curve
        )

    @cached_property
    def _is_hit(self) -> Callable[[str], bool]:
        toxic_length, ordinary_length = map(
            _make_compressed_length_fn,
            (self.toxic_dictionary, self.ordinary_dictionary),
        )

        @lru_cache(maxsize=WINDOW_CACHE_SIZE)
        def is_hit(window: str) -> bool:
            length = toxic_length(window)
            return (
                length <= self.max_length
                and ordinary_length(window) - length >= self.min_saving
            )

        return is_hit

    def __getstate__(self) -> dict:
        """Exclude the cached compressors, which can't be pickled. Each worker rebuilds them."""
        return {name: value for name, value in vars(self).items() if name != "_is_hit"}


def train_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_bytes: int = 8 << 20
) -> CompressionClassifier:
    """Train a `label` classifier on at most `max_docs` whole documents and `max_bytes` per label.

    The score increases with the hit count, so ordinary text around a toxic passage doesn't dilute
    it. An empty text has no hits. With no labelled documents, every text scores 0.5. Use the
    model with `labelled.classify` or `labelled.filter_by_prediction`.
    """
    return CompressionClassifier.fit(
        *collect_training_sample(docs, labels, max_docs, max_bytes)
    )
