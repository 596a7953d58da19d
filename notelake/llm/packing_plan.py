"""Sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a combination of lengths that fills a sequence. The plan gives a repeat count for each
pattern so that all pieces are packed. Planning cost and plan size depend only on the sequence
length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Plan = Counter[tuple[int, ...]]

PATTERNS_PER_DEPTH = 12_000
# Maximum fraction of a sequence that a pattern may leave unused.
SLACK = 0.0005
FIT_STEPS = 400


def enumerate_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Return zero-padded rows of up to `max_depth` observed lengths that fill a sequence.

    Each step completes every partial pattern with the longest piece that fits, then expands the
    partial patterns for the next depth. Expansion is exhaustive while there are few candidates,
    which covers every pair. Triples alone number in the millions, so larger candidate sets are
    sampled by length frequency. Sampling only limits the choice of patterns: `pack_residuals`
    packs any remaining pieces.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    lengths = np.flatnonzero(histogram)
    longest_fit = np.maximum.accumulate(np.arange(capacity + 1) * (histogram > 0))
    cumulative_counts = np.cumsum(histogram)
    prefixes = np.zeros((1, max_depth), np.int64)
    completed = []
    for depth in range(max_depth):
        space = capacity - prefixes.sum(axis=1)
        prefixes = prefixes[longest_fit[space] > 0]
        space = space[longest_fit[space] > 0]
        prefixes[:, depth] = longest_fit[space]
        completed.append(prefixes[space - prefixes[:, depth] <= SLACK * capacity])
        if len(prefixes) * len(lengths) <= max(PATTERNS_PER_DEPTH, len(lengths)):
            parents, choices = np.nonzero(lengths <= space[:, None])
            next_lengths = lengths[choices]
        else:
            weights = (
                histogram[prefixes[:, 0]] if depth == 1 else np.ones(len(prefixes))
            )
            parents = rng.choice(
                len(prefixes), PATTERNS_PER_DEPTH, p=weights / weights.sum()
            )
            samples = rng.integers(cumulative_counts[space[parents]])
            next_lengths = np.searchsorted(cumulative_counts, samples, side="right")
        prefixes = prefixes[parents]
        prefixes[:, depth] = next_lengths
    return np.unique(np.sort(np.concatenate(completed), axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared error against the histogram.

    Uses accelerated projected gradient descent on the sparse matrix defined by `patterns`. Each
    pattern's step size is the inverse of its row sum in the normal matrix, so it cannot overshoot.
    """
    pattern_indices, slots = np.nonzero(patterns)
    lengths = patterns[pattern_indices, slots]

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        error = np.bincount(lengths, repeats[pattern_indices], len(histogram)) - target
        return np.bincount(pattern_indices, error[lengths], len(patterns))

    step_size = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(FIT_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead - step_size * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, list[int]]:
    """Round repeats, capped by the available pieces, and return the plan and residual histogram."""
    plan, remaining = Plan(), histogram.tolist()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        pattern = tuple(filter(None, patterns[index].tolist()))
        available = min(
            remaining[length] // pattern.count(length) for length in pattern
        )
        if count := min(round(repeats[index]), available):
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return plan, remaining


def pack_residuals(histogram: list[int]) -> Plan:
    """Pack pieces by best-fit decreasing, processing sequences with the same pattern as a group."""
    capacity = len(histogram) - 1
    groups = defaultdict(list, {capacity: [((), sum(histogram))]})
    free_spaces = [capacity]

    def add_group(space: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            groups[space].append((pattern, count))
            insort(free_spaces, space)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = groups[space].pop()
            per_sequence = min(space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            add_group(space, pattern, count - num_filled)
            add_group(
                space - per_sequence * length,
                pattern + (length,) * per_sequence,
                num_filled,
            )
            remaining -= per_sequence * num_filled
    plan = Plan()
    for space in range(capacity):
        for pattern, count in groups[space]:
            plan[pattern] += count
    return plan


def plan_packing(histogram: np.ndarray, max_depth: int) -> Plan:
    """Return patterns and repeat counts that use exactly `histogram[n]` pieces of length n >= 1.

    The last index of the histogram is the sequence length.
    """
    patterns = enumerate_patterns(histogram, max_depth)
    plan, residuals = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + pack_residuals(residuals)
