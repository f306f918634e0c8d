"""Plan packing from a length histogram with non-negative least squares (Krell et al., 2021).

A *pattern* is a combination of lengths that fills a sequence exactly. Least squares finds the
repeat count of each pattern that best matches the histogram. The counts are rounded and capped by
the available pieces, and the remainder is packed with best-fit decreasing. The cost depends only on
the capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# A layout describes the pieces in a sequence as (length, count) pairs.
type Layout = tuple[tuple[int, int], ...]

_TRIPLES_PER_LENGTH = 12
_QUADRUPLES_PER_LENGTH = 4
_ITERATIONS = 600
# A repeat count that was rounded down by more than this may be rounded up instead.
_ROUND_UP_THRESHOLD = 0.2
# Steps of a 2D low-discrepancy sequence: powers of the inverse plastic number.
_STRIDES = (0.7548776662466927, 0.5698402909980532)


def plan_layouts(histogram: np.ndarray) -> Counter[Layout]:
    """Return layouts and repeat counts holding exactly `histogram[n]` pieces of each length n >= 1.

    The sequence capacity is the histogram's last index. The fit spreads a rare length over many
    patterns whose repeat counts would all round to 0, so the largest remainders are also rounded up
    while pieces remain, unless that would require more sequences.
    """
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    base_plan, remaining = _round_repeats(patterns, repeats, histogram)
    extra_plan, residual = _round_repeats(
        patterns, repeats - np.rint(repeats) + 0.5 - _ROUND_UP_THRESHOLD, remaining
    )
    return base_plan + min(
        extra_plan + pack_best_fit_decreasing(residual),
        pack_best_fit_decreasing(remaining),
        key=Counter.total,
    )


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return zero-padded rows of up to four observed lengths that sum to the capacity.

    All singles and pairs are included. There are millions of triples and quadruples, so only a few
    are generated per length, with the other lengths sampled evenly from the pieces that still fit.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cumulative_counts = histogram.cumsum()
    candidates = []
    for num_sampled, num_variants in enumerate(
        (1, _TRIPLES_PER_LENGTH, _QUADRUPLES_PER_LENGTH)
    ):
        patterns = np.zeros((len(lengths) * num_variants, 4), np.int64)
        patterns[:, 0] = np.repeat(lengths, num_variants)
        for slot, stride in enumerate(_STRIDES[:num_sampled], start=1):
            num_eligible = cumulative_counts[capacity - patterns.sum(axis=1)]
            quantile = np.arange(len(patterns)) * stride % 1
            patterns[:, slot] = np.searchsorted(
                cumulative_counts, np.ceil(quantile * num_eligible)
            )
        patterns[:, -1] = capacity - patterns.sum(axis=1)
        candidates.append(
            patterns[(histogram[patterns[:, -1]] > 0) | (patterns[:, -1] == 0)]
        )
    return np.unique(np.sort(np.concatenate(candidates))[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram, weighting longer pieces more heavily.

    Uses accelerated projected gradient descent, which needs only the few entries of each pattern.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    slots = np.ascontiguousarray(patterns.T)

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        predicted = sum(np.bincount(slot, repeats, len(histogram)) for slot in slots)
        return (weights * (predicted - target)).take(slots).sum(axis=0)

    # The Hessian is non-negative, so its row sums bound it and their inverses are safe step sizes.
    step_sizes = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_ITERATIONS):
        updated = np.maximum(lookahead - step_sizes * gradient(lookahead, histogram), 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Layout]:
    """Run best-fit decreasing bin packing, processing sequences with the same layout as a group."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[Layout, int]]] = {
        capacity: [((), int(histogram.sum()))]
    }

    def add_bins(free_space: int, layout: Layout, repeats: int) -> None:
        if repeats:
            bins_by_space.setdefault(free_space, []).append((layout, repeats))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = min(space for space in bins_by_space if space >= length)
            layout, repeats = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del bins_by_space[free_space]
            per_bin = min(free_space // length, remaining)
            num_bins = min(repeats, remaining // per_bin)
            add_bins(
                free_space - per_bin * length, (*layout, (length, per_bin)), num_bins
            )
            add_bins(free_space, layout, repeats - num_bins)
            remaining -= per_bin * num_bins
    layouts = Counter()
    for layout, repeats in (
        entry for entries in bins_by_space.values() for entry in entries
    ):
        layouts[layout] += repeats
    del layouts[()]
    return layouts


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Layout], np.ndarray]:
    """Round repeat counts, capped by available pieces; return layouts and a residual histogram."""
    layouts, remaining = Counter(), histogram.tolist()
    order = np.argsort(-repeats, kind="stable")
    for pattern, rounded in zip(
        patterns[order].tolist(), np.rint(repeats[order]).tolist()
    ):
        layout = tuple(Counter(filter(None, pattern)).items())
        allocated = min(
            int(rounded), *(remaining[length] // count for length, count in layout)
        )
        for length, count in layout:
            remaining[length] -= allocated * count
        layouts[layout] += allocated
    return layouts, np.array(remaining)
