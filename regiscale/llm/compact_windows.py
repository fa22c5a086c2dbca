"""Compact windows (Peng, Wang and Deng, 2023) of a batch of texts, and their interval join across hash functions.

In the Cartesian tree over a text's shingle hashes, each node (the *anchor*) is the minimum of its subtree, so it is the
min-hash of every subsequence that lies in the subtree and contains it. One *compact window* represents all of these
subsequences. A text of n shingles has only about 2n/t windows that contain a subsequence of at least t shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from regiscale.llm import batches

_PAIRS_PER_SORT = 8192


class Intervals(NamedTuple):
    """Sorted, disjoint intervals from ``first`` to ``last`` inclusive, each with a non-negative ``value``."""

    first: np.ndarray
    last: np.ndarray
    value: np.ndarray


def find_wide_nodes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Find the nodes whose subtrees span at least ``window_size``: the minima of the windows at ``starts``."""
    anchors = batches.sliding_argmin(hashes, window_size)[starts]
    return anchors[batches.find_run_bounds(anchors)[0]]


def find_subtree_bounds(
    hashes: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each node's subtree, without clipping to text boundaries.

    A subtree is bounded by two ancestors, the nearest smaller node on each side. Both are also wide nodes, so the tree
    is built over the wide nodes only. When hashes are equal, the left node is the ancestor.
    """
    keys = hashes[nodes] >> np.uint64(32) << np.uint64(32) | np.arange(
        len(nodes), dtype=np.uint64
    )
    left = np.append(0, nodes + 1)[_previous_smaller_bounds(keys)]
    right = np.append(len(hashes) - 1, nodes[::-1] - 1)[
        _previous_smaller_bounds(keys[::-1].copy())
    ]
    return left, right[::-1]


def _previous_smaller_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the index just after each key's previous smaller key, or 0 if there is none. Keys must be distinct."""
    # Sparse table of range minima: each level covers twice as many keys before an index as the level below.
    levels = [np.append(np.uint64(0), keys)]
    while (step := 2 ** (len(levels) - 1)) < len(keys):
        levels.append(
            np.concatenate(
                [levels[-1][:step], np.minimum(levels[-1][step:], levels[-1][:-step])]
            )
        )
    bounds = np.arange(len(keys))
    for level in reversed(range(len(levels))):
        bounds -= (levels[level].take(bounds) > keys) * 2**level
    return bounds


def join_intervals(layers: Sequence[Intervals], min_layers: int) -> Intervals:
    """Find where at least ``min_layers`` layers overlap. Take the most common value; ties go to the first layer."""
    breakpoints = np.unique(
        np.concatenate(
            [bound for layer in layers for bound in (layer.first, layer.last + 1)]
        )
    )
    first = breakpoints[:-1]
    last = breakpoints[1:] - 1
    values = np.full((len(layers), len(first)), -1)
    for row, layer in zip(values, layers, strict=True):
        starts = np.searchsorted(breakpoints, layer.first)
        ends = np.searchsorted(breakpoints, layer.last + 1)
        row[batches.concat_ranges(starts, ends - starts)] = np.repeat(
            layer.value, ends - starts
        )
    votes = (values >= 0) * sum(values == row for row in values)
    match_idx = np.flatnonzero((values >= 0).sum(axis=0) >= min_layers)
    return Intervals(
        first[match_idx],
        last[match_idx],
        values[votes.argmax(axis=0)[match_idx], match_idx],
    )


def window_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    threshold: float,
) -> np.ndarray:
    """Compute the exact Jaccard similarity between the windows of two aligned hash arrays at each of ``starts``.

    A window is pruned and scored 0 if too few of its hashes occur anywhere in ``right`` to reach ``threshold``.
    """
    cum_mismatches = batches.sizes_to_offsets(left != right)
    similarity = (
        cum_mismatches[starts + window_size] == cum_mismatches[starts]
    ).astype(float)
    # factorize assigns codes in order of first appearance, so each new maximum is a hash missing from ``right``.
    running_max = np.maximum.accumulate(pd.factorize(np.concatenate([right, left]))[0])[
        len(right) - 1 :
    ]
    num_missing = running_max[starts + window_size] - running_max[starts]
    candidates = np.flatnonzero(
        (similarity == 0) & ((window_size - num_missing) / window_size >= threshold)
    )
    for offset in range(0, len(candidates), _PAIRS_PER_SORT):
        chunk = candidates[offset : offset + _PAIRS_PER_SORT]
        a, b = (
            sliding_window_view(side, window_size)[starts[chunk]]
            for side in (left, right)
        )
        union_size = _count_distinct_per_row(np.hstack([a, b]))
        similarity[chunk] = (
            _count_distinct_per_row(a) + _count_distinct_per_row(b) - union_size
        ) / union_size
    return similarity


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    rows.sort(axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)
