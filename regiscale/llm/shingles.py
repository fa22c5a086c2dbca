"""Per-task shingling of a batch of excerpts, and exact Jaccard comparison of their segments at every alignment."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from regiscale.llm import batches
from regiscale.llm.stretches import HASH_BYTES, PassageRules


class Shingles:
    """Concatenated shingle hashes for a batch of excerpts. Excerpt ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, rules: PassageRules, excerpts: pa.Array):
        data, offsets = batches.get_bytes_and_offsets(excerpts)
        hashes = batches.hash_ngrams(
            np.frombuffer(data, np.uint64), rules.shingle_words
        ).view(np.int64)
        self.rules = rules
        self.counts = np.diff(offsets) // HASH_BYTES - rules.shingle_words + 1
        self.hashes = hashes[
            batches.concat_ranges(offsets[:-1] // HASH_BYTES, self.counts)
        ]
        self.offsets = batches.sizes_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(excerpts)), self.counts)

    @classmethod
    def of_runs(cls, rules: PassageRules, excerpts: pa.Array) -> Shingles:
        """Build shingles for excerpts with consecutive duplicates, detecting repeated shingles only once per run."""
        is_run_start = np.append(
            True,
            pc.not_equal(excerpts[1:], excerpts[:-1]).to_numpy(zero_copy_only=False),
        )
        shingles = cls(rules, excerpts)
        distinct = cls(rules, excerpts.filter(is_run_start))
        indices = batches.concat_ranges(
            distinct.offsets[np.cumsum(is_run_start) - 1], shingles.counts
        )
        shingles.counted_from = (
            distinct.counted_from[indices] - indices + np.arange(len(indices))
        )
        return shingles

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def starts(self) -> np.ndarray:
        """Start positions of all full-length segments."""
        return batches.concat_ranges(
            self.offsets[:-1], self.counts - self.rules.width + 1
        )

    @cached_property
    def keys(self) -> np.ndarray:
        """Hash key for each position, shared only by identical shingles within the same excerpt."""
        return (
            self.hashes
            + batches.mix_hashes(np.arange(len(self.counts), dtype=np.uint64)).view(
                np.int64
            )[self.owners]
        )

    @cached_property
    def terms(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Inverted index of ``keys``: the distinct keys, their positions grouped by key, and each group's offset."""
        term_ids, vocabulary = pd.factorize(self.keys)
        positions = np.sort(term_ids << 32 | np.arange(len(self))) & (2**32 - 1)
        return (
            pd.Index(vocabulary),
            positions,
            batches.sizes_to_offsets(np.bincount(term_ids)),
        )

    @cached_property
    def counted_from(self) -> np.ndarray:
        """For each position, the start of the earliest segment in which it is the first occurrence of its shingle."""
        _, positions, term_offsets = self.terms
        after_previous = np.zeros(len(self), np.int64)
        after_previous[positions[1:]] = positions[:-1] + 1
        after_previous[positions[term_offsets[:-1]]] = 0
        return np.maximum(after_previous, np.arange(len(self)) - self.rules.width + 1)

    @cached_property
    def sizes(self) -> np.ndarray:
        """Number of distinct shingles in the segment starting at each position."""
        return np.cumsum(
            np.bincount(self.counted_from, minlength=len(self))
        ) - np.arange(len(self))

    def least_sizes(self) -> np.ndarray:
        """For each position, return the minimum distinct shingle count of the segments that contain it."""
        width = self.rules.width
        sizes_by_end = np.full(len(self) + width, width, np.uint64)
        sizes_by_end[self.starts + width - 1] = self.sizes[self.starts]
        return sizes_by_end[
            batches.sliding_argmin(sizes_by_end << np.uint64(32), width)[: len(self)]
        ]

    def positions(self, offsets: pa.Array) -> np.ndarray:
        """Convert per-excerpt lists of ``offsets`` to positions within the batch."""
        return (
            np.repeat(self.offsets[:-1], pc.list_value_length(offsets))
            + offsets.flatten().to_numpy()
        )

    def may_be_near(self, starts: np.ndarray, is_common: np.ndarray) -> np.ndarray:
        """Filter ``starts`` to segments that could reach ``min_similarity`` if only ``is_common`` shingles match."""
        prefix_sums = batches.sizes_to_offsets(is_common)
        upper_bounds = (
            prefix_sums[starts + self.rules.width] - prefix_sums[starts]
        ) / self.sizes[starts]
        return starts[upper_bounds >= self.rules.min_similarity]


def find_nearest_segments(
    query: Shingles, starts: np.ndarray, target: Shingles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts`` with a near duplicate in the same row of ``target``, and each one's earliest best match."""
    vocabulary, positions, term_offsets = query.terms
    term_ids = vocabulary.get_indexer(target.keys)
    target_pos = np.flatnonzero(term_ids >= 0)
    counts = np.diff(term_offsets)[term_ids[target_pos]]
    query_pos, target_pos = positions[
        batches.concat_ranges(term_offsets[term_ids[target_pos]], counts)
    ], np.repeat(target_pos, counts)

    candidates = target.may_be_near(target.starts, term_ids >= 0)
    candidate_offsets = np.searchsorted(candidates, target.offsets)
    starts = query.may_be_near(
        np.sort(starts), np.bincount(query_pos, minlength=len(query)) > 0
    )
    starts = starts[np.diff(candidate_offsets)[query.owners[starts]] > 0]
    start_offsets = np.searchsorted(starts, query.offsets)

    # Each excerpt pair has a matrix with a row per start and a column per candidate. A matching shingle pair adds 1 to
    # a rectangle of it, so mark the corners in a 2D difference array, then take prefix sums down columns and along rows.
    top, bottom = (bound[query_pos] for bound in _get_segment_ranges(query, starts))
    left, right = (
        bound[target_pos] for bound in _get_segment_ranges(target, candidates)
    )
    is_nonempty = (top < bottom) & (left < right)
    ends_early = is_nonempty & (
        right < candidate_offsets[target.owners[target_pos] + 1]
    )
    column_offsets = batches.sizes_to_offsets(
        np.diff(start_offsets)[target.owners[candidates]]
    )
    origins = column_offsets[:-1] - start_offsets[target.owners[candidates]]
    deltas = np.zeros(column_offsets[-1] + 1, np.int64)
    for side, mask, sign in ((left, is_nonempty, 1), (right, ends_early, -1)):
        np.add.at(deltas, origins[side[mask]] + top[mask], sign)
        np.add.at(deltas, origins[side[mask]] + bottom[mask], -sign)

    row_lengths = np.diff(candidate_offsets)[query.owners[starts]]
    row_starts = batches.sizes_to_offsets(row_lengths)[:-1]
    row = np.repeat(np.arange(len(starts)), row_lengths)
    column = batches.concat_ranges(candidate_offsets[query.owners[starts]], row_lengths)
    prefix_sums = batches.sizes_to_offsets(np.cumsum(deltas)[origins[column] + row])
    intersection = prefix_sums[1:] - prefix_sums[row_starts][row]
    similarity = intersection / (
        query.sizes[starts][row] + target.sizes[candidates][column] - intersection
    )
    thresholds = np.maximum(
        np.maximum.reduceat(similarity, row_starts), query.rules.min_similarity
    )
    best = np.flatnonzero(similarity >= thresholds[row])
    best = best[batches.find_run_bounds(row[best])[0]]
    return starts[row[best]], candidates[column[best]]


def _get_segment_ranges(
    shingles: Shingles, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each position, return the index range of sorted ``starts`` whose segments first contain its shingle there."""
    num_starts_before = batches.sizes_to_offsets(
        np.bincount(starts, minlength=len(shingles))
    )
    return num_starts_before[shingles.counted_from], num_starts_before[1:]
