"""Executor-side steps of duplicate passage detection (``extract_passages``), each run on a batch of texts or excerpts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from regiscale.llm import batches, compact_windows, packets
from regiscale.llm.batches import TokenizedTexts
from regiscale.llm.compact_windows import Intervals

# Excerpts are serialized in ``words`` as packed word hashes. All positions in this module are measured in words.
HASH_BYTES = 8
# Excerpts are split into blocks of this many segments of the leader's text, so excerpt size is bounded for any document.
SEGMENTS_PER_BLOCK = 1024
SIGNATURE_DTYPE = np.dtype([("signature", "<i8"), ("anchor", "<i4")])
LEADER_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("source_id", "<i8"),
        ("source_anchor", "<i4"),
        ("is_shared", "?"),
    ]
)
EXCERPTS_SCHEMA = (
    "candidates array<struct<start: int, source_id: long, source_start: int, words: binary>>, "
    "leading array<struct<lead_start: int, lead_end: int, lead_words: binary>>, "
    "originals array<struct<start: int, words: binary>>"
)
MATCH_RESULT_SCHEMA = (
    "similar array<struct<offset: int, length: int>>, "
    "variants array<struct<offset: int, words: binary, unmatched: array<int>>>"
)
PASSAGE_REMOVAL_SCHEMA = "text string, passages array<struct<start: int, end: int>>, n_removed_words long, n_shared_words long"


@dataclass(frozen=True)
class PassageRules:
    """Matching parameters for *segments*, which are sequences of ``min_words`` consecutive words.

    Two segments are near duplicates if the Jaccard similarity of their shingles is at least ``min_similarity``. A
    segment is verified if at least ``min_shared`` of its ``hashes`` MinHash signatures are shared. With the defaults,
    recall is 98% at a similarity of 0.8, higher above that, and 100% for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_shared: int = 3

    @property
    def width(self) -> int:
        """Number of shingles per segment."""
        return self.min_words - self.shingle_words + 1


class _CompactWindows(NamedTuple):
    """Compact windows, each with its ``first`` and ``last`` segment and the ``shift`` to its position in the leader."""

    function: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    source_id: np.ndarray
    shift: np.ndarray


class _Segments:
    """A batch of tokenized texts and the ``starts`` of all their full-length segments."""

    def __init__(self, rules: PassageRules, texts: pa.Array):
        self.rules = rules
        self.words = TokenizedTexts(pc.ascii_lower(texts))
        self.starts = np.flatnonzero(self.words.room >= rules.min_words)

    def trees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shingle hashes and compact window anchors for each hash function."""
        shingles = batches.hash_ngrams(self.words.hashes, self.rules.shingle_words)
        for hash_index in range(self.rules.hashes):
            hashes = batches.mix_hashes(shingles, hash_index)
            yield hashes, compact_windows.find_wide_nodes(
                hashes, self.starts, self.rules.width
            )

    def identities(self) -> np.ndarray:
        """Return a hash key for each position, shared only by identical segments within the same text."""
        return (
            batches.hash_ngrams(self.words.hashes, self.rules.min_words).view(np.int64)
            + self.words.owners
        )

    def local(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.words.offsets[self.words.owners[positions]]

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = batches.find_run_bounds(mask, self.words.owners)
        return first[mask[first]], last[mask[first]]

    def block_runs(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of each run of consecutive ``starts`` within one block of a text."""
        blocks = self.local(starts) // SEGMENTS_PER_BLOCK
        first, last = batches.find_run_bounds(
            self.words.owners[starts], blocks, starts - np.arange(len(starts))
        )
        return starts[first], starts[last]

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        hashes = self.words.hashes
        return pa.array(
            [
                hashes[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ],
            pa.binary(),
        )

    def by_text(self, positions: np.ndarray, **fields) -> pa.Array:
        return batches.to_list_array(
            batches.to_struct_array(**fields),
            self.words.owners[positions],
            len(self.words.counts),
        )


def compute_window_signatures(rules: PassageRules, texts: pa.Array) -> pa.Array:
    """Return each text's distinct compact window MinHashes with their first anchors, packed as ``SIGNATURE_DTYPE``."""
    segments = _Segments(rules, texts)
    pairs = np.hstack(
        [
            np.stack([anchors, hashes[anchors].view(np.int64)])
            for hashes, anchors in segments.trees()
        ]
    )
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    anchors, signatures = pairs[
        :, ~pd.Index(pairs[1] + segments.words.owners[pairs[0]]).duplicated()
    ]
    records = np.empty(len(anchors), SIGNATURE_DTYPE)
    records["signature"], records["anchor"] = signatures, segments.local(anchors)
    return packets.to_binary(records, np.searchsorted(anchors, segments.words.offsets))


def extract_excerpts(
    rules: PassageRules, texts: pa.Array, doc_ids: pa.Array, shared: pa.Array
) -> pa.Array:
    """Extract the ``candidates``, ``leading`` and ``originals`` excerpts of each text.

    ``leading`` holds the segments from ``lead_start`` to ``lead_end`` for which the text is the leader. These are split
    at the same block boundaries as ``candidates``, so each candidate is compared against a single leader excerpt.
    ``originals`` share enough signatures to be candidates, but none with an earlier document.
    """
    segments = _Segments(rules, texts)
    words = segments.words
    windows = _find_shared_windows(segments, shared)
    anchors = windows.anchor
    source_ids = windows.source_id
    shifts = windows.shift
    is_leader = source_ids == doc_ids.to_numpy()[words.owners[anchors]]

    # An alignment's id is the index of its first window, so windows with the same text, source and shift share an id.
    columns = (
        windows.first,
        windows.last,
        _first_occurrence_indices(words.owners[anchors], source_ids, shifts),
    )

    def find_overlaps(
        is_selected: np.ndarray, min_layers: int
    ) -> tuple[np.ndarray, np.ndarray]:
        masks = (
            is_selected & (windows.function == hash_index)
            for hash_index in range(rules.hashes)
        )
        layers = [Intervals(*(column[mask] for column in columns)) for mask in masks]
        first, last, value = compact_windows.join_intervals(layers, min_layers)
        return batches.concat_ranges(first, last - first + 1), np.repeat(
            value, last - first + 1
        )

    starts, _ = find_overlaps(np.ones_like(is_leader), rules.min_shared)
    starts = starts[~pd.Index(segments.identities()[starts]).duplicated()]
    aligned_starts, alignment_ids = find_overlaps(~is_leader, 1)
    alignment = np.full(len(words), -1)
    alignment[aligned_starts] = alignment_ids
    first, last = segments.block_runs(starts[alignment[starts] < 0])
    packed_words = segments.packed(first, last + rules.min_words)
    originals = segments.by_text(first, start=segments.local(first), words=packed_words)

    starts = starts[alignment[starts] >= 0]
    alignment = alignment[starts]
    blocks = (
        np.maximum(segments.local(starts) + shifts[alignment], 0) // SEGMENTS_PER_BLOCK
    )
    first, last = batches.find_run_bounds(
        alignment, blocks, starts - np.arange(len(starts))
    )
    first, last, alignment = starts[first], starts[last], alignment[first]
    candidates = segments.by_text(
        first,
        start=segments.local(first),
        source_id=source_ids[alignment],
        source_start=segments.local(first) + shifts[alignment],
        words=segments.packed(first, last + rules.min_words),
    )
    leading = _extract_anchor_excerpts(segments, anchors[is_leader & (shifts == 0)])
    return batches.to_struct_array(
        candidates=candidates, leading=leading, originals=originals
    )


def _extract_anchor_excerpts(segments: _Segments, anchors: np.ndarray) -> pa.Array:
    """Return each text's runs of segments that contain one of ``anchors``, split at block boundaries."""
    words, rules = segments.words, segments.rules
    earliest_starts = anchors - np.minimum(segments.local(anchors), rules.width - 1)
    first, last = segments.block_runs(
        np.flatnonzero(batches.interval_mask(len(words), earliest_starts, anchors + 1))
    )
    return segments.by_text(
        first,
        lead_start=segments.local(first),
        lead_end=segments.local(last) + 1,
        lead_words=segments.packed(
            first, last + np.minimum(words.room[last], rules.min_words)
        ),
    )


def _first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row with the same values in all ``columns``."""
    order = np.lexsort(columns)
    first, last = batches.find_run_bounds(*(column[order] for column in columns))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[first], last - first + 1)
    return first_indices


def _find_shared_windows(segments: _Segments, shared: pa.Array) -> _CompactWindows:
    """Return the compact windows whose signatures appear in ``shared``."""
    leaders, _ = packets.from_binary(shared, LEADER_DTYPE)
    signatures, first_rows = np.unique(leaders["signature"], return_index=True)
    signature_index = pd.Index(signatures)
    rules = segments.rules
    windows_per_hash = []
    for hash_index, (hashes, anchors) in enumerate(segments.trees()):
        left, right = compact_windows.find_subtree_bounds(hashes, anchors)
        indices = signature_index.get_indexer(hashes[anchors].view(np.int64))
        anchors, left, right = (array[indices >= 0] for array in (anchors, left, right))
        leader_rows = first_rows[indices[indices >= 0]]
        local_anchors = segments.local(anchors)
        words_remaining = segments.words.room[anchors]
        windows = _CompactWindows(
            function=np.full(len(anchors), hash_index),
            anchor=anchors,
            first=np.maximum(
                left, anchors - np.minimum(local_anchors, rules.width - 1)
            ),
            last=np.minimum(
                right - rules.width + 1,
                anchors + np.minimum(0, words_remaining - rules.min_words),
            ),
            source_id=leaders["source_id"][leader_rows],
            shift=leaders["source_anchor"][leader_rows] - local_anchors,
        )
        windows_per_hash.append(windows)
    return _CompactWindows(*map(np.concatenate, zip(*windows_per_hash, strict=True)))


def compare(
    rules: PassageRules, excerpts: pa.Array, aligned: pa.Array, missing: pa.Array
) -> pa.Array:
    """Verify each excerpt against its leader's ``aligned`` words, which lack the first ``missing`` words.

    ``variants`` holds the runs of segments that differ from the leader's. Within each run, ``unmatched`` lists the
    segments below the similarity threshold.
    """
    (data, offsets), (lead_data, lead_offsets) = batches.get_bytes_and_offsets(
        excerpts
    ), batches.get_bytes_and_offsets(aligned)
    words, offsets, lead_offsets = (
        np.frombuffer(data, np.uint64),
        offsets // HASH_BYTES,
        lead_offsets // HASH_BYTES,
    )
    sizes = np.diff(offsets)
    overlap_starts = offsets[:-1] + missing.to_numpy()
    overlap = np.minimum(np.diff(lead_offsets), offsets[1:] - overlap_starts)
    padded_lead = np.zeros_like(words)
    lead_words = np.frombuffer(lead_data, np.uint64)
    padded_lead[batches.concat_ranges(overlap_starts, overlap)] = lead_words[
        batches.concat_ranges(lead_offsets[:-1], overlap)
    ]

    compared_starts = batches.concat_ranges(
        overlap_starts, np.maximum(overlap - rules.min_words + 1, 0)
    )
    shingles = (
        batches.hash_ngrams(side, rules.shingle_words) for side in (words, padded_lead)
    )
    similarity = np.zeros(len(words))
    similarity[compared_starts] = compact_windows.window_jaccard(
        *shingles, compared_starts, rules.width, rules.min_similarity
    )
    all_starts = batches.concat_ranges(offsets[:-1], sizes - rules.min_words + 1)
    is_similar = similarity[all_starts] >= rules.min_similarity
    excerpt_ids = np.repeat(np.arange(len(excerpts)), sizes)

    def find_runs(starts: np.ndarray) -> Iterator[np.ndarray]:
        return (
            starts[bound]
            for bound in batches.find_run_bounds(starts - np.arange(len(starts)))
        )

    def group_by_excerpt(starts: np.ndarray, **fields) -> pa.Array:
        structs = batches.to_struct_array(
            offset=starts - offsets[excerpt_ids[starts]], **fields
        )
        return batches.to_list_array(structs, excerpt_ids[starts], len(excerpts))

    first, last = find_runs(all_starts[is_similar])
    similar = group_by_excerpt(first, length=last - first + rules.min_words)
    first, last = find_runs(all_starts[similarity[all_starts] < 1])
    variant_words = [
        words[start:end].tobytes()
        for start, end in zip(first, last + rules.min_words, strict=True)
    ]
    variant_ids = np.searchsorted(first, all_starts[~is_similar], "right") - 1
    unmatched = batches.to_list_array(
        all_starts[~is_similar] - first[variant_ids], variant_ids, len(first)
    )
    variants = group_by_excerpt(
        first, words=pa.array(variant_words, pa.binary()), unmatched=unmatched
    )
    return batches.to_struct_array(similar=similar, variants=variants)


def cut(
    rules: PassageRules, texts: pa.Array, copied: pa.Array, original: pa.Array
) -> pa.Array:
    """Remove the ``copied`` matches from each text. ``original`` matches are not removed, but also count as shared."""
    segments = _Segments(rules, texts)
    words = segments.words
    segment_keys = segments.identities()

    def build_word_mask(matches: pa.Array) -> np.ndarray:
        """Return a mask of the words in the matched segments and in all identical segments of the same text."""
        start, length, _ = (field.to_numpy() for field in matches.flatten().flatten())
        text_ids = np.repeat(
            np.arange(len(texts)), pc.list_value_length(matches).fill_null(0)
        )
        matched_keys = segment_keys[
            batches.concat_ranges(
                words.offsets[text_ids] + start, length - rules.min_words + 1
            )
        ]
        starts = segments.starts[
            pd.Index(segment_keys[segments.starts]).isin(matched_keys)
        ]
        return batches.interval_mask(len(words), starts, starts + rules.min_words)

    is_removed = build_word_mask(copied)
    first, last = segments.marked_runs(is_removed)
    data = np.frombuffer(batches.get_bytes_and_offsets(texts)[0], np.uint8)
    text_start = words.text_offsets[words.owners[first]]
    text_end = words.text_offsets[words.owners[first] + 1]
    # Remove each passage's trailing whitespace along with it.
    next_word_start = np.minimum(np.append(words.starts, len(data))[last + 1], text_end)
    keep_mask = ~batches.interval_mask(len(data), words.starts[first], next_word_start)
    offsets = batches.sizes_to_offsets(keep_mask)[words.text_offsets].astype(np.int32)
    char_offsets = batches.sizes_to_offsets(data & 0xC0 != 0x80)
    start, end = (
        char_offsets[bound] - char_offsets[text_start]
        for bound in (words.starts[first], words.ends[last])
    )
    return batches.to_struct_array(
        text=pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])
        ),
        passages=segments.by_text(first, start=start, end=end),
        n_removed_words=np.bincount(words.owners[is_removed], minlength=len(texts)),
        n_shared_words=np.bincount(
            words.owners[is_removed | build_word_mask(original)], minlength=len(texts)
        ),
    )
