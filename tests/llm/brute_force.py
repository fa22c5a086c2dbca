"""Brute-force reference implementations of the corpus operators, used to compute expected results."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np
import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def sha256(parts: Iterable[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def compute_contamination(
    texts: Sequence[str | None], items: Sequence[tuple[int, str | None]]
) -> list[dict]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_window, results = defaultdict(set), []
    for item_id, text in items:
        for window in ngrams(tokenize(text), min(10, len(tokenize(text))) or 1):
            item_ids_by_window[window].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    for text in texts:
        hit_positions, matched_ids = set(), set()
        for size in window_sizes:
            for start, window in enumerate(ngrams(tokenize(text), size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window] - {None}
        counts = {
            "n_words": len(tokenize(text)),
            "n_hit": len(hit_positions),
            "n_items": len(matched_ids),
            "contaminated": bool(hit_positions),
        }
        results.append(
            {**counts, "items_sha256": sha256(sorted(map(str, matched_ids)))}
        )
    return results


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card_number(match: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_span_report(
    spans: Sequence[tuple[str, int, int]], kinds: Sequence[str]
) -> dict:
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in kinds}
    return {**counts, "base_sha256": sha256(":".join(map(str, span)) for span in spans)}


def compute_text_stats(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), 42)
        for shingle in ngrams(words, min(3, len(words)) or 1)
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(2**bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset]:
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(distinct, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(distinct, edges)


def compute_mix_targets(
    sizes: Mapping[str | None, int], weight_cycle: Sequence[int] = (3, 1, 2)
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while remaining_weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                2.0 * sizes[source], budget_per_weight * remaining_weights.pop(source)
            )
    return targets


def find_repeated_word_positions(
    texts: Mapping[int, str], threshold: float, window_size: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a window with Jaccard >= ``threshold`` to an earlier document's window."""
    seen_windows = set()
    shingle_index = defaultdict(list)
    positions = {}
    for doc_id, text in sorted(texts.items()):
        windows, positions[doc_id] = (
            ngrams(split_words(text, lower=True), window_size),
            set(),
        )
        shingle_sets = [
            set(ngrams(window, 5)) if threshold < 1 else set() for window in windows
        ]
        for start, (window, shingles) in enumerate(
            zip(windows, shingle_sets, strict=True)
        ):
            candidates = {
                id(other): other
                for shingle in shingles
                for other in shingle_index[shingle]
            }.values()
            if window in seen_windows or any(
                len(shingles & other) / len(shingles | other) >= threshold
                for other in candidates
            ):
                positions[doc_id].update(range(start, start + window_size))
        seen_windows.update(windows)
        for shingles in shingle_sets:
            for shingle in shingles:
                shingle_index[shingle].append(shingles)
    return positions
