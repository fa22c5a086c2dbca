"""Candidate segment generation and span-level feature extraction for personal data detection.

A candidate is any run of up to ``MAX_TOKENS`` tokens that contains a *trigger*. Tokens far from a trigger can only be
labelled "outside", so only the passages around triggers need to be decoded. The usual trigger, ``TRIGGER_PATTERN``,
matches tokens with a digit, an at sign or a title. Use ``ANY_TOKEN_PATTERN`` for entities that have none of these,
such as names without a title.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from regiscale.llm import batches
from regiscale.llm.semi_crf import FEATURE_BITS, Lattice

MAX_TOKENS = 16
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)
TRIGGER_PATTERN = rf"[0-9@]|\[at\]|\(at\)|\b(?:dot|{'|'.join(TITLES)})\b"
ANY_TOKEN_PATTERN = r"\S"

_TOKEN_PATTERN = r"\[(?:at|dot)\]|\((?:at|dot)\)|[^\W_]+|\S"
_CONTEXT_TOKENS = 2
_TRIGGER_RADIUS = MAX_TOKENS + _CONTEXT_TOKENS
# Longer passages are decoded in chunks of this size, extended by ``2 * _TRIGGER_RADIUS`` tokens of overlap per side.
_PASSAGE_TOKENS = 192
_PUNCTUATION_TOKENS = (
    *".,:;-+/()_@#$%=",
    "at",
    "dot",
    "[at]",
    "(at)",
    "[dot]",
    "(dot)",
)
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Passage(NamedTuple):
    """Consecutive ``tokens`` from the text at index ``row``, with their character ``spans``.

    ``core`` is the range of token indices at which this passage's entities may start.
    """

    row: int
    tokens: list[str]
    spans: np.ndarray
    core: range


class _TokenFeatures(NamedTuple):
    word: int
    shape: int
    mark: int
    is_trigger: int
    is_word: int
    digits: int
    is_above_byte: int
    luhn_even: int
    luhn_odd: int


def extract_passages(
    row_index: int, text: str, trigger_pattern: str
) -> Iterator[Passage]:
    """Yield the passages of ``text`` that contain candidate segments."""
    spans = np.fromiter(
        (token.span() for token in re.finditer(_TOKEN_PATTERN, text)),
        np.dtype((np.int64, 2)),
    )
    trigger_indices = np.searchsorted(
        spans[:, 1],
        [match.start() for match in re.finditer(trigger_pattern, text)],
        "right",
    )
    is_near_trigger = batches.interval_mask(
        len(spans),
        np.maximum(trigger_indices - _TRIGGER_RADIUS, 0),
        np.minimum(trigger_indices + _TRIGGER_RADIUS, len(spans)),
    )
    for first, last in zip(*batches.find_run_bounds(is_near_trigger), strict=True):
        for core_start in (
            range(first, last + 1, _PASSAGE_TOKENS) if is_near_trigger[first] else ()
        ):
            begin, end = max(first, core_start - 2 * _TRIGGER_RADIUS), min(
                last + 1, core_start + _PASSAGE_TOKENS + 2 * _TRIGGER_RADIUS
            )
            tokens = [text[start:stop] for start, stop in spans[begin:end].tolist()]
            yield Passage(
                row_index,
                tokens,
                spans[begin:end],
                range(core_start - begin, core_start - begin + _PASSAGE_TOKENS),
            )


def build_lattice(batch: Sequence[Passage], trigger_pattern: str) -> Lattice:
    """Build the lattice of candidate segments and their hashed features for a batch of passages."""
    padded_length = max(len(passage.tokens) for passage in batch) + 1
    distinct_tokens = {token for passage in batch for token in passage.tokens}
    features_by_token = {
        token: _extract_token_features(token, trigger_pattern)
        for token in distinct_tokens
    }
    table = np.zeros(
        (
            len(_TokenFeatures._fields) + 1,
            len(batch),
            _CONTEXT_TOKENS + padded_length + _TRIGGER_RADIUS,
        ),
        np.int64,
    )
    for i, (_, tokens, spans, _) in enumerate(batch):
        table[:-1, i, _CONTEXT_TOKENS : _CONTEXT_TOKENS + len(tokens)] = np.array(
            [features_by_token[token] for token in tokens]
        ).T
        table[-1, i, _CONTEXT_TOKENS + 1 : _CONTEXT_TOKENS + len(tokens)] = (
            spans[1:, 0] == spans[:-1, 1]
        )
    token_features = _TokenFeatures(*table[:-1])
    no_space_before = table[-1]

    def to_windows(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(values, MAX_TOKENS, axis=1)[
            :, _CONTEXT_TOKENS : _CONTEXT_TOKENS + padded_length
        ]

    contains_trigger = np.logical_or.accumulate(
        to_windows(token_features.is_trigger), axis=2
    )
    sequence, start, end_offset = np.nonzero(
        contains_trigger & (to_windows(token_features.word) > 0)
    )

    def reduce_span(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.accumulate(values, axis=2)[sequence, start, end_offset]

    def at_start(values: np.ndarray, offset: int = 0) -> np.ndarray:
        return values[sequence, _CONTEXT_TOKENS + start + offset]

    def at_end(values: np.ndarray, offset: int = 0) -> np.ndarray:
        return at_start(values, end_offset + offset)

    position_hashes = batches.mix_hashes(
        np.arange(MAX_TOKENS + 1, dtype=np.uint64)
    ).view(np.int64)
    punct_ids = to_windows(token_features.mark)
    punct_sequence_hash = reduce_span(
        punct_ids * position_hashes[np.cumsum(punct_ids > 0, axis=2)]
    )
    punct_bitmask = reduce_span(1 << punct_ids, np.bitwise_or)
    num_spaces = (
        end_offset
        + at_start(no_space_before)
        - reduce_span(to_windows(no_space_before))
    )
    num_digits = np.minimum(reduce_span(to_windows(token_features.digits)), 40)
    num_words = reduce_span(to_windows(token_features.is_word))
    features = [
        (end_offset,),
        (
            reduce_span(to_windows(token_features.shape) * position_hashes[:-1]),
            num_spaces,
        ),
        (punct_sequence_hash, num_spaces),
        (punct_sequence_hash, num_words > 0, num_digits, num_spaces),
        (
            punct_sequence_hash,
            num_words > 0,
            reduce_span(to_windows(token_features.is_above_byte)) > 0,
            num_spaces > 0,
        ),
        (punct_bitmask, num_spaces),
        (
            punct_bitmask,
            at_start(token_features.mark),
            at_end(token_features.mark),
            num_spaces > 0,
        ),
        (
            num_digits,
            num_words > 0,
            _passes_luhn(
                token_features, lambda values: reduce_span(to_windows(values)), at_end
            ),
        ),
        (at_start(token_features.word),),
        (at_end(token_features.word),),
        (at_start(token_features.shape), at_end(token_features.shape)),
        (at_start(token_features.word, -1),),
        (at_start(token_features.word, -2),),
        (at_end(token_features.word, 1),),
        (
            at_start(token_features.shape, -1),
            at_start(no_space_before),
            at_start(no_space_before) & at_start(no_space_before, -1),
        ),
        (
            at_end(token_features.shape, 1),
            at_end(no_space_before, 1),
            at_end(no_space_before, 1) & at_end(no_space_before, 2),
        ),
    ]
    hashed_features = np.column_stack(
        [
            _hash_feature(feature_index, parts)
            for feature_index, parts in enumerate(features)
        ]
    )
    return Lattice(
        (len(batch), padded_length, MAX_TOKENS),
        sequence,
        start,
        end_offset + 1,
        hashed_features,
    )


def _passes_luhn(token_features: _TokenFeatures, sum_span, at_end) -> np.ndarray:
    """Return whether the digits of each candidate span pass the Luhn check.

    Luhn doubles every second digit counting from the end, so the checksum is computed for both parities and the
    span's end position selects which one applies.
    """
    is_odd_after = np.cumsum(token_features.digits, axis=1) % 2 == 1
    is_odd_before = is_odd_after ^ (token_features.digits % 2 == 1)
    even_checksum = sum_span(
        np.where(is_odd_before, token_features.luhn_odd, token_features.luhn_even)
    )
    odd_checksum = sum_span(
        np.where(is_odd_before, token_features.luhn_even, token_features.luhn_odd)
    )
    return np.where(at_end(is_odd_after), odd_checksum, even_checksum) % 10 == 0


def _hash_feature(feature_index: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashed = np.uint64(0)
    for part in parts:
        hashed = batches.mix_hashes(part.astype(np.uint64) + hashed, feature_index)
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _extract_token_features(token: str, trigger_pattern: str) -> _TokenFeatures:
    digits = [int(digit) for digit in re.findall("[0-9]", token)]
    lower = token.lower()
    shape = _token_shape(token)
    even_pos_digits = digits[::2]
    odd_pos_digits = digits[1::2]
    return _TokenFeatures(
        word=1 + xxhash.xxh32_intdigest(shape if digits else lower),
        shape=1 + xxhash.xxh32_intdigest(shape),
        mark=(
            1 + _PUNCTUATION_TOKENS.index(lower)
            if lower in _PUNCTUATION_TOKENS
            else 0 if token.isalnum() else 1 + len(_PUNCTUATION_TOKENS)
        ),
        is_trigger=bool(re.search(trigger_pattern, token)),
        is_word=token.isalnum() and len(digits) < len(token),
        digits=len(digits),
        is_above_byte=len(digits) > 3 or len(digits) == 3 and digits > [2, 5, 5],
        luhn_even=sum(_LUHN_DOUBLED_DIGITS[digit] for digit in even_pos_digits)
        + sum(odd_pos_digits),
        luhn_odd=sum(_LUHN_DOUBLED_DIGITS[digit] for digit in odd_pos_digits)
        + sum(even_pos_digits),
    )


def _token_shape(token: str) -> str:
    if not token.isalnum():
        return token
    if token.isdigit():
        return f"{min(len(token), 20)} digits" + " from 0" * (token[0] == "0")
    if token.isalpha():
        case = (
            "upper" if token.isupper() else "capital" if token[0].isupper() else "lower"
        )
        return "title" if token in TITLES else case
    if re.fullmatch("[A-Z]{2}[0-9]{2}([A-Z0-9]{4}[0-9]{7,26})?", token):
        return "country and check digits" + " and account" * (len(token) > 4)
    return (
        "short hex"
        if re.fullmatch("[0-9a-f]{1,4}", token)
        else "mixed" if len(token) < 16 else "long mixed"
    )
