"""Word, symbol and repetition counts, and dominant script detection, for a batch of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from regiscale.llm import batches
from regiscale.llm.batches import TokenizedTexts

TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"
PHRASE_WORDS = 5
# Supported Unicode scripts. Letters from any other script are classified as ``Other``.
SCRIPTS = (
    "Latin Cyrillic Greek Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali Gurmukhi Gujarati Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Han Hiragana Katakana Hangul Other"
).split()

_SYMBOLS = batches.make_byte_table(rb"[#*$%&|<>]")
_NOT_NEWLINE = batches.make_byte_table(rb"[^\n]")
_ASCII_LETTERS = batches.make_byte_table(rb"[A-Za-z]")
_ASCII = bytes(range(0x80))
_FIRST_LEAD_BYTE = 0xC0
# All letters are in the first four Unicode planes.
_LETTER_CODE_POINT_LIMIT = 0x40000


def build_script_table() -> np.ndarray:
    """Build a lookup table from each code point to its script's 1-based index in ``SCRIPTS``, or 0 for non-letters."""
    characters = "".join(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    table = np.zeros(_LETTER_CODE_POINT_LIMIT, np.uint8)
    for script_id, script in reversed(list(enumerate(SCRIPTS, 1))):
        pattern = (
            r"\p{L}+"
            if script == "Other"
            else rf"(?V1)[\p{{L}}&&\p{{Script={script}}}]+"
        )
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = script_id
    return table


def measure(
    texts: pa.Array, script_table: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``TEXT_STATS_SCHEMA`` columns for each text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated n-grams of
    ``PHRASE_WORDS`` words. ``script`` is the script with the most letters, with ties broken by order in ``SCRIPTS``,
    or null if the text has no letters.
    """
    words = TokenizedTexts(texts)
    whitespace_counts = np.diff(words.text_offsets) - np.diff(
        batches.sizes_to_offsets(words.ends - words.starts)[words.offsets]
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_script(words, script_table),
    }


def _count_duplicate_lines(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    lines = TokenizedTexts(texts, _NOT_NEWLINE)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = (
        lines.owners * len(lines) + lines.strings.dictionary_encode().indices.to_numpy()
    )
    return np.bincount(
        lines.owners[has_word & pd.Index(line_keys).duplicated()], minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.room >= PHRASE_WORDS)
    ngram_keys = (
        batches.hash_ngrams(words.hashes, PHRASE_WORDS).view(np.int64) + words.owners
    )
    repeated_starts = starts[pd.Index(ngram_keys[starts]).duplicated(keep=False)]
    in_repeated_ngram = batches.interval_mask(
        len(words), repeated_starts, repeated_starts + PHRASE_WORDS
    )
    return np.bincount(words.owners[in_repeated_ngram], minlength=len(words.counts))


def _detect_dominant_script(
    words: TokenizedTexts, script_table: np.ndarray
) -> pa.Array:
    lead_byte_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >= _FIRST_LEAD_BYTE
    )
    code_points = np.frombuffer(
        words.data.translate(None, _ASCII).decode().encode("utf-32-le"), np.uint32
    )
    num_texts = len(words.counts)
    num_bins = len(SCRIPTS) + 1
    text_ids = np.repeat(
        np.arange(num_texts),
        np.diff(np.searchsorted(lead_byte_offsets, words.text_offsets)),
    )
    letter_counts = np.bincount(
        text_ids * num_bins + script_table.take(code_points, mode="clip"),
        minlength=num_texts * num_bins,
    )
    letter_counts = letter_counts.reshape(num_texts, num_bins)
    letter_counts[:, 0] = 0
    letter_counts[:, 1 + SCRIPTS.index("Latin")] += words.count_bytes(_ASCII_LETTERS)
    return pa.array([None, *SCRIPTS]).take(letter_counts.argmax(axis=1))
