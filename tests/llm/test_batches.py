"""Tests that word hashes are distinct per word and independent of position in the batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from regiscale.llm.batches import TokenizedTexts


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    lengths = range(1, 40)
    words = sorted(
        {
            "a" * pos + char + "a" * (size - pos - 1)
            for size in lengths
            for pos in range(size)
            for char in "abé\0"
        }
    )
    word_hashes = TokenizedTexts(pa.array(words)).hashes
    assert len(set(word_hashes.tolist())) == len(words)
    assert np.array_equal(
        TokenizedTexts(pa.array(["", " ".join(reversed(words))])).hashes[::-1],
        word_hashes,
    )


def test_blank_texts_have_no_hashes():
    assert (
        len(TokenizedTexts(pa.array([""])).hashes)
        == len(TokenizedTexts(pa.array([" ", "\n"])).hashes)
        == 0
    )
