"""Batch text encoding with public vocabularies: SentencePiece models, tiktoken ranks and tokenizer JSON."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Sequence
from functools import cache, cached_property
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from regiscale.llm import batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# A task clears its cache of encoded words once it grows past roughly this many bytes.
MAX_CACHE_BYTES = 2**26

_BYTES_PER_CACHE_ENTRY = 130
# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_WHITESPACE_PATTERN = (
    r"(?<!\p{White_Space})(\p{White_Space}{10000,})(?!\P{White_Space})"
)
_DUMMY_PREFIX = "a"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of file ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class _Tokenizer(NamedTuple):
    size: int
    encode: Callable[[list[str]], list[list[int]]]
    spell: Callable[[int], str]


class Vocabulary:
    """A vocabulary backed by a ``.model``, ``.tiktoken`` or ``.json`` file that must exist at ``path`` on every executor.

    The file is loaded lazily. No special tokens are added, and special-token strings in the input are treated as text.

    In these vocabularies no token spans a word and the space after it. Texts are therefore split before those spaces,
    and each distinct word is encoded once per task. The result is identical to encoding the whole text.
    """

    def __init__(self, path: str):
        self.path = str(path)
        if os.path.splitext(self.path)[1] not in _LOADERS:
            raise ValueError(f"{self.path} is none of {', '.join(_LOADERS)}")
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    @property
    def size(self) -> int:
        return self._tokenizer.size

    @cached_property
    def is_byte_fallback(self) -> np.ndarray:
        """Boolean mask of the tokens that decode to a partial character or a non-whitespace control character."""
        unprintable_regex = regex.compile(r"[\ufffd\x00-\x08\x0e-\x1f\x7f]")
        return np.array(
            [
                bool(unprintable_regex.search(self._tokenizer.spell(token)))
                for token in range(self.size)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all ``texts`` and the token count of each text."""
        data, text_offsets = batches.get_bytes_and_offsets(texts)
        is_boundary = _find_spaces_after_words(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        chunk_offsets = np.searchsorted(boundaries, text_offsets)
        is_first = np.zeros(len(chunks), bool)
        is_first[chunk_offsets[chunk_offsets < len(chunks)]] = True

        continuations = chunks.filter(~is_first).dictionary_encode()
        encoded = self._encode_later(
            continuations.dictionary.to_numpy(zero_copy_only=False)
        )
        entry_ids = np.empty(len(chunks), np.int64)
        entry_ids[~is_first], entry_ids[is_first] = continuations.indices, len(
            encoded
        ) + np.arange(is_first.sum())
        encoded += map(
            _pack_tokens,
            self._tokenizer.encode(
                chunks.filter(is_first).cast(pa.string()).to_pylist()
            ),
        )

        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // np.int32().itemsize
        )
        token_indices = batches.concat_ranges(
            batches.sizes_to_offsets(sizes)[entry_ids], sizes[entry_ids]
        )
        tokens = np.frombuffer(b"".join(encoded), np.int32)[token_indices]
        return tokens, np.diff(
            batches.sizes_to_offsets(sizes[entry_ids])[chunk_offsets]
        )

    def _encode_later(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Encode mid-text chunks with a dummy prefix, because some tokenizers treat the start of a text specially."""
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        encoded = list(map(self._cache.get, chunks))
        cache_misses = [i for i, tokens in enumerate(encoded) if tokens is None]
        prefix_tokens, *prefixed_tokens = self._tokenizer.encode(
            [_DUMMY_PREFIX, *(_DUMMY_PREFIX + chunks[i].decode() for i in cache_misses)]
        )
        for i, tokens in zip(cache_misses, prefixed_tokens, strict=True):
            encoded[i] = self._cache[chunks[i]] = _pack_tokens(
                tokens[len(prefix_tokens) :]
            )
            self._cache_bytes += (
                len(chunks[i]) + len(encoded[i]) + _BYTES_PER_CACHE_ENTRY
            )
        return encoded

    @cached_property
    def _tokenizer(self) -> _Tokenizer:
        return _LOADERS[os.path.splitext(self.path)[1]](self.path)


def _pack_tokens(tokens: list[int]) -> bytes:
    return array("i", tokens).tobytes()


def _find_spaces_after_words(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking spaces that definitely follow a non-whitespace character.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    padded = np.frombuffer(b"   " + data + b"\0", np.uint8)
    may_follow_whitespace = (
        (padded[2:-1] <= 0x20)
        | (padded[1:-2] == 0xC2)
        | (padded[:-3] >= 0xE1) & (padded[:-3] <= 0xE3)
    )
    return (padded[3:] == 0x20) & ~may_follow_whitespace


def _load_sentencepiece(path: str) -> _Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def decode_token(token: int) -> str:
        if model.is_unknown(token):
            return "\N{REPLACEMENT CHARACTER}"
        return (
            model.decode([token]) if model.is_byte(token) else model.id_to_piece(token)
        )

    return _Tokenizer(
        model.vocab_size(),
        lambda texts: model.encode(texts, num_threads=1),
        decode_token,
    )


def _load_tiktoken(path: str) -> _Tokenizer:
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    long_whitespace_regex = regex.compile(_LONG_WHITESPACE_PATTERN)

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_long(text: str) -> list[int]:
        # The split pattern's lookahead overflows tiktoken's stack on very long runs of whitespace.
        parts = zip(long_whitespace_regex.split(text), cycle((_SPLIT_PATTERN, r"\s+")))
        return [
            token
            for part, pattern in parts
            for token in get_encoding(pattern).encode_ordinary(part)
        ]

    def encode(texts: list[str]) -> list[list[int]]:
        encode_short = get_encoding(_SPLIT_PATTERN).encode_ordinary
        return [
            encode_short(text) if len(text) < 10_000 else encode_long(text)
            for text in texts
        ]

    return _Tokenizer(
        max(ranks.values()) + 1,
        encode,
        lambda token: get_encoding(_SPLIT_PATTERN).decode([token]),
    )


def _load_json(path: str) -> _Tokenizer:
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [model.encode(text, add_special_tokens=False).ids for text in texts]

    return _Tokenizer(
        model.get_vocab_size(), encode, lambda token: model.decode([token])
    )


_LOADERS = {
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
    ".json": _load_json,
}
