"""Vectorised helpers for Arrow text batches on executors: tokenization, n-gram hashing and sliding-window minima.

The words of all texts in a batch are stored in one flat NumPy array to avoid per-word Python loops.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate input size per kernel call; a longer text is not split. Bounds memory use and improves cache locality.
CHUNK_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE_TABLE = make_byte_table(rb"[^\x20\x09-\x0D]")


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes``, excluding each slice's last row, sum to less than ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return (
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        )
    )


def iter_text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_chunk_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs ``kernel`` in chunks. The first column holds text, with nulls treated as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        texts = texts.fill_null(pa.scalar("", texts.type))
        results = (
            kernel(texts[chunk], *(col[chunk] for col in extra_cols))
            for chunk in iter_text_chunk_slices(texts)
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    # Mark the UDF as nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, row_ids: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_ids`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of the text boundaries."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return join_bytes(texts, b""), offsets


def join_bytes(strings: pa.Array, separator: bytes) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return pc.binary_join(list_array, separator)[0].as_py()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def count_terms(
    row_ids: np.ndarray, terms: np.ndarray, term_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts. Each term must fit in ``term_bits`` bits."""
    dtype = np.uint32 if row_ids.max(initial=0) < 2 ** (32 - term_bits) else np.uint64
    pairs = row_ids.astype(dtype) << dtype(term_bits) | terms.astype(dtype, copy=False)
    pairs.sort()
    first, last = find_run_bounds(pairs)
    distinct = pairs[first].astype(np.int64)
    return distinct >> term_bits, distinct & (2**term_bits - 1), last - first + 1


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective mixing function to 64-bit ``hashes``."""
    mixed = hashes ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WORD_BITS
    mixed *= _HASH_MULTIPLIER
    return mixed


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The last ``n - 1`` results are incomplete and must be ignored."""
    if n == 1:
        return hashes
    half_hashes = hash_ngrams(hashes, (n + 1) // 2)
    ngram_hashes = mix_hashes(half_hashes, n)
    ngram_hashes[: -(n // 2)] += half_hashes[n // 2 :]
    return ngram_hashes


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the argmin of the window starting at each position. Compares the high 32 bits; ties go to the leftmost."""
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    buffer, span = np.empty_like(minima), 1
    while span < window_size:
        step = min(span, window_size - span)
        np.minimum(minima[:-step], minima[step:], out=buffer[:-step])
        buffer[-step:] = minima[-step:]
        minima, buffer, span = buffer, minima, span + step
    return (minima & _LOW_32_MASK).view(np.int64)


class TokenizedTexts:
    """A batch of texts split into words, where a word is a maximal run of bytes that ``word_table`` maps to 1.

    ``starts`` and ``ends`` are offsets into ``data``. Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, word_table: bytes = NON_SPACE_TABLE):
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        self._inside = np.frombuffer(self.data.translate(word_table), bool)
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._inside[1:] & self._inside[:-1]
        is_continuation[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside > is_continuation[:-1])
        self.ends = np.flatnonzero(self._inside > is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return self.offsets[1:][self.owners] - np.arange(len(self))

    @cached_property
    def strings(self) -> pa.Array:
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        content = np.frombuffer(self.data, np.uint8)[self._inside]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit word hashes. Words of up to 16 bytes are mixed as two integers; the rare longer ones use XXH3."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=1
        )
        head, tail = (
            uint64_view[self.starts + offset]
            & _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")
            for offset in (0, 8)
        )
        hashes = mix_hashes(mix_hashes(mix_hashes(head) + sizes.view(np.uint64)) + tail)
        hashes ^= hashes >> _HALF_WORD_BITS
        long_idx = np.flatnonzero(sizes > 16)
        spans = map(slice, self.starts[long_idx].tolist(), self.ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[span]) for span in spans), np.uint64
        )
        return hashes

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that ``byte_table`` maps to 1."""
        mask = np.frombuffer(self.data.translate(byte_table), bool)
        offsets = self.text_offsets.tolist()
        return np.array(
            [np.count_nonzero(mask[start:end]) for start, end in pairwise(offsets)],
            np.int64,
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` range, joined by single spaces."""
        joined = join_bytes(self.strings, b" ")
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return (
            joined[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True
            )
        )
