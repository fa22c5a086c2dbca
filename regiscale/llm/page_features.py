"""Extract two disjoint feature views of a document: token content, and page metadata and layout."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.batches import TokenizedTexts, make_byte_table
from regiscale.llm.corpus import store

VIEW_NAMES = ("content", "metadata")
METADATA_COLUMNS = ("source", "lang")
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS

# Sparse vectors are serialized as packed (feature, value) entries.
_ENTRY_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
_SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]
_TOKEN_BYTE_TABLES = make_byte_table(rb"[A-Za-z0-9\x80-\xFF]"), make_byte_table(
    rb"[!-/:-@\[-`{-~]"
)
# Layout features are the fractions of uppercase letters, digits, sentence punctuation and other symbols.
_LAYOUT_BYTE_TABLES = tuple(
    map(make_byte_table, (rb"[A-Z]", rb"[0-9]", rb"[.,;:?]", rb"[!-+\-/<=>@\[-`{-~]"))
)
_NEWLINE_TABLE = make_byte_table(rb"\n")
_THERMOMETER_STEPS = 24
_THERMOMETER_STEP_VALUE = 0.25


def build_feature_views(
    docs: DataFrame, metadata_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id`` and one sparse vector per view, with one row per input row.

    ``content`` holds the hashed words and punctuation runs of the full text, plus their lexical diversity. ``metadata``
    holds the values of ``metadata_columns``, plus the page's size and layout. Null text is treated as empty, and a null
    in a metadata column is its own category. Other columns are ignored.
    """
    metadata_hashes = F.array(
        F.lit(0).cast("long"),
        *(F.xxhash64(F.lit(name), name) for name in metadata_columns),
    )
    vectors = batches.make_text_udf(
        _extract_view_features, "content binary, metadata binary"
    )("text", metadata_hashes)
    return store(
        docs.select("doc_id", vectors.alias("views")).select("doc_id", "views.*")
    )


def unpack_vectors(vectors: pa.Array) -> _SparseEntries:
    """Deserialize sparse ``vectors`` into COO format: row indices, feature indices and values."""
    data, offsets = batches.get_bytes_and_offsets(vectors)
    entries = np.frombuffer(data, _ENTRY_DTYPE)
    sizes = np.diff(offsets) // _ENTRY_DTYPE.itemsize
    return (
        np.repeat(np.arange(len(vectors)), sizes),
        entries["feature"].astype(int),
        entries["value"].astype(float),
    )


def _extract_view_features(texts: pa.Array, facts: pa.Array) -> pa.Array:
    rows, (words, punctuation) = np.arange(len(texts)), (
        TokenizedTexts(texts, byte_table) for byte_table in _TOKEN_BYTE_TABLES
    )
    hashes = np.concatenate([words.hashes, punctuation.hashes]) % np.uint64(
        NUM_FEATURES
    )
    row_indices, features, counts = batches.count_terms(
        np.concatenate([words.owners, punctuation.owners]), hashes, FEATURE_BITS
    )
    num_tokens = words.counts + punctuation.counts
    diversity = np.log1p(np.bincount(row_indices, minlength=len(texts))) / np.log(
        num_tokens + 2
    )
    content = [
        (row_indices, features, np.sqrt(counts / num_tokens[row_indices])),
        _thermometer_encode(0, diversity),
    ]

    num_bytes = np.diff(words.text_offsets) + 1
    num_lines = words.count_bytes(_NEWLINE_TABLE) + 1
    layout = [
        np.sqrt(words.count_bytes(byte_table) / num_bytes)
        for byte_table in _LAYOUT_BYTE_TABLES
    ]
    layout += [
        np.log2(stat) / _THERMOMETER_STEPS
        for stat in (num_bytes, num_lines, num_bytes / num_lines)
    ]
    categories = facts.flatten().to_numpy() % NUM_FEATURES
    metadata = [
        (
            np.repeat(rows, len(categories) // len(texts)),
            categories,
            np.full(len(categories), _THERMOMETER_STEP_VALUE),
        )
    ]
    metadata += [
        _thermometer_encode(metric_index, values)
        for metric_index, values in enumerate(layout)
    ]
    return batches.to_struct_array(
        content=_pack_vectors(content, len(texts)),
        metadata=_pack_vectors(metadata, len(texts)),
    )


def _thermometer_encode(metric_index: int, values: np.ndarray) -> _SparseEntries:
    """Encode values in [0, 1] as one feature per step reached, so a linear model can fit a nonlinear response."""
    steps = 1 + (np.clip(values, 0, 1) * _THERMOMETER_STEPS).astype(int)
    features = batches.concat_ranges(
        np.full(len(values), 1 + metric_index * (_THERMOMETER_STEPS + 1)), steps
    )
    return (
        np.repeat(np.arange(len(values)), steps),
        features,
        np.full(len(features), _THERMOMETER_STEP_VALUE),
    )


def _pack_vectors(groups: Sequence[_SparseEntries], num_rows: int) -> pa.Array:
    row_indices, features, values = map(np.concatenate, zip(*groups, strict=True))
    order = np.argsort(row_indices, kind="stable")
    entries = np.empty(len(row_indices), _ENTRY_DTYPE)
    entries["feature"], entries["value"] = features[order], values[order]
    offsets = (
        batches.sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
        * _ENTRY_DTYPE.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        num_rows,
        [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())],
    )
