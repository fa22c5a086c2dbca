"""Language identification with a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language has several centroids, fitted by spherical k-means, so that different registers or spellings are not
averaged together. A text is rejected as an outlier if it is much farther from its nearest centroid than is typical for
texts of that language and length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.corpus import (
    deterministic_uniform,
    sampling_rate,
    pack_document,
    with_struct_fields,
    unpack_document_with_results,
)
from regiscale.sources.small import collect_small, create_small_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# The centroids are shipped to every task and take 256 MB at this limit.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 10
_MIN_CLUSTER_SHARE = 0.05
_NUM_LENGTH_CLASSES = 32
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights and a ``centroids`` matrix with one column per entry of ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]


class _SparseVectors(NamedTuple):
    """Vectors in CSR format: row ``i`` has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_slices = map(slice, self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        return np.array(
            [
                self.values[row] @ matrix.take(self.features[row], axis=0)
                for row in row_slices
            ]
        )


def train_language_model(
    labelled_df: DataFrame, centroids_per_language: int = 4, max_examples: int = 1000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Rows with a null language or no letters are ignored.

    Document frequencies are counted over all remaining rows. Each language's centroids are fitted in a separate task on
    at most ``max_examples`` of its distinct texts.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    # Duplicate texts share a sampling key, so the sampling rate is based on the distinct text count, not the row count.
    text_counts_df = valid_df.groupBy(
        "lang", deterministic_uniform("text").alias("lot")
    ).count()
    language_counts = collect_small(
        text_counts_df.groupBy("lang").agg(F.sum("count"), F.count("*")),
        "the list of languages",
    )
    if len(language_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{len(language_counts)} languages would need more than {MAX_CENTROIDS} centroids"
        )
    partial_counts_df = valid_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, documents long"
    )
    totals = partial_counts_df.groupBy("feature").sum("documents").toArrow()
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = (
        1
        + np.log(
            (1 + sum(num_docs for _, num_docs, _ in language_counts))
            / (1 + doc_frequencies)
        )
    ).astype(np.float32)

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, features, values = _tf_idf(texts, idf)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            batches.to_struct_array(feature=features, value=values),
        )

    def fit_centroids(examples: pa.Table) -> pa.Table:
        rows = examples.sort_by("lot")["vector"][:max_examples].combine_chunks()
        offsets = batches.sizes_to_offsets(pc.list_value_length(rows).to_numpy())
        vectors = _SparseVectors(
            offsets, *(field.to_numpy() for field in rows.flatten().flatten())
        )
        centroids = _spherical_k_means(vectors, centroids_per_language).T.ravel()
        return pa.table(
            {"lang": examples["lang"][:1], "centroids": [centroids.tobytes()]}
        )

    language_counts_df = create_small_df(
        labelled_df.sparkSession,
        language_counts,
        "lang string, documents long, texts long",
    )
    examples_df = (
        valid_df.join(F.broadcast(language_counts_df), "lang")
        .withColumn("lot", deterministic_uniform("text"))
        .filter(F.col("lot") < sampling_rate(max_examples, F.col("texts")))
        .select(
            "lang",
            "lot",
            batches.make_text_udf(
                vectorize, "array<struct<feature: int, value: float>>"
            )("text"),
        )
        .toDF("lang", "lot", "vector")
        .dropDuplicates(["lang", "lot"])
    )
    centroid_rows = sorted(
        examples_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids = [
        (lang, row)
        for lang, data in centroid_rows
        for row in np.frombuffer(data, np.float32).reshape(-1, NUM_FEATURES)
    ]
    matrix = np.array([row for _, row in centroids], np.float32).reshape(
        -1, NUM_FEATURES
    )
    return LanguageModel(
        idf, np.ascontiguousarray(matrix.T), tuple(lang for lang, _ in centroids)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language of the centroid nearest the whole text, and its cosine similarity.

    Also adds ``margin``, the score gap to the runner-up language, and ``length_class``, the floored log2 of the text
    length. Ties go to the first language in code point order. Null texts, texts with no letters, and all texts under an
    empty model get ``und`` and a score of 0. Only ``text`` is read, so duplicate rows and other columns are preserved.
    """
    languages = np.array(model.languages or [UNDETERMINED], object)
    centroids = (
        model.centroids if model.languages else np.zeros((NUM_FEATURES, 1), np.float32)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        similarities = (
            _tf_idf(texts, model.idf).times(centroids).astype(float).clip(0, 1)
        )
        predictions = languages[similarities.argmax(axis=1)]
        lengths = pc.utf8_length(texts).to_numpy()
        return batches.to_struct_array(
            lang_pred=np.where(lengths > 0, predictions, UNDETERMINED),
            score=similarities.max(axis=1),
            margin=similarities.max(axis=1)
            - np.where(languages == predictions[:, None], 0, similarities).max(axis=1),
            length_class=np.log2(np.maximum(lengths, 1)).astype(int),
        )

    predict_udf = batches.make_text_udf(
        predict_batch, "lang_pred string, score double, margin double, length_class int"
    )
    return with_struct_fields(docs, predict_udf(F.when(_has_letter(), F.col("text"))))


def fit_rejection_radii(
    predictions_df: DataFrame, min_score_ratio: float = 0.5
) -> DataFrame:
    """Fit a cosine distance threshold (``radius``) per ``lang_pred`` and ``length_class`` on correctly predicted rows.

    A text is within the radius if its score is at least ``min_score_ratio`` times the median score. A length class with
    no examples for a language falls back to the radius of that language's nearest observed length class.
    """
    correct_groups = predictions_df.filter(F.col("lang") == F.col("lang_pred")).groupBy(
        "lang_pred", "length_class"
    )
    medians = defaultdict(dict)
    for language, length_class, score in collect_small(
        correct_groups.agg(F.median(F.round("score", 3))), "the rejection radii"
    ):
        medians[language][length_class] = score
    radii = [
        (
            language,
            length_class,
            1
            - min_score_ratio
            * class_medians[
                min(
                    (abs(observed - length_class), observed)
                    for observed in class_medians
                )[1]
            ],
        )
        for language, class_medians in medians.items()
        for length_class in range(_NUM_LENGTH_CLASSES)
    ]
    return create_small_df(
        predictions_df.sparkSession,
        radii,
        "lang_pred string, length_class int, radius double",
    )


def flag_language_outliers(predictions_df: DataFrame, radii_df: DataFrame) -> DataFrame:
    """Add ``rejected``, true if a text is outside its radius or has none, and so is likely in an unknown language."""
    packed_df = predictions_df.select(pack_document(), "lang_pred", "length_class")
    joined_df = packed_df.join(
        F.broadcast(radii_df), ["lang_pred", "length_class"], "left"
    )
    return unpack_document_with_results(
        joined_df, rejected=F.expr("coalesce(1 - document.score > radius, true)")
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``count_terms`` to the hashed character n-grams of lowercased words, padded with one space on each side."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    letters = batches.join_bytes(padded, b"").translate(_LETTERS_ONLY_TABLE).decode()
    code_points = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    keep_mask = np.append(
        True,
        (code_points[1:] != _SPACE)
        | (code_points[:-1] != _SPACE)
        | (row_indices[1:] != row_indices[:-1]),
    )
    code_points = code_points[keep_mask]
    row_indices = row_indices[keep_mask]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        in_same_text = row_indices[: len(hashes)] == row_indices[offset:]
        ngrams.append(
            (
                row_indices[offset:][in_same_text],
                hashes[in_same_text] >> np.uint32(32 - FEATURE_BITS),
            )
        )
    return batches.count_terms(
        *map(np.concatenate, zip(*ngrams, strict=True)), FEATURE_BITS
    )


def _count_document_frequencies(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_frequencies = np.zeros(NUM_FEATURES, np.int64)
    for batch in rows:
        for chunk_slice in batches.iter_text_chunk_slices(batch["text"]):
            doc_frequencies += np.bincount(
                _count_ngrams(batch["text"][chunk_slice])[1], minlength=NUM_FEATURES
            )
    yield pa.record_batch(
        {
            "feature": np.flatnonzero(doc_frequencies),
            "documents": doc_frequencies[doc_frequencies > 0],
        }
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    row_indices, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.sqrt(np.bincount(row_indices, values * values)).astype(np.float32)[
        row_indices
    ]
    return _SparseVectors(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), features, values
    )


def _spherical_k_means(vectors: _SparseVectors, num_clusters: int) -> np.ndarray:
    """Return unit centroids as columns after a fixed number of iterations. Tiny clusters are dropped as outliers."""
    row_sizes = np.diff(vectors.offsets)
    assignments = np.arange(len(row_sizes)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = vectors.features * num_clusters + np.repeat(
            assignments, row_sizes
        )
        sums = np.bincount(
            flat_indices, vectors.values, NUM_FEATURES * num_clusters
        ).reshape(NUM_FEATURES, num_clusters)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)
        sums = sums[
            :,
            cluster_sizes
            >= min(cluster_sizes.max(), _MIN_CLUSTER_SHARE * len(row_sizes)),
        ]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        assignments = vectors.times(centroids).argmax(axis=1)
    return centroids
