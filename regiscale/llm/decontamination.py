"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window of words is fingerprinted by its minimum k-gram hash. Identical windows have identical
fingerprints, so every shared span of at least one window is detected, while adjacent windows usually share a
fingerprint. Document fingerprints are joined with benchmark fingerprints, and each hit is expanded to the windows that
selected it, which are then verified by exact match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.batches import TokenizedTexts
from regiscale.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    store,
    pack_document,
)
from regiscale.llm.spans import bind_once
from regiscale.operators.skew import join_lookup, join_on

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# Maximum size in bits (32 MB) of the Bloom filter that prunes most fingerprints before the join. If a benchmark
# saturates the filter, more fingerprints reach the join, but the result is unchanged.
MAX_SIEVE_BITS = 2**28

_BLOOM_BITS_PER_FINGERPRINT = 4096
_WORD_BYTE_TABLE = batches.make_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# ``context`` spans the windows of ``width`` words that selected the fingerprint. The first begins at word ``start``.
_WINNOW_SCHEMA = "n_words long, fingerprints array<struct<fingerprint: long, width: int, start: int, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Find where documents share ``window`` consecutive words with a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared after lowercasing A-Z. An item shorter
    than ``window`` counts as a single window. Items with no words or a null text are ignored.

    Returns one row per input row, including duplicates, with ``DOC_KEY_COLUMNS`` and: ``n_words`` (0 for a null text),
    ``n_hit`` (the number of words inside a matching window), ``hit_spans`` (their contiguous ranges, in word
    positions), ``item_ids`` (the distinct matching items, sorted; an item with a null ID causes hits but is not listed)
    and ``contaminated``. Other input columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "a k-gram must have at least one word, and at most as many as a window"
        )
    item_fingerprints = _winnow(range(1, window + 1), gram, longest_only=True)
    benchmark_fingerprints_df = store(
        benchmark.select("item_id", F.inline(item_fingerprints.fingerprints))
    )
    count, widths = benchmark_fingerprints_df.select(
        F.count("*"), F.collect_set("width")
    ).first()
    winnowed = _winnow(
        widths or [window],
        gram,
        sieve=_build_bloom_filter(benchmark_fingerprints_df, count),
    ).alias("winnowed")
    winnowed_df = store(
        select_with_doc_key(docs, winnowed).select(*DOC_KEY_COLUMNS, "winnowed.*")
    )

    doc_fingerprints_df = winnowed_df.select(*DOC_KEY_COLUMNS, F.inline("fingerprints"))
    candidates_df = join_lookup(
        doc_fingerprints_df,
        benchmark_fingerprints_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    benchmark_windows_df = store(
        _explode_windows(benchmark_fingerprints_df)
        .select("fingerprint", "window", "item_id")
        .distinct()
    )
    matches_df = join_lookup(
        _explode_windows(candidates_df), benchmark_windows_df, ["fingerprint", "window"]
    )
    matched_windows = F.collect_set(F.struct("start", "width"))
    positions = F.transform(
        matched_windows,
        lambda span: F.sequence(span.start, span.start + span.width - 1),
    )
    doc_hits_df = matches_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.coalesce("hit", F.array())
    return join_on(
        winnowed_df.drop("fingerprints"),
        doc_hits_df,
        DOC_KEY_COLUMNS,
        "left",
        nullable=DOC_KEY_COLUMNS,
    ).select(
        *DOC_KEY_COLUMNS,
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        bind_once(hit_positions, _positions_to_ranges).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys_df = store(
        find_contamination(docs, benchmark, window, gram)
        .filter("contaminated")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return join_on(
        select_with_doc_key(docs, pack_document()),
        contaminated_keys_df,
        DOC_KEY_COLUMNS,
        "left_anti",
        nullable=DOC_KEY_COLUMNS,
    ).select("document.*")


def _winnow(
    widths: Sequence[int],
    gram: int,
    longest_only: bool = False,
    sieve: np.ndarray | None = None,
) -> Column:
    """Fingerprint ``text`` for each window size in ``widths``, or only the largest that fits if ``longest_only``.

    ``sieve`` is an optional Bloom filter. Fingerprints that are not in it are dropped.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts), _WORD_BYTE_TABLE)
        row_indices, fingerprint_structs = [], []
        for width in widths:
            ngram_size = min(gram, width)
            ngram_hashes = batches.mix_hashes(
                batches.hash_ngrams(words.hashes, ngram_size), width
            )
            starts = np.flatnonzero(words.room >= width)
            if longest_only:
                starts = starts[
                    np.minimum(words.counts, max(widths))[words.owners[starts]] == width
                ]
            min_indices = batches.sliding_argmin(ngram_hashes, width - ngram_size + 1)[
                starts
            ]
            first, last = batches.find_run_bounds(min_indices)
            fingerprints = ngram_hashes[min_indices[first]].view(np.int64)
            if sieve is not None:
                in_filter = (
                    sieve[(fingerprints >> 6) % len(sieve)] >> (fingerprints & 63) & 1
                ).astype(bool)
                first = first[in_filter]
                last = last[in_filter]
                fingerprints = fingerprints[in_filter]
            row_indices.append(words.owners[starts[first]])
            fingerprint_structs.append(
                batches.to_struct_array(
                    fingerprint=fingerprints,
                    width=np.full(len(first), width),
                    start=starts[first] - words.offsets[row_indices[-1]],
                    context=pa.array(
                        words.phrases(starts[first], starts[last] + width), pa.string()
                    ),
                )
            )
        order = np.argsort(np.concatenate(row_indices))
        fingerprints_by_text = batches.to_list_array(
            pa.concat_arrays(fingerprint_structs).take(order),
            np.concatenate(row_indices)[order],
            len(texts),
        )
        return batches.to_struct_array(
            n_words=words.counts, fingerprints=fingerprints_by_text
        )

    return batches.make_text_udf(compute_fingerprints, _WINNOW_SCHEMA)("text")


def _build_bloom_filter(benchmark_fingerprints_df: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words, setting one bit per benchmark fingerprint."""
    bloom_filter = np.zeros(
        max(1, min(count * _BLOOM_BITS_PER_FINGERPRINT, MAX_SIEVE_BITS) // 64), np.int64
    )
    word_index = F.expr(
        f"pmod(shiftright(fingerprint, 6), {len(bloom_filter)}) AS place"
    )
    bitmasks = (
        benchmark_fingerprints_df.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per ``window`` that selected it, with that window's ``start`` position."""

    def sliding_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - F.col("width") + 1)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, F.col("width")), " "),
        )

    exploded_df = fingerprints.select(
        "*",
        F.posexplode(bind_once(F.split("context", " "), sliding_windows)).alias(
            "offset", "window"
        ),
    )
    return exploded_df.withColumn("start", F.col("start") + F.col("offset")).drop(
        "offset", "context"
    )


def _positions_to_ranges(positions: Column) -> Column:
    run_starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
