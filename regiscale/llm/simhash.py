"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within a small Hamming distance must match exactly on some blocks of bits. Distinct fingerprints are
therefore bucketed by those blocks and compared within each bucket using ``bit_slices``. Oversized buckets are split
recursively on their remaining bits, which loses no pairs. Each task emits only a spanning forest of the pairs it finds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches, bit_slices
from regiscale.llm.batches import TokenizedTexts
from regiscale.llm.bit_slices import FINGERPRINT_BITS
from regiscale.llm.components import connected_components, find_local_roots
from regiscale.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    store,
    pack_document,
)
from regiscale.operators.skew import join_lookup, join_on
from regiscale.sources.small import create_small_df

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split before comparison.
MAX_BUCKET_SIZE = 2048

# Number of bit blocks in a bucket key. At distance 2 this is half the bits, which stays selective for 10^11 documents.
_NUM_FIXED_BLOCKS = 2
_FINGERPRINTS_PER_COMPARISON = 2**14
_BUCKET_KEY = ("mask", "fixed_bits")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in more than half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is joined with spaces, hashed with XXH64 and
    counted once per occurrence. A text shorter than ``shingle_words`` is one shingle. Null or blank text yields 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts))
        sizes = np.minimum(words.counts, shingle_words)[words.owners]
        starts = np.flatnonzero(words.room >= sizes)
        hashes = map(
            xxhash.xxh64_intdigest,
            words.phrases(starts, starts + sizes[starts]),
            repeat(HASH_SEED),
        )
        hash_bytes = (
            np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        text_ids = words.owners[starts]
        byte_counts = (
            np.bincount(text_ids * 256 + column, minlength=len(texts) * 256)
            for column in hash_bytes.T
        )
        bit_counts = np.hstack(
            [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
        )
        majority_bits = (
            2 * bit_counts > np.bincount(text_ids, minlength=len(texts))[:, None]
        )
        return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))

    return batches.make_text_udf(compute_fingerprints, "long")(text)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    spark, bucket_dfs = fingerprints.sparkSession, []
    pending, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while masks:
        splits = [
            (mask, *refined)
            for mask in masks
            for refined in _refine_mask(mask, max_distance)
        ]
        splits_df = F.broadcast(
            create_small_df(spark, splits, "mask long, finer long, can_split boolean")
        )
        members = pending.join(splits_df, "mask").selectExpr(
            "finer AS mask",
            "fingerprint & finer AS fixed_bits",
            "fingerprint",
            "can_split",
        )
        bucket_sizes = members.filter("can_split").groupBy(*_BUCKET_KEY).count()
        oversized = store(
            bucket_sizes.filter(F.col("count") > max_bucket).select(*_BUCKET_KEY)
        )
        buckets = (
            join_lookup(members, oversized, _BUCKET_KEY, "left_anti")
            .repartition(*_BUCKET_KEY)
            .groupBy(*_BUCKET_KEY)
        )
        bucket_dfs.append(
            buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
                F.size("members") > 1
            )
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = join_lookup(members, oversized, _BUCKET_KEY, "left_semi")
            pending = store(pending.select("fingerprint", "mask").distinct())

    def find_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk in batches.iter_chunk_slices(sizes, _FINGERPRINTS_PER_COMPARISON):
                values = batch["members"][chunk].flatten().to_numpy()
                roots = find_local_roots(
                    len(values),
                    *bit_slices.find_hamming_pairs(values, sizes[chunk], max_distance),
                )
                is_non_root = values != values[roots]
                yield pa.record_batch(
                    {"node": values[is_non_root], "other": values[roots[is_non_root]]}
                )

    return (
        reduce(DataFrame.union, bucket_dfs)
        .select("members")
        .mapInArrow(find_edges, "node long, other long")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``DOC_KEY_COLUMNS``, ``fingerprint`` (a long), ``component_id`` (the component's
    smallest id, null only if all ids are null), ``component_size`` (its row count) and ``is_kept`` (true for the
    document with that id, and for exact duplicates of its id and text). Texts without words all have fingerprint 0 and
    so share a component. Other input columns are ignored.
    """
    fingerprinted = store(
        select_with_doc_key(docs, simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOC_KEY_COLUMNS)
    distinct = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    labels = connected_components(link_fingerprints(distinct, max_distance, max_bucket))
    labels = labels.withColumnRenamed("node", "fingerprint")

    # Only multi-row components are processed further; every other document is a singleton component.
    duplicates = distinct.join(labels, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = store(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("size")
    )
    groups = store(
        groups.selectExpr(
            "component",
            "first.doc_id AS first_id",
            "first.text_hash AS first_hash",
            "size",
        )
    )
    members = store(
        join_lookup(
            duplicates.select("fingerprint", "component"), groups, ["component"]
        ).drop("component")
    )
    return join_lookup(fingerprinted, members, ["fingerprint"], "left").selectExpr(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "if(size IS NULL, doc_id, first_id) AS component_id",
        "coalesce(size, 1L) AS component_size",
        "size IS NULL OR doc_id <=> first_id AND text_hash = first_hash AS is_kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicates`` component, preserving all columns."""
    kept_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("is_kept")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    unique_docs = select_with_doc_key(docs, pack_document()).dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    return join_on(
        unique_docs, kept_keys, DOC_KEY_COLUMNS, "left_semi", nullable=DOC_KEY_COLUMNS
    ).select("document.*")


def _refine_mask(mask: int, max_distance: int) -> list[tuple[int, bool]]:
    """Return finer masks such that any near-duplicate pair matching under ``mask`` matches under at least one of them.

    Each mask is paired with a flag indicating whether enough free bits remain to refine it again.
    """
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    num_blocks = max_distance + _NUM_FIXED_BLOCKS
    blocks = [free_bits[offset::num_blocks] for offset in range(num_blocks)]
    bit_sets = (
        [bit for block in fixed_blocks for bit in block]
        for fixed_blocks in combinations(blocks, _NUM_FIXED_BLOCKS)
    )
    return [
        (mask | _bits_to_signed_long(bits), len(free_bits) - len(bits) >= num_blocks)
        for bits in bit_sets
    ]


def _bits_to_signed_long(bits: Sequence[int]) -> int:
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)
