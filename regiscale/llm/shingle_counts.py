"""Count shingles across all excerpts and shuffle the totals back to the excerpts containing them, using ``packets``."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches, packets
from regiscale.llm.shingles import Shingles
from regiscale.llm.stretches import HASH_BYTES, PassageRules

WORDS_PER_BUNDLE = 2**19
# ``is_asked`` is true if the shingle occurs in an excerpt with unmatched stretches. The largest document id among those
# excerpts is delta-encoded as ``gap``, relative to ``first_id``, the smallest id of any document with the shingle. Unlike
# a second id, the delta is usually 0 and compresses well. ``smallest`` is the shingle's minimum stretch size.
_SHINGLE_COUNT_DTYPE = np.dtype(
    [
        ("shingle", "<i8"),
        ("first_id", "<i8"),
        ("gap", "<i8"),
        ("count", "<i8"),
        ("smallest", "<i4"),
        ("is_asked", "?"),
    ]
)


def estimate_num_buckets(excerpts_df: DataFrame) -> int:
    """Estimate the number of bundles, which is also the number of buckets, from the total size of ``words``."""
    total_bytes = excerpts_df.select(F.sum(F.length("words"))).first()[0] or 1
    return math.ceil(total_bytes / HASH_BYTES / WORDS_PER_BUNDLE)


def assign_bundle_ids(excerpts_df: DataFrame, groups: int) -> DataFrame:
    bundle_id = packets.hash_to_group("excerpt", groups).alias("bundle")
    return excerpts_df.select(bundle_id, "excerpt", "doc_id", "words", "unmatched")


def count_shingles(
    bundles_df: DataFrame, groups: int, rules: PassageRules
) -> DataFrame:
    """Return the global counts of each bundle's shingles.

    Only shingles that occur both in an excerpt with unmatched stretches and in an earlier document are included.
    """

    def count_bundle(bundle: pa.Table) -> pa.Table:
        words = bundle["words"].combine_chunks()
        buffers = []
        doc_ids = bundle["doc_id"].to_numpy()
        has_unmatched = pc.list_value_length(bundle["unmatched"]).to_numpy() > 0
        for chunk in batches.iter_text_chunk_slices(words):
            shingles = Shingles(rules, words[chunk])
            records = np.zeros(len(shingles), _SHINGLE_COUNT_DTYPE)
            row_indices = chunk.start + shingles.owners
            records["shingle"], records["count"], records["smallest"] = (
                shingles.hashes,
                1,
                shingles.least_sizes(),
            )
            records["first_id"], records["is_asked"] = (
                doc_ids[row_indices],
                has_unmatched[row_indices],
            )
            buffers.append(records.tobytes())
        partial_counts, _ = _merge_shingle_counts(
            np.frombuffer(b"".join(buffers), _SHINGLE_COUNT_DTYPE)
        )
        return packets.deal(bundle, partial_counts["shingle"] % groups, partial_counts)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        partial_counts, bundle_ids, bucket_ids = packets.unpack(
            bucket, _SHINGLE_COUNT_DTYPE
        )
        totals, inverse_indices = _merge_shingle_counts(partial_counts)
        is_shared = (totals["gap"] != 0)[inverse_indices]
        return packets.pack(
            bundle_ids[is_shared],
            bucket_ids[is_shared],
            totals.take(inverse_indices[is_shared]),
        )

    partial_counts_df = packets.group_by_partition_id(
        bundles_df, "bundle", groups
    ).applyInArrow(count_bundle, packets.PACKET_SCHEMA)
    return packets.group_by_partition_id(
        partial_counts_df, "bucket", groups
    ).applyInArrow(aggregate_bucket, packets.PACKET_SCHEMA)


def filter_by_shingles(
    counts_df: DataFrame, wanted: DataFrame, groups: int
) -> DataFrame:
    """Keep only the packed records in ``counts_df`` whose ``shingle`` appears in ``wanted`` (a semi-join)."""

    def filter_bucket(bucket: pa.Table, wanted_shingles: pa.Table) -> pa.Table:
        counts, bundle_ids, bucket_ids = packets.unpack(bucket, _SHINGLE_COUNT_DTYPE)
        matched_indices = np.flatnonzero(
            pd.Index(counts["shingle"]).isin(wanted_shingles["shingle"].to_numpy())
        )
        return packets.pack(
            bundle_ids[matched_indices],
            bucket_ids[matched_indices],
            counts.take(matched_indices),
        )

    wanted = (
        wanted.select("shingle")
        .distinct()
        .withColumn("bucket", packets.hash_to_group("shingle", groups))
    )
    grouped_counts, grouped_wanted = (
        packets.group_by_partition_id(df, "bucket", groups)
        for df in (counts_df, wanted)
    )
    return grouped_counts.cogroup(grouped_wanted).applyInArrow(
        filter_bucket, packets.PACKET_SCHEMA
    )


def unpack_shingle_counts(counts: pa.Table) -> np.ndarray:
    return packets.unpack(counts, _SHINGLE_COUNT_DTYPE)[0]


def _merge_shingle_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate ``tallies`` by shingle, returning the totals and each input record's index into them."""
    inverse_indices, shingles = pd.factorize(tallies["shingle"])

    def reduce_by_shingle(
        ufunc: np.ufunc, values: np.ndarray, initial: int
    ) -> np.ndarray:
        results = np.full(len(shingles), initial)
        ufunc.at(results, inverse_indices, values.astype(np.int64))
        return results

    totals = np.zeros(len(shingles), _SHINGLE_COUNT_DTYPE)
    limits = np.iinfo(np.int64)
    last_ids = np.where(
        tallies["is_asked"], tallies["first_id"] + tallies["gap"], limits.min
    )
    first_ids = reduce_by_shingle(np.minimum, tallies["first_id"], limits.max)
    last_ids = reduce_by_shingle(np.maximum, last_ids, limits.min)
    totals["shingle"], totals["first_id"], totals["is_asked"] = (
        shingles,
        first_ids,
        last_ids >= first_ids,
    )
    totals["gap"], totals["count"] = np.maximum(
        last_ids, first_ids
    ) - first_ids, reduce_by_shingle(np.add, tallies["count"], 0)
    totals["smallest"] = reduce_by_shingle(np.minimum, tallies["smallest"], limits.max)
    return totals, inverse_indices
