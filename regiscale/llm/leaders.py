"""Find signatures shared by multiple documents and the first occurrence (leader) of each, shuffling via ``packets``."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches, packets, stretches
from regiscale.llm.stretches import LEADER_DTYPE, SIGNATURE_DTYPE, PassageRules

SIGNATURES_PER_BUNDLE = 2**19
_BYTES_PER_WORD = 6


def find_shared_signatures(texts_df: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each ``doc_id`` with a ``shared`` column that packs one ``LEADER_DTYPE`` record per shared signature.

    A document is omitted if it is not the leader of any shared signature and has too few of them to be a candidate,
    since it cannot be part of a match.
    """
    estimated_words = (
        texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 1
    ) / _BYTES_PER_WORD
    num_groups = math.ceil(
        2 * estimated_words / rules.width * rules.hashes / SIGNATURES_PER_BUNDLE
    )

    def preaggregate_signatures(bundle: pa.Table) -> pa.Table:
        signatures, counts = packets.from_binary(
            bundle["signatures"].combine_chunks(), SIGNATURE_DTYPE
        )
        occurrences = np.zeros(len(signatures), LEADER_DTYPE)
        occurrences["signature"], occurrences["source_anchor"] = (
            signatures["signature"],
            signatures["anchor"],
        )
        occurrences["source_id"] = np.repeat(bundle["doc_id"].to_numpy(), counts)
        local_leaders, _ = _deduplicate_signatures(occurrences)
        return packets.deal(
            bundle, local_leaders["signature"] % num_groups, local_leaders
        )

    def assign_leaders(bundle: pa.Table, leader_packets: pa.Table) -> pa.Table:
        return _group_leaders_by_document(rules, bundle, leader_packets)

    signature_udf = batches.make_text_udf(
        partial(stretches.compute_window_signatures, rules), "binary"
    )
    bundle_id = packets.hash_to_group(F.xxhash64("doc_id"), num_groups).alias("bundle")
    bundles = packets.group_by_partition_id(
        texts_df.select(bundle_id, "doc_id", signature_udf("text").alias("signatures")),
        "bundle",
        num_groups,
    )
    buckets = packets.group_by_partition_id(
        bundles.applyInArrow(preaggregate_signatures, packets.PACKET_SCHEMA),
        "bucket",
        num_groups,
    )
    leaders_by_bundle = packets.group_by_partition_id(
        buckets.applyInArrow(_elect_leaders, packets.PACKET_SCHEMA),
        "bundle",
        num_groups,
    )
    return bundles.cogroup(leaders_by_bundle).applyInArrow(
        assign_leaders, "doc_id long, shared binary"
    )


def _elect_leaders(bucket: pa.Table) -> pa.Table:
    """Return the leader of each shared signature in ``bucket``, routed to every bundle that contains the signature."""
    local_leaders, bundle_ids, bucket_ids = packets.unpack(bucket, LEADER_DTYPE)
    leaders, leader_indices = _deduplicate_signatures(local_leaders)
    is_shared = leaders["is_shared"][leader_indices]
    return packets.pack(
        bundle_ids[is_shared],
        bucket_ids[is_shared],
        leaders.take(leader_indices[is_shared]),
    )


def _group_leaders_by_document(
    rules: PassageRules, bundle: pa.Table, leader_packets: pa.Table
) -> pa.Table:
    """Collect the leaders of each document's signatures. Rows with the same ID are treated as one document."""
    signatures, counts = packets.from_binary(
        bundle["signatures"].combine_chunks(), SIGNATURE_DTYPE
    )
    leaders, (doc_indices, doc_ids) = packets.unpack(leader_packets, LEADER_DTYPE)[
        0
    ], pd.factorize(bundle["doc_id"].to_numpy())
    leader_indices = pd.Index(leaders["signature"]).get_indexer(signatures["signature"])
    doc_indices, leader_indices, _ = batches.count_terms(
        np.repeat(doc_indices, counts)[leader_indices >= 0],
        leader_indices[leader_indices >= 0],
        31,
    )
    first, last = batches.find_run_bounds(doc_indices)
    is_leader = np.logical_or.reduceat(
        leaders["source_id"][leader_indices] == doc_ids[doc_indices], first
    )
    shared = packets.to_binary(
        leaders.take(leader_indices), np.append(first, len(leader_indices))
    )
    leaders_by_doc = pa.table({"doc_id": doc_ids[doc_indices[first]], "shared": shared})
    return leaders_by_doc.filter(
        pa.array(is_leader | (last - first + 1 >= rules.min_shared))
    )


def _deduplicate_signatures(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each signature and, for each record in ``tallies``, its index into that array."""
    leader_indices, signatures = pd.factorize(tallies["signature"])

    def min_by_signature(field: str, selection: np.ndarray | slice) -> np.ndarray:
        minimums = np.full(len(signatures), np.iinfo(np.int64).max)
        np.minimum.at(
            minimums,
            leader_indices[selection],
            tallies[field].astype(np.int64)[selection],
        )
        return minimums

    leaders = np.zeros(len(signatures), LEADER_DTYPE)
    source_ids = min_by_signature("source_id", slice(None))
    is_first = tallies["source_id"] == source_ids[leader_indices]
    leaders["signature"], leaders["source_id"] = signatures, source_ids
    leaders["source_anchor"] = min_by_signature("source_anchor", is_first)
    leaders["is_shared"][leader_indices[tallies["is_shared"] | ~is_first]] = True
    return leaders, leader_indices
