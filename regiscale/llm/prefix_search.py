"""Exact similarity search for earlier near-duplicate segments, using prefix filtering (Xiao et al., 2008).

A near-duplicate can miss only a few of a query segment's shingles, so it must contain one of the rarest few: the
*probes*. If no earlier document contains a probe, as with text around a stock phrase, the segment is pruned without a
comparison. Otherwise it is compared at every alignment with the excerpts in the probes' posting lists, in rounds of
increasing size, until a match is found or no candidates remain.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscale.llm import batches, packets, shingle_counts
from regiscale.llm.corpus import DOC_KEY_COLUMNS, deterministic_uniform, store
from regiscale.llm.shingles import Shingles, find_nearest_segments
from regiscale.llm.stretches import HASH_BYTES, PassageRules
from regiscale.operators.skew import build_salt_from_sample, join_on
from regiscale.sources.scratch import release

# Each round processes this many times as many postings per shingle as the previous round.
_BATCH_GROWTH_FACTOR = 16
# Approximate number of word pairs that a task compares at a time.
_WORD_PAIRS_PER_CHUNK = 2**21
_PROBES_SCHEMA = (
    "excerpt long, doc_id long, shingle long, largest int, offsets array<int>"
)
_POSTINGS_SCHEMA = (
    "holder long, source_id long, shingle long, size int, first_id long, count long"
)
_NEAR_MATCHES_SCHEMA = "array<struct<offset: int, source_offset: int>>"


def match_earlier_excerpts(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Pair each ``unmatched`` segment with one near-duplicate, if any, from the ``excerpts`` with smaller document IDs.

    ``excerpts`` is a materialized DataFrame with a unique ``excerpt`` ID, ``DOC_KEY_COLUMNS``, ``start``, ``words`` and
    the offsets of the ``unmatched`` segments. Consecutive matches are merged into runs, as in ``match_passages``.
    """
    probes, postings = _build_probes_and_postings(excerpts, rules)
    last_round = postings.agg(F.max("turn")).first()[0] or 0
    round_matches = []
    for round_index in range(last_round + 1):
        round_matches.append(
            _verify_candidates(
                excerpts, probes, postings.where(F.col("turn") == round_index), rules
            )
        )
        if round_index == last_round:
            break
        previous_probes = probes
        probes = store(_filter_unmatched_probes(probes, round_matches[-1]))
        release(previous_probes)
        if probes.isEmpty():
            break
    release(probes, postings)

    alignment_cols = [
        "excerpt",
        *DOC_KEY_COLUMNS,
        "start",
        "source_id",
        "source_hash",
        "shift",
    ]
    run_id = F.col("offset") - F.row_number().over(
        Window.partitionBy(*alignment_cols).orderBy("offset")
    )
    runs = (
        reduce(DataFrame.unionByName, round_matches)
        .withColumn("run", run_id)
        .groupBy(*alignment_cols, "run")
    )
    return runs.agg(
        F.min("offset").alias("offset"),
        (F.count("*") + rules.min_words - 1).alias("length"),
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "start + offset AS start",
        "int(length)",
        "source_id",
        "source_hash",
        "shift + offset AS source_start",
    )


def _build_probes_and_postings(
    excerpts: DataFrame, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Return the probes with their segment ``offsets``, and their postings, each assigned to a round (``turn``)."""

    def select_bundle_probes(bundle: pa.Table, packed_counts: pa.Table) -> pa.Table:
        return _select_probes(
            rules, bundle, shingle_counts.unpack_shingle_counts(packed_counts)
        )

    def build_bundle_postings(bundle: pa.Table, packed_counts: pa.Table) -> pa.Table:
        return _build_postings(
            rules, bundle, shingle_counts.unpack_shingle_counts(packed_counts)
        )

    num_buckets = shingle_counts.estimate_num_buckets(excerpts)
    bundles = shingle_counts.assign_bundle_ids(excerpts, num_buckets)
    group_by_bundle = partial(
        packets.group_by_partition_id, key="bundle", groups=num_buckets
    )
    counts = store(shingle_counts.count_shingles(bundles, num_buckets, rules))
    queries = bundles.where(F.size("unmatched") > 0)
    probes = store(
        group_by_bundle(queries)
        .cogroup(group_by_bundle(counts))
        .applyInArrow(select_bundle_probes, _PROBES_SCHEMA)
    )

    probe_counts = shingle_counts.filter_by_shingles(counts, probes, num_buckets)
    raw_postings = (
        group_by_bundle(bundles.drop("unmatched"))
        .cogroup(group_by_bundle(probe_counts))
        .applyInArrow(build_bundle_postings, _POSTINGS_SCHEMA)
    )
    random_rank = F.when(
        F.col("source_id") > F.col("first_id"),
        deterministic_uniform("holder") * F.col("count"),
    )
    round_index = F.floor(
        F.log(float(_BATCH_GROWTH_FACTOR), F.greatest(random_rank, F.lit(1)))
    ).alias("turn")
    postings = store(
        raw_postings.select("shingle", "size", "holder", "source_id", round_index)
    )
    release(counts)
    return probes, postings


def _verify_candidates(
    excerpts: DataFrame, probes: DataFrame, postings: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return a materialized DataFrame of each query segment's earliest near-duplicate among ``postings``."""
    # Replicate a probe only for the sizes that have an earlier posting, so every copy has a match in the next join.
    first_id_by_size = postings.groupBy("shingle", "size").agg(
        F.min("source_id").alias("first_id")
    )
    salt = build_salt_from_sample(probes, ["shingle"])
    sized_probes = join_on(probes, first_id_by_size, ["shingle"], salt=salt).where(
        "size <= largest AND first_id < doc_id"
    )
    candidates = join_on(sized_probes, postings, ["shingle", "size"], salt=salt).where(
        "source_id < doc_id"
    )
    offsets = F.array_distinct(F.flatten(F.collect_list("offsets"))).alias("offsets")
    pairs = store(
        candidates.repartition("excerpt", "holder")
        .groupBy("excerpt", "holder")
        .agg(offsets)
    )

    # Shuffle only the words compared in this round.
    min_offset = F.array_min("offsets")
    length = F.array_max("offsets") - F.array_min("offsets") + rules.min_words
    words = F.col("words").substr(min_offset * HASH_BYTES + 1, length * HASH_BYTES)
    queries = pairs.join(excerpts.where(F.size("unmatched") > 0), "excerpt").withColumn(
        "words", words
    )
    sources = excerpts.select("excerpt", *DOC_KEY_COLUMNS, "start", "words")
    sources = sources.toDF(
        "holder", "source_id", "source_hash", "source_start", "source_words"
    )
    joined = join_on(
        queries,
        sources.join(pairs, "holder", "semi"),
        ["holder"],
        salt=build_salt_from_sample(pairs, ["holder"]),
    )
    near_matches = batches.make_text_udf(
        partial(_find_similar_windows, rules), _NEAR_MATCHES_SCHEMA
    )("words", "offsets", "source_words")
    matches = joined.select(
        "excerpt",
        *DOC_KEY_COLUMNS,
        "start",
        "source_id",
        "source_hash",
        "source_start",
        near_matches.alias("near"),
    )
    matches = (
        matches.where(F.size("near") > 0)
        .repartition("excerpt")
        .select("*", F.inline("near"))
    )
    earliest_match = F.expr(
        "min(struct(source_id, source_hash, source_start + source_offset - offset AS shift)) AS first"
    )
    segment_cols = ["excerpt", *DOC_KEY_COLUMNS, "start", "offset"]
    matches = store(
        matches.groupBy(*segment_cols)
        .agg(earliest_match)
        .select(*segment_cols, "first.*")
    )
    release(pairs)
    return matches


def _filter_unmatched_probes(probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the probes of the segments that are not in ``matches``."""
    matched_offsets = matches.groupBy("excerpt").agg(
        F.collect_list("offset").alias("settled")
    )
    remaining_offsets = F.coalesce(F.array_except("offsets", "settled"), "offsets")
    probes = probes.join(matched_offsets, "excerpt", "left").withColumn(
        "offsets", remaining_offsets
    )
    return probes.where(F.size("offsets") > 0).drop("settled")


def _select_probes(
    rules: PassageRules, bundle: pa.Table, tallies: np.ndarray
) -> pa.Table:
    """Select the probes for a bundle's ``unmatched`` segments, each with the ``largest`` size a match can have."""
    tallies = tallies.take(np.lexsort((tallies["shingle"], tallies["count"])))
    shingle_index = pd.Index(tallies["shingle"])
    doc_ids = bundle["doc_id"].to_numpy()
    tables = []
    words, unmatched = (
        bundle[name].combine_chunks() for name in ("words", "unmatched")
    )
    for chunk in batches.iter_text_chunk_slices(words):
        shingles = Shingles(rules, words[chunk])
        ranks = shingle_index.get_indexer(shingles.hashes)
        positions = np.flatnonzero(ranks >= 0)
        ranks[
            positions[
                tallies["first_id"][ranks[positions]]
                >= doc_ids[chunk][shingles.owners[positions]]
            ]
        ] = -1
        starts, probe_ranks, max_sizes = _select_rarest_shingles(
            shingles, shingles.positions(unmatched[chunk]), ranks
        )
        row_indices = shingles.owners[starts]
        order = np.lexsort((max_sizes, probe_ranks, row_indices))
        order = order[tallies["smallest"][probe_ranks[order]] <= max_sizes[order]]
        run_starts, _ = batches.find_run_bounds(
            row_indices[order], probe_ranks[order], max_sizes[order]
        )
        offsets = (starts - shingles.offsets[row_indices])[order].astype(np.int32)
        selected = order[run_starts]
        probes = {
            "excerpt": bundle["excerpt"][chunk].take(row_indices[selected]),
            "doc_id": doc_ids[chunk][row_indices[selected]],
            "shingle": tallies["shingle"][probe_ranks[selected]],
            "largest": max_sizes[selected].astype(np.int32),
            "offsets": pa.ListArray.from_arrays(
                np.append(run_starts, len(order)).astype(np.int32), offsets
            ),
        }
        tables.append(pa.table(probes))
    return pa.concat_tables(tables)


def _select_rarest_shingles(
    shingles: Shingles, starts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each probe's segment start, rank and maximum match size, given the rarity ``ranks`` of shingles seen earlier.

    A match that lacks all rarer shingles can reach the similarity threshold only if it is small, which bounds its size.
    """
    rules = shingles.rules
    starts = shingles.may_be_near(starts, ranks >= 0)
    sizes = shingles.sizes[starts]
    sorted_ranks = np.sort(ranks[starts[:, None] + np.arange(rules.width)], axis=1)
    is_distinct = np.diff(sorted_ranks, axis=1, prepend=-1) > 0
    suffix_sizes = np.cumsum(is_distinct[:, ::-1], axis=1)[:, ::-1]
    segment_indices, positions = np.nonzero(
        is_distinct & (suffix_sizes / sizes[:, None] >= rules.min_similarity)
    )
    overlap = suffix_sizes[segment_indices, positions]
    # The epsilon prevents floating-point error from excluding a match exactly at the threshold.
    max_sizes = np.minimum(
        (overlap / rules.min_similarity + 1e-9).astype(int)
        + overlap
        - sizes[segment_indices],
        rules.width,
    )
    return starts[segment_indices], sorted_ranks[segment_indices, positions], max_sizes


def _build_postings(
    rules: PassageRules, bundle: pa.Table, tallies: np.ndarray
) -> pa.Table:
    """Return each excerpt's shingles probed by a later document, with the minimum ``size`` of a segment containing each."""
    shingle_index = pd.Index(tallies["shingle"])
    doc_ids = bundle["doc_id"].to_numpy()
    tables = []
    words = bundle["words"].combine_chunks()
    last_ids = tallies["first_id"] + tallies["gap"]
    for chunk in batches.iter_text_chunk_slices(words):
        shingles = Shingles(rules, words[chunk])
        entries = shingle_index.get_indexer(shingles.hashes)
        positions = np.flatnonzero(entries >= 0)
        positions = positions[
            doc_ids[chunk][shingles.owners[positions]] < last_ids[entries[positions]]
        ]
        row_indices, entries, sizes = (
            shingles.owners[positions],
            entries[positions],
            shingles.least_sizes()[positions],
        )
        order = np.lexsort((sizes, entries, row_indices))
        selected = order[batches.find_run_bounds(row_indices[order], entries[order])[0]]
        postings = {
            "holder": bundle["excerpt"][chunk].take(row_indices[selected]),
            "source_id": doc_ids[chunk][row_indices[selected]],
            "size": sizes[selected].astype(np.int32),
            **{
                name: tallies[name][entries[selected]]
                for name in ("shingle", "first_id", "count")
            },
        }
        tables.append(pa.table(postings))
    return pa.concat_tables(tables)


def _find_similar_windows(
    rules: PassageRules, excerpts: pa.Array, asked: pa.Array, sources: pa.Array
) -> pa.Array:
    """For each query segment offset in ``asked``, find the most similar source segment, if it meets the threshold.

    Each of ``excerpts`` must already be trimmed to start at its first query segment.
    """
    lengths = [
        pc.binary_length(side).to_numpy().astype(np.int64) // HASH_BYTES
        for side in (excerpts, sources)
    ]
    matches = []
    for chunk in batches.iter_chunk_slices(
        lengths[0] * lengths[1], _WORD_PAIRS_PER_CHUNK
    ):
        query_shingles = Shingles(rules, excerpts[chunk])
        source_shingles = Shingles.of_runs(rules, sources[chunk])
        counts = pc.list_value_length(asked[chunk]).to_numpy()
        min_offsets = np.minimum.reduceat(
            asked[chunk].flatten().to_numpy(), batches.sizes_to_offsets(counts)[:-1]
        )
        starts, source_starts = find_nearest_segments(
            query_shingles,
            query_shingles.positions(asked[chunk]) - np.repeat(min_offsets, counts),
            source_shingles,
        )
        rows = query_shingles.owners[starts]
        matches.append(
            [
                chunk.start + rows,
                starts - query_shingles.offsets[rows] + min_offsets[rows],
                source_starts - source_shingles.offsets[rows],
            ]
        )
    row_indices, offset, source_offset = np.hstack(matches)
    return batches.to_list_array(
        batches.to_struct_array(offset=offset, source_offset=source_offset),
        row_indices,
        len(excerpts),
    )
