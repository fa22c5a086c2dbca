"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

All documents in a source have the same expected number of copies. The integer part is always taken, and the fractional
part is an inclusion probability. Independent sampling could miss a source's target by as much as its longest documents.
The cube method instead applies an expectation-preserving random walk to the probabilities until each is 0 or 1, moving
only in directions that keep the expected token and document counts constant.

This flight phase runs on blocks of documents in parallel (Chauvet, 2009). Each block leaves at most two documents
undecided, which are regrouped into blocks for the next round. The landing phase rounds the last two of each source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.corpus import (
    store,
    pack_document,
    unpack_document_with_results,
    with_running_sums,
)
from regiscale.operators.ordering import with_positions
from regiscale.operators.skew import join_lookup

BLOCK_SIZE = 1000

_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9
_UNITS_SCHEMA = (
    "row long, source string, size long, lot long, blocks long, copies double"
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return batches.make_text_udf(
        lambda texts: pa.array(batches.TokenizedTexts(texts).counts), "long"
    )(text)


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Aggregate ``source_size`` and ``source_docs`` per ``source``. A null source forms its own group."""
    aggregations = F.zeroifnull(F.sum("size")).alias("source_size"), F.count("*").alias(
        "source_docs"
    )
    return store(docs.groupBy("source").agg(*aggregations))


def assign_cyclic_weights(sources_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    ranked_df = with_running_sums(
        sources_df, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked_df.withColumn("weight", weight).drop("rank")


def allocate_budget(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` by splitting ``budget`` times the total size in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times the source size. The excess is redistributed among the other sources, or
    left unallocated if all are capped. A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(
        weight > 0, max_repeats * F.col("source_size").cast("double")
    ).otherwise(0.0)
    total_size, total_weight = sources_df.select(
        F.sum("source_size"), F.sum(weight)
    ).first()
    # Water-filling: sources reach their caps in this order. For any prefix assumed to be capped, the remaining budget
    # per unit of weight is a lower bound on the true level, and the bound is exact for the correct prefix.
    saturation_order = [F.try_divide(cap, weight), F.col("source")]
    cumulative_df = with_running_sums(
        sources_df, saturation_order, {"limits": cap, "weights": weight}
    )
    remaining_budget = budget * (total_size or 0) - (F.col("limits") - cap)
    candidate_levels = F.when(
        weight > 0,
        F.try_divide(
            remaining_budget, F.lit(total_weight) - (F.col("weights") - weight)
        ),
    )
    level = cumulative_df.select(F.max(candidate_levels)).first()[0] or 0.0
    return sources_df.withColumn("target", F.least(cap, level * weight))


def balanced_sample(
    docs: DataFrame,
    assign_targets: Callable[[DataFrame], DataFrame],
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the number of sampled ``copies`` of each row, along with its source's ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``source`` and a ``size`` in tokens or words, where null is treated as 0.
    ``assign_targets`` adds a ``target`` to the output of ``compute_source_sizes``. Sources that it omits, or that have
    size 0, get no copies. Each source's copy count is within two of its expected value, and its sampled size is within
    half a document of its target.

    The sample is determined by ``seed``, the IDs and the sizes, regardless of partitioning. Duplicate rows are treated
    as separate documents. Among rows with the same ID, source and size, which row gets which count is undefined.
    """
    if block_size <= 2 * _NUM_CONSTRAINTS:
        raise ValueError(
            f"a block must hold more than {2 * _NUM_CONSTRAINTS} documents"
        )
    indexed_df = store(
        docs.select(F.monotonically_increasing_id().alias("row"), pack_document())
    )
    units_df = indexed_df.select(
        "row",
        F.col("document.source").alias("source"),
        F.zeroifnull("document.size").cast("long").alias("size"),
        F.xxhash64("document.doc_id", "document.size", F.lit(seed)).alias("lot"),
    )
    targets_df = store(
        assign_targets(compute_source_sizes(units_df)).select(
            "source", "source_size", "source_docs", "target"
        )
    )
    units_df = _salt_repeated_rows(units_df, block_size)
    units_df = store(
        join_lookup(units_df, targets_df, ["source"], "left", nullable=["source"])
    )
    pending_df = units_df.withColumns(
        {
            "blocks": F.ceil(F.coalesce("source_docs", F.lit(1)) / block_size),
            "copies": F.zeroifnull(F.try_divide("target", "source_size")),
        }
    ).select(*(field.split()[0] for field in _UNITS_SCHEMA.split(", ")))

    is_decided = F.col("copies") == F.floor("copies")
    decided_dfs = []
    while True:
        decided_dfs.append(
            pending_df.where(is_decided).select("row", F.col("copies").cast("long"))
        )
        pending_df = pending_df.where(~is_decided)
        if pending_df.isEmpty():
            break
        block_id = F.pmod(F.xxhash64("lot", "blocks"), F.col("blocks"))
        updated_df = store(
            pending_df.groupBy("source", block_id).applyInPandas(
                _settle_block, _UNITS_SCHEMA
            )
        )
        pending_df = updated_df.withColumn(
            "blocks", F.ceil(F.col("blocks") * _NUM_CONSTRAINTS / block_size)
        )

    copies_df = units_df.select("row", "source_size", "target").join(
        reduce(DataFrame.union, decided_dfs), "row"
    )
    result_columns = {name: F.col(name) for name in ("source_size", "target", "copies")}
    return unpack_document_with_results(
        indexed_df.join(copies_df, "row"), **result_columns
    )


def explode_copies(sampled_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``balanced_sample`` output ``copies`` times, adding a 1-based ``copy`` index."""
    return sampled_df.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two ``probabilities`` in place, preserving both totals, and return the undecided indices.

    ``sizes`` must be sorted in descending order. Each step moves to one endpoint of a line segment on which the totals
    are constant, chosen with odds that preserve every expectation, and so decides at least one unit.
    """
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    while len(undecided) > _NUM_CONSTRAINTS:
        current = probabilities[undecided]
        direction = _null_space_direction(current, sizes[undecided])
        slack = np.where(direction > 0, 1 - current, current)
        forward_step, backward_step = (
            1 / np.max(np.abs(direction) / distance) for distance in (slack, 1 - slack)
        )
        updated = current + direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_fractional = (updated > _ROUNDING_TOLERANCE) & (
            updated < 1 - _ROUNDING_TOLERANCE
        )
        probabilities[undecided], undecided = (
            np.where(is_fractional, updated, updated > 0.5),
            undecided[is_fractional],
        )
    return undecided


def land(probabilities: np.ndarray, sizes: np.ndarray, undecided: np.ndarray) -> None:
    """Run the landing phase: round the ``undecided`` units in place, minimizing token error, then document error."""

    def rounding_error(candidate: Sequence[float]) -> tuple[float, float]:
        errors = candidate - probabilities[undecided]
        return abs(errors @ sizes[undecided]), abs(errors.sum())

    probabilities[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=rounding_error
    )


def _salt_repeated_rows(units_df: DataFrame, block_size: int) -> DataFrame:
    """Salt the ``lot`` hash if any value exceeds ``block_size`` rows, since duplicates hash to the same block."""
    if units_df.groupBy("lot").count().where(F.col("count") > block_size).isEmpty():
        return units_df
    ranked_df = with_positions(units_df, ["source", "lot"], ["row"], "size")
    return ranked_df.withColumn("lot", F.xxhash64("lot", "before")).select(
        units_df.columns
    )


def _null_space_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an update direction for ``probabilities`` that preserves their sum and their sum weighted by ``sizes``.

    The largest unit moves and the others compensate, with those closest to 0.5 weighted most. This decides long
    documents while enough units remain to balance them, leaving only short documents for the landing phase.
    """
    direction = np.zeros(len(sizes))
    if sizes[1] == sizes[-1]:
        direction[1:3] = 1, -1
        return direction
    weights = probabilities[1:] * (1 - probabilities[1:])
    weights /= weights.sum()
    deviations = sizes - weights @ sizes[1:]
    direction[0] = 1
    direction[1:] = -weights * (
        1 + deviations[0] * deviations[1:] / (weights @ deviations[1:] ** 2)
    )
    return direction


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "lot", "copies"], ascending=False)
    probabilities, whole_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy(float)
    num_blocks = int(block["blocks"].iloc[0])
    undecided = run_flight_phase(
        probabilities,
        sizes,
        np.random.default_rng([int(block["lot"].iloc[0]) % 2**64, num_blocks]),
    )
    if num_blocks == 1:
        land(probabilities, sizes, undecided)
    return block.assign(copies=whole_copies + probabilities)
