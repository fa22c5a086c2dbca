"""Exact row positions, ranks and medians for groups that are too large for one task.

A window over a whole country or variable would sort it in a single task. Instead, the rows are range-partitioned
into partitions of about equal size. Each partition is numbered independently, then offset by the row count of the
preceding partitions. The range boundaries come from a sample, so the numbered rows are materialized to ensure that
every downstream consumer sees the same boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscale.functions.codes import extract_country
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.skew import join_on
from regiscale.sources.scratch import materialize

MIN_SKETCH_ACCURACY = 1000
_MEDIAN_MARGIN_IN_RANK_ERRORS = 3


def with_positions(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    summed: str,
) -> DataFrame:
    """Add each row's zero-based position in its group as ``before``, and the group's ``summed`` total as ``group_sum``.

    ``order_by`` must be unique within each group.
    """
    sorted_rows = rows.repartitionByRange(*groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    id_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    numbered = materialize(sorted_rows.withColumns(id_cols))
    aggregates = F.min("serial").alias("first_serial"), F.sum(summed).alias("range_sum")
    offsets = _summarise_ranges(numbered, groups, *aggregates).select(
        *groups,
        "range",
        (F.col("offset") - F.col("first_serial")).alias("shift"),
        F.sum("range_sum").over(Window.partitionBy(*groups)).alias("group_sum"),
    )
    with_offsets = join_on(numbered, offsets, [*groups, "range"], nullable=groups)
    return with_offsets.select(
        *rows.columns, (F.col("serial") + F.col("shift")).alias("before"), "group_sum"
    )


def rank_regions(values: DataFrame) -> DataFrame:
    """Add each value's descending rank in its country and overall, and its percentile (share of values at or below it).

    Tied values share a rank. Ties may span partitions, so even a value shared by a third of all regions causes no skew.
    """
    groups_by_rank = {
        "overall_rank": ["var_detail_id"],
        "country_rank": ["var_detail_id", "country"],
    }
    partitioned = values.select("*", extract_country()).repartitionByRange(
        "var_detail_id", F.desc("value"), "region_id"
    )
    local_ranks = {
        rank: F.rank().over(
            Window.partitionBy(*groups, "range").orderBy(F.desc("value"))
        )
        for rank, groups in groups_by_rank.items()
    }
    ranked = numbered = materialize(
        partitioned.withColumn("range", F.spark_partition_id()).withColumns(local_ranks)
    )
    for rank, groups in groups_by_rank.items():
        tied_rank = F.when(
            F.col("value") == F.col("previous_value"), F.col("previous_rank")
        )
        ranked = (
            ranked.join(
                _compute_rank_offsets(numbered, groups, rank), [*groups, "range"]
            )
            .withColumn(rank, F.coalesce(tied_rank, F.col("offset") + F.col(rank)))
            .drop("offset", "previous_value", "previous_rank")
        )
    total_count = F.col("overall_rank_among")
    return ranked.withColumn(
        "overall_percentile", (total_count - F.col("overall_rank") + 1) / total_count
    )


def compute_country_medians(
    rows: DataFrame, value: Column, hierarchy: Hierarchy, bytes_per_country: int
) -> DataFrame:
    """Compute the exact ``median`` of a non-null ``value`` per country and variable.

    Expects one row per region and variable. A quantile sketch gives lower and upper bounds for the median. Clamping
    all values to these bounds preserves the median and leaves few distinct values to count. The sketch and the number
    of values within the bounds grow only with the square root of the number of regions (Munro and Paterson, 1980),
    and the rows are never sorted.
    """
    accuracy = max(MIN_SKETCH_ACCURACY, math.isqrt(hierarchy.census.count()))
    margin = _MEDIAN_MARGIN_IN_RANK_ERRORS / accuracy
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
        "bracket"
    )
    country_bounds = rows.groupBy(extract_country(), "var_detail_id").agg(bounds)
    low = F.col("bracket")[0]
    high = F.col("bracket")[1]
    median_in_bounds = 2 * F.greatest(
        F.count_if(value < low), F.count_if(value > high)
    ) < F.count("*")
    median = F.when(median_in_bounds, F.median(F.least(F.greatest(value, low), high)))
    return (
        hierarchy.join_countries(
            rows, country_bounds, ["var_detail_id"], bytes_per_country=bytes_per_country
        )
        .groupBy("country", "var_detail_id")
        .agg(
            median.otherwise(
                F.raise_error("the quantile sketch exceeded its error bound")
            ).alias("median")
        )
    )


def _summarise_ranges(
    numbered: DataFrame, groups: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group and range, with its ``size`` and ``offset`` (the group's rows in earlier ranges)."""
    ranges = numbered.groupBy(*groups, "range").agg(
        F.count("*").alias("size"), *aggregates
    )
    return ranges.withColumn(
        "offset",
        F.sum("size").over(Window.partitionBy(*groups).orderBy("range"))
        - F.col("size"),
    )


def _compute_rank_offsets(
    numbered: DataFrame, groups: Sequence[str], rank: str
) -> DataFrame:
    """Return, per group and range, the ``offset`` and the previous range's last value with its group-wide rank."""
    ranges = _summarise_ranges(
        numbered,
        groups,
        F.min("value").alias("last_value"),
        F.max(rank).alias("last_rank"),
    )
    last_value_rank = F.min(F.col("offset") + F.col("last_rank")).over(
        Window.partitionBy(*groups, "last_value")
    )
    group_window = Window.partitionBy(*groups)
    return ranges.withColumn("last_rank", last_value_rank).select(
        *groups,
        "range",
        "offset",
        F.lag("last_value").over(group_window.orderBy("range")).alias("previous_value"),
        F.lag("last_rank").over(group_window.orderBy("range")).alias("previous_rank"),
        F.sum("size").over(group_window).alias(f"{rank}_among"),
    )
