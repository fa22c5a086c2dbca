"""Region count and skew statistics, used to choose the partitioning of hierarchy joins.

Each statistic is computed lazily with a single aggregation over the regions table. Only one row per level and a
bounded list of the largest parents are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regiscale.concurrency import locked_cached_property
from regiscale.functions.codes import region_code_at_level
from regiscale.functions.lookups import is_in, map_values
from regiscale.model import CODE_LENGTH, LEVELS, NUTS0, PARENT_LEVELS
from regiscale.operators.skew import Salt, get_num_blocks, fits_broadcast

# Regions per task for fan-out joins, where each region receives rows for many variables and scenarios.
MIN_REGIONS_PER_TASK = 500
DEFAULT_REGIONS_PER_TASK = 4_000
MAX_REGIONS_PER_TASK = 100_000
# Parents with fewer regions than this are not worth salting in a join that does not fan out.
MIN_REGIONS_TO_SALT = 10_000
# Every region has four parents, so any parent outside this top N holds at most 1/2,500 of all regions.
MAX_LARGE_PARENTS = 10_000
_MIN_TASKS = 2
_TASKS_PER_CORE = 3
_BLOCKS_PER_TASK = 4
# Fixed size of a region's ID and level; the length of its code is measured separately.
_BYTES_PER_REGION = 16
_PARENT_HASH = "xxhash64(parent_code)"
_COUNTRY_HASH = f"xxhash64(substring(parent_code, 1, {CODE_LENGTH[NUTS0]}))"


@dataclass(frozen=True)
class PartitionLayout:
    """Assigns rows to ``tasks`` partitions. ``task`` is the partition ID, derived from ``parent_code`` and ``salt``.

    Each row's country is spread over ``run_length`` consecutive partitions.
    """

    tasks: int
    task: Column
    run_length: Column
    salt: Salt | None = None


class RegionStats:
    """Statistics for a regions table. In methods that take ``levels``, an empty sequence means all regions."""

    def __init__(self, regions: DataFrame):
        self._regions = regions
        self._spark = regions.sparkSession

    def count(self, levels: Sequence[str] = ()) -> int:
        return self._total("regions", levels)

    def fits_broadcast(self, levels: Sequence[str] = ()) -> bool:
        """Return whether the IDs and codes of the regions at ``levels`` are small enough to broadcast."""
        return fits_broadcast(self._spark, self._total("bytes", levels))

    def countries_fit_broadcast(self, bytes_per_country: int) -> bool:
        """Return whether a table with at most ``bytes_per_country`` bytes per country is small enough to broadcast."""
        num_countries = max(
            (level_stats.countries for level_stats in self._levels), default=0
        )
        return fits_broadcast(self._spark, num_countries * bytes_per_country)

    @property
    def tasks_to_fill_cluster(self) -> int:
        return _TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism

    def tasks(self, levels: Sequence[str] = ()) -> int:
        """Return the default task count for the regions at ``levels``, regardless of how many rows they receive."""
        num_regions = self.count(levels)
        num_cores = self._spark.sparkContext.defaultParallelism
        one_per_core = min(num_cores, num_regions // MIN_REGIONS_PER_TASK)
        several_per_core = min(
            self.tasks_to_fill_cluster, num_regions // DEFAULT_REGIONS_PER_TASK
        )
        return max(
            _MIN_TASKS,
            one_per_core,
            several_per_core,
            math.ceil(num_regions / MAX_REGIONS_PER_TASK),
        )

    def parent_salt(self) -> Salt | None:
        """Return a salt that splits the regions of skewed parents into blocks, or None if no parent is skewed."""
        block_size = max(self._block(self.tasks()), MIN_REGIONS_TO_SALT)
        return (
            _build_parent_salt(self._large_parents, block_size)
            if self.count() > block_size
            else None
        )

    def layout(self, levels: Sequence[str], min_tasks: int = 0) -> PartitionLayout:
        """Build a partition layout for the regions at ``levels``, with at least ``min_tasks`` tasks.

        Each country gets a contiguous range of tasks proportional to its size, and small countries share a task. This
        balances the load and keeps the number of files per task low when the output is partitioned by country.
        """
        num_tasks = max(self.tasks(levels), min_tasks)
        if num_tasks == _MIN_TASKS:
            return PartitionLayout(
                num_tasks, F.expr(f"pmod({_COUNTRY_HASH}, {num_tasks})"), F.lit(1)
            )
        large_parents = (
            self._large_parents
            if num_tasks <= self.tasks()
            else self._parents_above(self._block(num_tasks))
        )
        task_ranges, cumulative_regions = {}, 0
        for country in (parent for parent in large_parents if parent.is_country):
            first_task = round(cumulative_regions * num_tasks / self.count())
            cumulative_regions += country.regions
            task_ranges[country.key] = (
                first_task,
                max(
                    1, round(cumulative_regions * num_tasks / self.count()) - first_task
                ),
            )
        # Countries too small to be in large_parents are hashed across the remaining tasks.
        num_assigned = min(
            round(cumulative_regions * num_tasks / self.count()), num_tasks - 1
        )
        fallback_range = F.expr(
            f"array({num_assigned} + int(pmod({_COUNTRY_HASH}, {num_tasks - num_assigned})), 1)"
        )
        task_range = F.coalesce(
            map_values(_COUNTRY_HASH, task_ranges, "array<int>"), fallback_range
        )
        salt = _build_parent_salt(large_parents, self._block(num_tasks))
        salted_hash = F.expr(f"bigint(hash(parent_code)) + {salt.name if salt else 0}")
        return PartitionLayout(
            num_tasks,
            task_range[0] + F.pmod(salted_hash, task_range[1]),
            task_range[1],
            salt,
        )

    def _total(self, metric: str, levels: Sequence[str]) -> int:
        # Regions with an unknown level are grouped together and always included, so the total is an upper bound.
        return sum(
            level_stats[metric]
            for level_stats in self._levels
            if not levels or level_stats.resolution in (*levels, None)
        )

    def _block(self, num_tasks: int) -> float:
        return max(1.0, self.count() / num_tasks / _BLOCKS_PER_TASK)

    @locked_cached_property
    def _levels(self) -> list[Row]:
        level = F.when(is_in("resolution", LEVELS), F.col("resolution")).alias(
            "resolution"
        )
        stats_by_level = self._regions.groupBy(level).agg(
            F.count("*").alias("regions"),
            F.sum(F.octet_length("region_code") + _BYTES_PER_REGION).alias("bytes"),
            F.approx_count_distinct(region_code_at_level(NUTS0)).alias("countries"),
        )
        return stats_by_level.collect()

    @locked_cached_property
    def _large_parents(self) -> list[Row]:
        return self._parents_above(self._block(self.tasks()))

    def _parents_above(self, regions: float) -> list[Row]:
        parent_codes = F.posexplode(
            F.array(*map(region_code_at_level, PARENT_LEVELS))
        ).alias("depth", "parent_code")
        return (
            self._regions.select(parent_codes)
            .groupBy(
                F.expr(f"{_PARENT_HASH} AS key"), F.expr("depth = 0 AS is_country")
            )
            .agg(F.count("*").alias("regions"))
            .filter(F.col("regions") > regions)
            .orderBy(F.desc("regions"), "key")
            .limit(MAX_LARGE_PARENTS)
            .collect()
        )


def _build_parent_salt(large_parents: Sequence[Row], block_size: float) -> Salt | None:
    # A country's code is also its own prefix at every greater length, so it may appear twice. Keep the larger count.
    blocks_by_key = {
        parent.key: get_num_blocks(parent.regions, block_size)
        for parent in reversed(large_parents)
    }
    skewed_keys = {
        key: num_blocks for key, num_blocks in blocks_by_key.items() if num_blocks > 1
    }
    return (
        Salt("parent_block", _PARENT_HASH, skewed_keys, "xxhash64(region_code)")
        if skewed_keys
        else None
    )
