"""The region hierarchy and the joins between its levels.

An ancestor's code is a prefix of its descendants' codes, so every traversal of the hierarchy is an equi-join on a
substring. The region table grows with the data, so it is only broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.functions.codes import (
    region_code_at_level,
    country_partition_value,
    extract_country,
    encode_partition_value,
    parent_code,
)
from regiscale.functions.lookups import is_in, map_values
from regiscale.model import LAU, LEVELS, NUTS0, PARENT_LEVELS, get_coarser_levels
from regiscale.operators.census import RegionStats
from regiscale.operators.skew import UNIFORM_SALT, Salt, join_on, join_skewed
from regiscale.sources.files import repartition_for_write
from regiscale.sources.schemas import AREA
from regiscale.sources.small import collect_small

REGION_COLUMNS = ("region_id", "region_code", "resolution")
PARENT_KEY = ("parent_code", "parent_level")


def explode_ancestors(
    df: DataFrame, levels: Collection[str] = PARENT_LEVELS
) -> DataFrame:
    """Explode each row into one row per ancestor level in ``levels``, adding ``parent_level`` and ``parent_code``."""
    ancestor_levels = {
        level: tuple(parent for parent in get_coarser_levels(level) if parent in levels)
        or None
        for level in LEVELS
    }
    exploded = df.withColumn(
        "parent_level",
        F.explode(map_values("resolution", ancestor_levels, "array<string>")),
    )
    return exploded.withColumn("parent_code", parent_code())


def with_self_as_parent(df: DataFrame) -> DataFrame:
    """Add each row's own region as ``parent_code`` and ``parent_level``, the keys for joining with its descendants."""
    return df.withColumns(
        {"parent_code": F.col("region_code"), "parent_level": F.col("resolution")}
    )


def repartition_by_area(located: DataFrame) -> DataFrame:
    """Prepare fact rows for a write partitioned by ``country`` and ``resolution``.

    Rows are sorted by variable, so that reads filtering on a few variables can skip most row groups.
    """
    with_partition_cols = located.withColumns(
        {
            "country": country_partition_value(),
            "resolution": encode_partition_value(F.col("resolution")),
        }
    )
    return repartition_for_write(
        with_partition_cols.drop("region_code"), AREA
    ).sortWithinPartitions(*AREA, "var_detail_id")


class Hierarchy:
    """The region dimension table.

    A region is *listed* if it appears in this table. A row is *located* once it has been enriched with its region's
    ``region_code`` and ``resolution``.
    """

    def __init__(self, regions: DataFrame):
        self.regions = regions.selectExpr(
            "id AS region_id", "region_code", "resolution"
        )
        self.census = RegionStats(self.regions)

    def at(self, *levels: str) -> DataFrame:
        """Return the regions at ``levels``, or all regions if no level is given."""
        return (
            self.regions.filter(is_in("resolution", levels)) if levels else self.regions
        )

    def countries(self) -> list[str]:
        """Return the distinct country codes of the listed regions."""
        return [
            row.country
            for row in collect_small(
                self.regions.select(extract_country()).distinct(), "the countries"
            )
        ]

    def locate(
        self,
        df: DataFrame,
        levels: Sequence[str] = (),
        how: str = "inner",
        by: str = "region_id",
    ) -> DataFrame:
        """Join to the regions by id or code, so that rows have ``region_id``, ``region_code`` and ``resolution``.

        ``df`` may be skewed towards one region, so the regions are broadcast if small enough and the join is salted
        otherwise. A stream cannot be sampled for hot keys, so all its keys are salted.
        """
        regions = self.at(*levels)
        if self.census.fits_broadcast(levels):
            return df.join(F.broadcast(regions), by, how)
        if df.isStreaming:
            return join_on(df, regions, [by], how, salt=UNIFORM_SALT)
        return join_skewed(df, regions, [by], how)

    def listed_parents(self, df: DataFrame) -> DataFrame:
        """Replace the parent key of each row with that parent's region columns, dropping unlisted codes."""
        return df.join(
            with_self_as_parent(self.at(*PARENT_LEVELS)), list(PARENT_KEY)
        ).drop(*PARENT_KEY)

    def join_parents(
        self,
        children: DataFrame,
        parents: DataFrame,
        keys: Sequence[str] = PARENT_KEY,
        how: str = "inner",
        nullable: Sequence[str] = (),
    ) -> DataFrame:
        """Join child rows to parent rows keyed by ``parent_code``, salting large parents to avoid skew."""
        return join_on(
            children, parents, keys, how, nullable, self.census.parent_salt()
        )

    def join_countries(
        self,
        df: DataFrame,
        countries: DataFrame,
        keys: Sequence[str] = (),
        nullable: Sequence[str] = (),
        bytes_per_country: int | None = None,
    ) -> DataFrame:
        """Join region rows to country-level rows on ``country`` and any additional ``keys``.

        If the caller gives an upper bound in ``bytes_per_country`` and there are few enough countries, a broadcast
        join avoids the shuffle.
        """
        if bytes_per_country is not None and self.census.countries_fit_broadcast(
            bytes_per_country
        ):
            with_country = df.select("*", extract_country())
            return join_on(
                with_country,
                F.broadcast(countries),
                ["country", *keys],
                nullable=nullable,
            )
        children = df.withColumn("parent_code", region_code_at_level(NUTS0))
        parents = countries.withColumnRenamed("country", "parent_code")
        joined = self.join_parents(
            children, parents, ["parent_code", *keys], nullable=nullable
        )
        return joined.withColumnRenamed("parent_code", "country")

    def fan_out(
        self,
        parents: DataFrame,
        children: DataFrame,
        keys: Sequence[str],
        levels: Sequence[str],
        hot_parent_salt: Salt | None = None,
        min_tasks: int = 0,
    ) -> DataFrame:
        """Join parents to children at ``levels``, like ``join_parents`` but for outputs far larger than the inputs.

        Adaptive query execution sizes partitions by their input and would coalesce such a join into a few tasks, so
        the partition count comes from the region statistics instead, or from ``min_tasks`` if the output needs more.
        ``hot_parent_salt`` also splits parent keys that have many rows in ``parents``. Each output partition holds few
        countries and is sorted by ``keys``.
        """
        layout = self.census.layout(levels, min_tasks)
        num_tasks, task_id, helper_cols = layout.tasks, layout.task, ["task"]
        if layout.salt:
            parents, children = layout.salt.replicate(parents), layout.salt.deal(
                children
            )
            helper_cols.append(layout.salt.name)
        if hot_parent_salt:
            parents, children = hot_parent_salt.deal(
                parents
            ), hot_parent_salt.replicate(children)
            num_tasks = max(
                num_tasks,
                min(
                    max(hot_parent_salt.blocks.values()),
                    self.census.tasks_to_fill_cluster,
                ),
            )
            # Each salt bucket of a parent gets its own range of task ids, so the two salt factors multiply.
            task_id += F.col(hot_parent_salt.name).cast("long") * layout.run_length
            helper_cols.append(hot_parent_salt.name)
        # A non-nullable join key avoids an inferred null filter on both sides that would recompute the task id.
        task_id = F.coalesce((task_id % num_tasks).cast("int"), F.lit(0))
        left, right = (
            side.withColumn("task", task_id).repartitionById(num_tasks, "task")
            for side in (parents, children)
        )
        return left.join(right.hint("merge"), [*keys, *helper_cols]).drop(*helper_cols)


def get_ancestor_ids(hierarchy: Hierarchy) -> DataFrame:
    """Return each region with one ancestor id column per coarser level, null where no such ancestor is listed."""
    parents = with_self_as_parent(hierarchy.at(*PARENT_LEVELS)).select(
        *PARENT_KEY, F.col("region_id").alias("parent_id")
    )
    ancestor_pairs = hierarchy.join_parents(
        explode_ancestors(hierarchy.regions), parents
    ).drop("parent_code")
    id_cols = (
        F.max(F.when(F.col("parent_level") == level, F.col("parent_id"))).alias(
            f"{level.lower()}_id"
        )
        for level in PARENT_LEVELS
    )
    return (
        ancestor_pairs.unionByName(hierarchy.regions, allowMissingColumns=True)
        .groupBy(*REGION_COLUMNS)
        .agg(*id_cols)
    )


def find_hierarchy_gaps(hierarchy: Hierarchy) -> DataFrame:
    """Return unlisted codes that have descendants, and listed regions that have no municipality."""
    descendants = explode_ancestors(hierarchy.regions).select(*PARENT_KEY, "resolution")
    listed = with_self_as_parent(hierarchy.at(*PARENT_LEVELS)).select(
        *PARENT_KEY, "resolution"
    )
    is_self = F.col("resolution") == F.col("parent_level")
    problem = F.when(~F.bool_or(is_self), "unlisted").when(
        ~F.bool_or(F.col("resolution") == LAU), "no_municipality"
    )
    return (
        descendants.unionByName(listed)
        .groupBy(*PARENT_KEY)
        .agg(problem.alias("problem"), F.count_if(~is_self).alias("regions_beneath"))
        .filter(F.col("problem").isNotNull())
        .withColumnsRenamed(
            {"parent_code": "region_code", "parent_level": "resolution"}
        )
    )


def find_largest_parent(
    hierarchy: Hierarchy, parent_level: str, level: str
) -> str | None:
    """Return the listed ``parent_level`` code with the most descendants at ``level``, breaking ties by lowest code."""
    descendant_counts = (
        explode_ancestors(hierarchy.at(level), [parent_level])
        .groupBy("parent_code")
        .count()
    )
    parents = with_self_as_parent(hierarchy.at(parent_level)).join(
        descendant_counts, "parent_code", "left"
    )
    largest = parents.orderBy(F.desc_nulls_last("count"), "parent_code").first()
    return None if largest is None else largest.parent_code


def find_largest_countries(hierarchy: Hierarchy, count: int) -> list[str]:
    """Return the ``count`` countries with the most listed municipalities, breaking ties by lowest code."""
    lau_counts = hierarchy.regions.groupBy(extract_country()).agg(
        F.count_if(F.col("resolution") == LAU).alias("size")
    )
    return [
        row.country for row in lau_counts.orderBy(F.desc("size"), "country").take(count)
    ]


def filter_descendant_rows(
    df: DataFrame, hierarchy: Hierarchy, code: str | None, level: str
) -> DataFrame:
    """Filter ``df`` to the descendants of ``code`` at ``level`` and add their ``region_code``."""
    is_descendant = (
        F.lit(code)
        .cast("string")
        .isin([region_code_at_level(parent) for parent in get_coarser_levels(level)])
    )
    subtree = Hierarchy(
        hierarchy.at(level).filter(is_descendant).withColumnRenamed("region_id", "id")
    )
    return subtree.locate(df).select("region_code", *df.columns)
