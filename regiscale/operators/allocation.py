"""Disaggregate values to finer regions by copying them or splitting them in proportion to weights.

Allocation has two steps. *Routing* joins each source row with the total weight of its receivers (the target regions
under it). The result has one row per source and already shows which sources have no receivers or fall back to an equal
split. *Spreading* then fans the routes out to their receivers. Only sources and weights are shuffled, never the much
larger output.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiscale import model
from regiscale.catalog import (
    EQUATION,
    SAME_VALUE,
    Catalog,
    Proxy,
    Variable,
    matches_proxies,
    matches_variables,
    map_proxy_property,
)
from regiscale.concurrency import run_concurrently
from regiscale.functions.codes import country_partition_value, extract_country
from regiscale.functions.lookups import is_in, map_values
from regiscale.functions.numeric import allocate_by_weight, to_whole_count
from regiscale.operators.exact_sums import finalize_totals, compute_partial_totals
from regiscale.operators.hierarchy import (
    PARENT_KEY,
    REGION_COLUMNS,
    Hierarchy,
    with_self_as_parent,
    explode_ancestors,
)
from regiscale.operators.skew import Salt, build_salt_from_sample, join_on
from regiscale.operators.staging import union_all
from regiscale.operators.weights import explode_weights, weight_entry_sql
from regiscale.sources.schemas import AREA, FACT_COLUMNS, FACTS, SCENARIO_KEY, SCHEMAS
from regiscale.sources.scratch import materialize
from regiscale.sources.small import collect_small

# Each source row fans out to all its receivers, so it takes far fewer rows to fill a task than in a plain join.
SOURCES_PER_BLOCK = 2_000
# Target average number of output rows per task.
ROWS_PER_TASK = 20_000_000

ROUTES_SCHEMA = (
    StructType(list(SCHEMAS[FACTS]))
    .add("parent_code", "string")
    .add("parent_level", "string")
    .add("target_level", "string")
    .add("is_copy", "boolean")
    .add("weighting", "long")
    .add("slot", "integer")
    .add("proxy_confidence", "integer")
    .add("proxy_problem", "string")
    .add("total_weight", "double")
    .add("receivers", "long")
    .add("is_bad_proxy", "boolean")
)
# Splits match only regions with a weight for their proxy. Copies match all regions, with equal weights (weighting 0).
_PARENT_JOIN_KEY = ("target_level", "is_copy", *PARENT_KEY)
_ROUTE_KEY = (*_PARENT_JOIN_KEY, "weighting")
_COPY_WEIGHTS_EXPR = f"array({weight_entry_sql('0L', '1D', 'int(NULL)')}) AS weights"


def explode_target_levels(
    sources: DataFrame, levels: Sequence[str] = model.TARGET_LEVELS
) -> DataFrame:
    """Explode each located source row into one row per ``target_level`` in ``levels`` finer than its resolution."""
    targets_by_level = {
        source_level: tuple(
            level for level in model.get_finer_levels(source_level) if level in levels
        )
        or None
        for source_level in model.LEVELS
    }
    return sources.withColumn(
        "target_level",
        F.explode(map_values("resolution", targets_by_level, "array<string>")),
    )


@dataclass(frozen=True)
class SourceKind:
    """A distinct combination of variable, proxy and levels in the sources, with its row ``count``.

    ``proxy`` is None if the rows do not reference a known proxy.
    """

    variable: Variable
    proxy: Proxy | None
    level: str
    target_level: str
    count: int

    @property
    def is_copy(self) -> bool:
        """Whether the value is copied unchanged. Climate values are always copied, regardless of their proxy."""
        return self.variable.family in model.CLIMATE_FAMILIES or (
            self.proxy is not None and self.proxy.status == SAME_VALUE
        )

    @property
    def is_split(self) -> bool:
        return (
            not self.is_copy
            and self.proxy is not None
            and self.proxy.status == EQUATION
        )


@dataclass(frozen=True)
class AllocationSources:
    """The ``rows`` to allocate, their distinct ``kinds``, and a salt for skewed source regions."""

    rows: DataFrame
    kinds: Sequence[SourceKind]
    salt: Salt | None = None

    @classmethod
    def profile(
        cls,
        located_facts: DataFrame,
        variables: Iterable[Variable],
        proxies: Sequence[Proxy],
    ) -> AllocationSources:
        """Profile fact rows of ``variables`` that have a ``target_level``, so the plan includes only what they need."""
        variables_by_id = {v.id: v for v in variables}
        proxies_by_id = {proxy.id: proxy for proxy in proxies}
        rows = with_self_as_parent(located_facts).select(
            *FACT_COLUMNS, *PARENT_KEY, "target_level"
        )
        known_proxy_id = F.when(matches_proxies(proxies), F.col("proxy_detail_id"))
        kind_counts = rows.groupBy(
            "var_detail_id", known_proxy_id, "parent_level", "target_level"
        ).count()
        kind_rows, salt = run_concurrently(
            rows.sparkSession,
            [
                lambda: collect_small(kind_counts, "the kinds of source"),
                lambda: build_salt_from_sample(
                    rows, ["parent_code"], SOURCES_PER_BLOCK
                ),
            ],
        )
        kinds = [
            SourceKind(variables_by_id[variable_id], proxies_by_id.get(proxy_id), *rest)
            for variable_id, proxy_id, *rest in kind_rows
        ]
        return cls(rows, kinds, salt)

    def of(self, variables: Iterable[Variable]) -> AllocationSources:
        """Return these sources filtered to ``variables``."""
        selected = set(variables)
        kinds = [kind for kind in self.kinds if kind.variable in selected]
        return replace(
            self, rows=self.rows.filter(matches_variables(selected)), kinds=kinds
        )

    @property
    def equations(self) -> list[Proxy]:
        """The proxies whose weights are needed."""
        return sorted(
            {kind.proxy for kind in self.kinds if kind.is_split},
            key=lambda proxy: proxy.id,
        )

    @property
    def target_levels(self) -> list[str]:
        return sorted({kind.target_level for kind in self.kinds})


class Allocation:
    """Allocates ``sources``. ``weights`` is the output of ``compute_weight_arrays``, required if any source is split."""

    def __init__(
        self,
        sources: AllocationSources,
        hierarchy: Hierarchy,
        weights: DataFrame | None,
    ):
        self._sources = sources
        self._hierarchy = hierarchy
        self._weights = weights
        self._variables = {kind.variable for kind in sources.kinds}

    def routes(self) -> DataFrame:
        """Return each source with the count and total weight of its receivers; both are null if it has none.

        ``proxy_problem`` is set if the proxy is missing or unusable, and ``is_bad_proxy`` if the weights sum to 0.
        """
        routed = join_on(
            self._with_methods(),
            self._totals(),
            _ROUTE_KEY,
            "left",
            salt=self._sources.salt,
        )
        return routed.withColumn(
            "is_bad_proxy", F.col("total_weight").eqNullSafe(0.0)
        ).select(ROUTES_SCHEMA.names)

    def pairs(self, routes: DataFrame | None = None) -> DataFrame:
        """Return one row per route and receiver, with its ``weight``. ``routes``, if given, must be materialized.

        The region columns describe the receiver, and ``part`` is its exact share of the value. ``estimate`` equals
        ``part``, except that split counts are truncated to whole numbers; copied values are never truncated.
        """
        salt = self._sources.salt
        country = country_partition_value("parent_code")
        if routes is None:
            routes = (
                materialize(self.routes())
                if salt or self._may_be_large
                else self.routes()
            )
        joined = self._hierarchy.fan_out(
            routes.filter(F.col("receivers").isNotNull())
            .drop("region_id")
            .withColumn("country", country),
            self._receivers.withColumn("country", country),
            ["country", *_PARENT_JOIN_KEY],
            self._sources.target_levels,
            salt and salt.row_by_row(),
            self._tasks_for(routes),
        )
        weight_entry = F.get("weights", "slot")
        weight_columns = {
            "weight": weight_entry["weight"],
            "weight_confidence": weight_entry["confidence"],
        }
        weighted = joined.filter(weight_entry.isNotNull()).withColumns(weight_columns)
        split_value = allocate_by_weight(
            F.col("value"), F.col("weight"), F.col("total_weight"), F.col("receivers")
        )
        should_truncate = ~F.col("is_copy") & matches_variables(
            variable for variable in self._variables if variable.is_count
        )
        allocated = weighted.withColumn(
            "part", F.when(F.col("is_copy"), F.col("value")).otherwise(split_value)
        )
        return allocated.withColumn(
            "estimate",
            F.when(should_truncate, to_whole_count(F.col("part"))).otherwise(
                F.col("part")
            ),
        )

    def spread(
        self, routes: DataFrame | None = None, whole_counts: bool = True
    ) -> DataFrame:
        """Return ``pairs`` as located fact rows with ``is_bad_proxy``, ready to be written partitioned by area.

        The confidence is the minimum of the source, proxy and weight confidences.
        """
        output_columns = {
            "value": F.col("estimate" if whole_counts else "part"),
            "confidence_level_id": F.least(
                "confidence_level_id", "proxy_confidence", "weight_confidence"
            ),
            "resolution": F.col("target_level"),
        }
        return (
            self.pairs(routes)
            .withColumns(output_columns)
            .select(*FACT_COLUMNS, "is_bad_proxy", "region_code", *AREA)
        )

    def unallocated(
        self, catalog: Catalog, routes: DataFrame | None = None
    ) -> DataFrame:
        """Return the sources that have no receivers, with a ``reason`` column."""
        routes = self.routes() if routes is None else routes
        return unallocated(
            routes,
            self._hierarchy,
            catalog,
            self._sources.target_levels,
            self._sources.salt,
        )

    def _totals(self) -> DataFrame:
        receiver_weights = explode_weights(self._receivers).withColumnRenamed(
            "proxy_detail_id", "weighting"
        )
        keys = [*_ROUTE_KEY, "slot"]
        if not self._sources.equations:
            # Copy weights are all 1, so a plain sum is exact.
            return receiver_weights.groupBy(keys).agg(
                F.sum("weight").alias("total_weight"), F.count("*").alias("receivers")
            )
        # Repartition once so the final aggregation and the join with the sources share a shuffle.
        partial_totals = compute_partial_totals(receiver_weights, keys).repartition(
            *_ROUTE_KEY
        )
        return finalize_totals(partial_totals, keys).withColumnRenamed(
            "size", "receivers"
        )

    @cached_property
    def _may_be_large(self) -> bool:
        """Whether the output could need more than the default task count if every source matched every target region."""
        region_stats = self._hierarchy.census
        sources = self._sources
        max_rows = sum(
            kind.count * region_stats.count([kind.target_level])
            for kind in sources.kinds
        )
        return max_rows > ROWS_PER_TASK * region_stats.tasks(sources.target_levels)

    def _tasks_for(self, routes: DataFrame) -> int:
        """Return the minimum task count for the output. The routes give its exact row count before it is computed."""
        num_rows = (
            routes.select(F.sum("receivers")).first()[0] if self._may_be_large else None
        )
        return math.ceil((num_rows or 0) / ROWS_PER_TASK)

    def _with_methods(self) -> DataFrame:
        proxies = {kind.proxy for kind in self._sources.kinds if kind.proxy}
        is_climate = matches_variables(
            variable
            for variable in self._variables
            if variable.family in model.CLIMATE_FAMILIES
        )

        def override_for_climate(default: Column, climate_value: str | int) -> Column:
            return F.when(is_climate, climate_value).otherwise(default)

        status = map_proxy_property(
            proxies,
            lambda proxy: proxy.status if proxy.is_usable else "unusable_proxy",
            "string",
        )
        confidence = map_proxy_property(proxies, lambda proxy: proxy.confidence, "int")
        method_columns = {
            "method": override_for_climate(
                F.coalesce(status, F.lit("no_proxy")), SAME_VALUE
            ),
            "proxy_confidence": override_for_climate(
                confidence, model.CLIMATE_CONFIDENCE_CAP
            ),
        }
        return self._sources.rows.withColumns(method_columns).selectExpr(
            "*",
            f"method = '{SAME_VALUE}' AS is_copy",
            f"CASE method WHEN '{SAME_VALUE}' THEN 0 WHEN '{EQUATION}' THEN proxy_detail_id END AS weighting",
            f"if(method IN ('{SAME_VALUE}', '{EQUATION}'), NULL, method) AS proxy_problem",
        )

    @cached_property
    def _receivers(self) -> DataFrame:
        """Target regions with their ``weights``, one row per ancestor level they may receive a split or a copy from."""
        copy_levels = {kind.level for kind in self._sources.kinds if kind.is_copy}
        split_levels = {kind.level for kind in self._sources.kinds if kind.is_split}
        regions = self._hierarchy.regions.selectExpr(
            *REGION_COLUMNS, _COPY_WEIGHTS_EXPR, "true AS is_copy"
        )
        receiver_dfs = (
            [explode_ancestors(regions, copy_levels)]
            if copy_levels or not split_levels
            else []
        )
        if split_levels:
            receiver_dfs.append(
                explode_ancestors(
                    self._weights.withColumn("is_copy", F.lit(False)), split_levels
                )
            )
        target_regions = union_all(receiver_dfs).filter(
            is_in("resolution", self._sources.target_levels)
        )
        return target_regions.withColumnRenamed("resolution", "target_level")


def unallocated(
    routes: DataFrame,
    hierarchy: Hierarchy,
    catalog: Catalog,
    levels: Sequence[str],
    salt: Salt | None,
) -> DataFrame:
    """Return the sources with no receivers at their target level, with a ``reason``. ``salt`` is the sources' salt."""
    keys = [*PARENT_KEY, "target_level"]
    children = explode_ancestors(hierarchy.at(*levels)).withColumnRenamed(
        "resolution", "target_level"
    )
    parents_with_children = children.select(
        *keys, F.lit(True).alias("has_children")
    ).distinct()
    unmatched = join_on(
        routes.filter(F.col("receivers").isNull()),
        parents_with_children,
        keys,
        "left",
        salt=salt,
    )
    return catalog.with_names(unmatched).selectExpr(
        "parent_code AS region_code",
        "var_name",
        *SCENARIO_KEY,
        "value",
        "target_level",
        "coalesce(proxy_problem, if(has_children, 'no_weights', 'no_children')) AS reason",
    )


def count_equal_splits(routes: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the source regions that fell back to an equal split, per level, country, variable and pathway scenario."""
    is_pathway = matches_variables(catalog.of_family(model.PATHWAY))
    scenario_columns = [
        F.when(is_pathway, F.col(name)).alias(name) for name in ("year", "pathway")
    ]
    counts = (
        routes.filter("is_bad_proxy")
        .groupBy(
            "target_level",
            extract_country("parent_code"),
            "var_detail_id",
            *scenario_columns,
        )
        .agg(F.count_distinct("region_id").alias("source_regions"))
    )
    return catalog.with_names(counts).select(
        "target_level", "country", "var_name", "year", "pathway", "source_regions"
    )


def allocate_by_values(
    totals: DataFrame,
    variables: Sequence[Variable],
    values: DataFrame,
    hierarchy: Hierarchy,
    level: str,
) -> DataFrame:
    """Split ``totals`` in proportion to one variable's raw ``values`` at ``level``, ignoring their assigned proxies.

    Null values get weight 0, and results are not truncated.
    """
    proxy = Proxy(id=0, confidence=None, status=EQUATION)
    entry_sql = weight_entry_sql(
        f"{proxy.id}L", "coalesce(value, 0D)", "confidence_level_id"
    )
    weights = values.selectExpr(*REGION_COLUMNS, f"array({entry_sql}) AS weights")
    totals_with_proxy = totals.withColumn(
        "proxy_detail_id", F.lit(proxy.id).cast("long")
    )
    sources = AllocationSources.profile(
        explode_target_levels(totals_with_proxy, [level]), variables, [proxy]
    )
    return Allocation(sources, hierarchy, weights).spread(whole_counts=False)


def allocate_stepwise(
    located_facts: DataFrame, weights: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> DataFrame:
    """Allocate fact rows one level at a time, feeding each result into the next step to keep all levels consistent."""
    results: list[DataFrame] = []
    for level, target_level in itertools.pairwise(model.LEVELS):
        step_input = union_all(
            [located_facts.filter(F.col("resolution") == level), *results[-1:]]
        )
        sources = AllocationSources.profile(
            explode_target_levels(step_input, [target_level]),
            catalog.variables,
            catalog.proxies,
        )
        allocated = (
            Allocation(sources, hierarchy, weights)
            .spread(whole_counts=False)
            .select(located_facts.columns)
        )
        results.append(
            allocated if target_level == model.LAU else materialize(allocated)
        )
    return union_all(results)
