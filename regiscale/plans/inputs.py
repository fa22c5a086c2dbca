"""Shared job inputs: the input tables, their catalog and region hierarchy, and common views over them."""

from __future__ import annotations

import copy
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Catalog, Proxy, Variable, matches_variables
from regiscale.concurrency import locked_cached_property, run_concurrently
from regiscale.functions.codes import region_code_at_level
from regiscale.functions.numeric import finite_or_null
from regiscale.operators.allocation import (
    Allocation,
    AllocationSources,
    explode_target_levels,
)
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.staging import (
    STAGED_TABLE_BY_FAMILY,
    select_fact_columns,
    is_on_grid,
    get_native_rows,
    get_native_values,
    union_all,
)
from regiscale.operators.weights import (
    filter_operand_rows,
    get_operand_variables,
    compute_weight_arrays,
)
from regiscale.sources import schemas
from regiscale.sources.database import Database, DatabaseTables
from regiscale.sources.scratch import materialize
from regiscale.sources.tables import Folders, ParquetTables
from regiscale.sources.versions import (
    OutputDir,
    PartitionFilter,
    Version,
    resolve_output_dir,
    write_version,
)

InputDir = Folders | Database

RESIDENTS = "residents"


class Inputs:
    """Lazily loaded input tables, backed by one or more Parquet directories or a database."""

    def __init__(self, spark: SparkSession, input_dir: InputDir):
        self.spark = spark
        self.tables = (
            DatabaseTables if isinstance(input_dir, Database) else ParquetTables
        )(spark, input_dir)
        self.catalog = Catalog(self.read)
        self.countries: Sequence[str] | None = None
        self._frames: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}
        self._targets: list[Version] = []
        self._lock = threading.RLock()

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table as of this job's first read, ignoring files that arrive later."""
        with self._lock:
            if table not in self._frames:
                for target in self._targets:
                    target.record_input(table, partial(self.tables.fingerprint, table))
                self._frames[table] = self.tables.read(table)
        return self._replaced.get(table, self._frames[table])

    def replacing(self, table: str, df: DataFrame) -> Inputs:
        """Return a copy of these inputs with ``table`` overridden by ``df``."""
        updated = copy.copy(self)
        updated._replaced = {**self._replaced, table: df}
        if table in (schemas.VARIABLES, schemas.PROXIES, schemas.RESOLUTIONS):
            updated.catalog = Catalog(updated.read)
        if table == schemas.REGIONS:
            updated.hierarchy = Hierarchy(df)
        return updated

    def within(self, countries: Sequence[str] | None) -> Inputs:
        """Return these inputs with the regions table filtered to ``countries``; ``None`` keeps all countries."""
        if countries is None:
            return self
        regions_df = self.read(schemas.REGIONS).filter(
            region_code_at_level(model.NUTS0).isin(list(countries))
        )
        filtered = self.replacing(schemas.REGIONS, regions_df)
        filtered.countries = countries
        return filtered

    def storing_only(self, condition: Column) -> Inputs:
        """Return a copy of these inputs with the base version's ``stored`` facts filtered by ``condition``."""
        filtered = copy.copy(self)
        filtered._base_facts = self._base_facts.filter(condition)
        return filtered

    @locked_cached_property
    def hierarchy(self) -> Hierarchy:
        return Hierarchy(self.read(schemas.REGIONS))

    @property
    def facts(self) -> DataFrame:
        """The fact table written by previous runs."""
        return self.read(schemas.FACTS)

    @locked_cached_property
    def base(self) -> Version | None:
        """The version that contains the fact table, or ``None`` if the table is unversioned."""
        return (
            self.tables.fact_version()
            if isinstance(self.tables, ParquetTables)
            else None
        )

    def stored(self, partition_filter: PartitionFilter) -> DataFrame:
        """Return a superset of the matching facts. Versioned facts include the area columns used for pruning."""
        facts_df = self.facts
        if self.base is None:
            return facts_df
        return self._base_facts.filter(partition_filter.condition()).withColumn(
            "value", finite_or_null(F.col("value"))
        )

    def facts_at(
        self, levels: Sequence[str], countries: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the facts for these levels and countries, pruning other partitions where possible."""
        return self.stored(
            PartitionFilter(None, levels, countries or self.countries)
        ).select(*schemas.FACT_COLUMNS)

    def staged(self, variables: Sequence[Variable]) -> DataFrame:
        """Return the staged rows of ``variables`` in the fact schema, reading each family from its staging table."""
        variables_by_table: dict[str, list[Variable]] = {}
        for variable in variables:
            if variable.family != model.DERIVED:
                variables_by_table.setdefault(
                    STAGED_TABLE_BY_FAMILY[variable.family], []
                ).append(variable)
        return union_all(
            select_fact_columns(self.read(table).filter(matches_variables(table_vars)))
            for table, table_vars in (
                variables_by_table or {schemas.STAGED_COLLECTED: []}
            ).items()
        )

    def native(self, variables: Sequence[Variable]) -> DataFrame:
        """Return the ``staged`` rows in known regions at their variable's native level, joined to the hierarchy."""
        return get_native_rows(self.staged, self.hierarchy, self.catalog, variables)

    def values(self, variables: Sequence[Variable]) -> DataFrame:
        """Return the maximum native-level staged value per region for each collected variable in ``variables``."""
        collected_vars = [
            variable for variable in variables if variable.family == model.COLLECTED
        ]
        return get_native_values(
            self.read(schemas.STAGED_COLLECTED),
            self.hierarchy,
            self.catalog,
            collected_vars,
        )

    def municipal_values(self, *names: str) -> DataFrame:
        """Return ``values`` for the named variables that are collected at LAU level."""
        return self.values(
            [
                variable
                for variable in self.catalog.collected_at(model.LAU)
                if variable.name in names
            ]
        )

    def sources(
        self,
        variables: Iterable[Variable],
        grid: model.PublicationGrid = model.FULL_GRID,
    ) -> DataFrame:
        """Return the source rows for disaggregation: native-level rows above LAU that are on the publication grid."""
        coarse_vars = [
            variable
            for variable in variables
            if model.get_finer_levels(self.catalog.native_level(variable))
        ]

        def get_staged_on_grid(group: Sequence[Variable]) -> DataFrame:
            return self.staged(group).filter(is_on_grid(group, grid))

        return get_native_rows(
            get_staged_on_grid, self.hierarchy, self.catalog, coarse_vars
        )

    def stored_operands(
        self, variables: Sequence[Variable], levels: Sequence[str]
    ) -> DataFrame:
        """Return the stored facts of ``variables`` used as proxy operands at ``levels``, joined to the hierarchy."""
        return self.hierarchy.locate(
            filter_operand_rows(self.facts_at(levels), variables), levels
        )

    def stored_weights(
        self, proxies: Sequence[Proxy], levels: Sequence[str] = model.TARGET_LEVELS
    ) -> DataFrame:
        """Return the regions at ``levels`` with their ``weights`` for ``proxies``, computed from stored operands."""
        operands_df = self.stored_operands(
            get_operand_variables(self.catalog, proxies), levels
        )
        return compute_weight_arrays(operands_df, self.hierarchy, self.catalog, proxies)

    def allocation(
        self, variables: Sequence[Variable], levels: Sequence[str] = model.TARGET_LEVELS
    ) -> Allocation:
        """Build the allocation of the source rows of ``variables`` to ``levels``, using stored proxy data."""

        def profile_sources() -> AllocationSources:
            proxies = (
                []
                if all(
                    variable.family in model.CLIMATE_FAMILIES for variable in variables
                )
                else self.catalog.proxies
            )
            return AllocationSources.profile(
                materialize(explode_target_levels(self.sources(variables), levels)),
                variables,
                proxies,
            )

        sources, _ = run_concurrently(
            self.spark, [profile_sources, lambda: self.hierarchy.census.layout(levels)]
        )
        weights_df = (
            materialize(self.stored_weights(sources.equations, levels))
            if sources.equations
            else None
        )
        return Allocation(sources, self.hierarchy, weights_df)

    @contextmanager
    def write(
        self,
        output_dir: OutputDir,
        version: str,
        job: str,
        by_area: bool = False,
        streamed: bool = False,
        **settings: Any,
    ) -> Iterator[Version]:
        """Open the output version for ``job``, resuming it if a previous run was interrupted.

        The version records a fingerprint of every table read. Unless the inputs are ``streamed``, those tables must be
        unchanged on resume, or stale and new stages would be mixed. Tables that the job does not read may change.
        """
        version_dir = resolve_output_dir(self.spark, output_dir) / version
        self.require_unchanged(Version(version_dir))
        stream_settings = {"streamed": str(self.tables)} if streamed else {}
        with write_version(
            version_dir, {"job": job, **stream_settings, **settings}, by_area
        ) as target:
            if not streamed:
                with self._lock:
                    for table in self._frames:
                        target.record_input(
                            table, partial(self.tables.fingerprint, table)
                        )
                    self._targets.append(target)
            try:
                yield target
            finally:
                self._targets[:] = (
                    other for other in self._targets if other is not target
                )

    def require_unchanged(self, version: Version, ignoring: Sequence[str] = ()) -> None:
        """Raise ``ValueError`` if an input table no longer matches the fingerprint recorded in ``version``."""
        recorded = {
            table: fingerprint
            for table, fingerprint in version.recorded_inputs().items()
            if table not in ignoring
        }
        if changed := [
            table
            for table, fingerprint in recorded.items()
            if self.tables.fingerprint(table) != fingerprint
        ]:
            raise ValueError(
                f"{version.folder} was made from other {', '.join(changed)}; choose a new version"
            )

    @locked_cached_property
    def _base_facts(self) -> DataFrame:
        return self.base.all_facts()
