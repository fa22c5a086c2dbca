"""Apply late-arriving revisions to staged statistics, regional totals and completed releases."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Catalog, Variable
from regiscale.concurrency import run_concurrently
from regiscale.functions.codes import (
    country_partition_value,
    extract_country,
    encode_partition_value,
)
from regiscale.operators import totals
from regiscale.operators.revisions import (
    apply_revisions,
    validate_revisions,
    get_latest_revisions,
    resolve_keys,
)
from regiscale.operators.skew import fits_broadcast, join_skewed
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.planning import build_dependencies
from regiscale.plans.release import (
    REBUILD_JOB,
    ReleaseScope,
    build_release,
    run_release,
)
from regiscale.plans.stages import LOAD_SPECS, ROUTES, PipelineRun
from regiscale.sources.files import AtomicPath
from regiscale.sources.schemas import REVISIONS, STAGED_COLLECTED
from regiscale.sources.scratch import materialize, scratch_scope
from regiscale.sources.small import create_small_df
from regiscale.sources.versions import (
    FIRST_VERSION,
    RETAINED_STAGE,
    OutputDir,
    PartitionFilter,
    Version,
    resolve_output_dir,
    require_complete,
)

_BYTES_PER_PAIR = 40
_APPLIED_REVISIONS = "applied_revisions"
# Each load and roll-up stage depends only on its own staged table, and revisions change only the collected table.
_UNCORRECTED_STAGES = tuple(
    spec.part for spec in LOAD_SPECS if spec.table != STAGED_COLLECTED
)


def resolve_revision_keys(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Resolve the region codes and variable names of revisions to ids, and flag those that have no match.

    Matching is exact, because normalising whitespace or case could apply a revision to the wrong region.
    """
    inputs = Inputs(spark, input_dir)
    keys_df = inputs.read(REVISIONS).select("revision_id", "region_code", "var_name")
    resolved_df = resolve_keys(keys_df, inputs.hierarchy, inputs.catalog)
    return resolved_df.select(
        "revision_id", "region_id", "var_detail_id", "status"
    ).distinct()


def merge_revisions(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Apply revisions to the staged statistics, and return the merged table.

    Per region, variable and year, the most recently issued revision replaces or deletes all staged rows, regardless of
    arrival order. The merged table is written as a new version, and invalid revisions are quarantined with a reason.
    """
    inputs = Inputs(spark, input_dir)
    with inputs.write(output_dir, version, "merge revisions") as target:
        return _merge_revisions(
            inputs, target, _resolve_latest_revisions(inputs, target)
        )


def incremental_rollup(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    totals_name: str = "regional_totals",
) -> DataFrame:
    """Update only the regional totals affected by revisions, and return their old and new values.

    Totals are stored under ``totals_name`` in the output folder. The first run initialises them from the staged rows.
    After that, each batch of revisions needs its own ``version`` and reads only the affected buckets, not the staged
    rows. A batch may repeat earlier revisions: those already applied or superseded have no effect.
    """
    folder = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    hierarchy = inputs.hierarchy
    variables = _get_rollup_variables(inputs.catalog)
    totals_table = totals.get_totals_table(folder / totals_name)
    partials_table = totals.get_partials_table(folder / totals_name)
    with inputs.write(
        folder.path, version, "incremental roll-up", totals=totals_name
    ) as target:
        init_totals = partial(
            _initialize_totals, Inputs(spark, input_dir), folder, totals_name
        )
        _, revisions_df = run_concurrently(
            spark, [init_totals, lambda: _resolve_latest_revisions(inputs, target)]
        )
        batch_id = _assign_delivery_number(folder, totals_name, version)
        incoming_df = totals.compute_corrected_partials(
            revisions_df, catalog, variables
        )
        partials_df, old_totals_df = run_concurrently(
            spark,
            [
                lambda: partials_table.read(incoming_df),
                lambda: totals_table.read(incoming_df),
            ],
        )
        # Write both change sets before either upsert, so a restart never compares against partially updated totals.
        changed_partials_df = target.table("changed_pieces").store(
            totals.filter_newer_partials(incoming_df, partials_df)
        )
        new_totals_df = totals.compute_revised_totals(
            old_totals_df,
            partials_df,
            changed_partials_df,
            hierarchy,
            catalog,
            variables,
        )
        old_values_df = old_totals_df.select(
            *totals.TOTALS_KEY, F.col("value").alias("old_value")
        )
        changed_totals_df = target.table("changed_totals").store(
            new_totals_df.join(old_values_df, list(totals.TOTALS_KEY), "left")
        )
        partials_table.upsert(changed_partials_df, batch_id)
        totals_table.upsert(changed_totals_df, batch_id)
    return catalog.with_names(hierarchy.listed_parents(changed_totals_df)).selectExpr(
        "region_code",
        "var_name",
        "old_value",
        "value AS new_value",
        "confidence_level_id AS new_confidence",
    )


def rebuild_after_revisions(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = "v2",
    base_version: str = FIRST_VERSION,
) -> DataFrame:
    """Incrementally rebuild a release after revisions, and return the full updated fact table.

    ``base_version`` is either the release of the unrevised input, which is built first if missing, or the output of an
    earlier rebuild. A revision not yet applied to the base can change an operand's maximum, so that variable is
    recomputed for the whole country, along with everything weighted by it or derived from it. The new version
    references the base version's files for the other rows, and for all loaded climate and pathway rows. The result
    equals a full build from the merged rows.
    """
    folder = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, input_dir)
    base = Version(folder / base_version, by_area=True)
    base_is_rebuild = base.exists() and base.settings()["job"] == REBUILD_JOB
    with inputs.write(
        folder.path, version, REBUILD_JOB, by_area=True, base_version=base_version
    ) as target:

        def prepare_base() -> None:
            if base_is_rebuild:
                require_complete(base.folder)
                inputs.require_unchanged(base, ignoring=[REVISIONS])
            else:
                build_release(Inputs(spark, input_dir), folder.path, base_version)

        def prepare_revised_inputs() -> tuple[Inputs, DataFrame]:
            changed_df = revisions_df = target.table(_APPLIED_REVISIONS).store(
                _resolve_latest_revisions(inputs, target)
            )
            if base_is_rebuild:
                applied_df = base.table(_APPLIED_REVISIONS).read_table(
                    revisions_df.schema
                )
                changed_df = revisions_df.subtract(applied_df).union(
                    applied_df.subtract(revisions_df)
                )
            revised_inputs = inputs.replacing(
                STAGED_COLLECTED, _merge_revisions(inputs, target, revisions_df)
            )
            affected_df = target.table("affected").store(
                _affected(revised_inputs, changed_df)
            )
            target.report(
                "redone",
                inputs.catalog.with_names(affected_df).select("country", "var_name"),
            )
            return revised_inputs, affected_df

        _, (revised_inputs, affected_df) = run_concurrently(
            spark, [prepare_base, prepare_revised_inputs]
        )
        rebuild = _IncrementalRun(
            revised_inputs, target, PipelineRun(inputs, base), affected_df
        )
        run_concurrently(
            spark,
            [
                lambda: run_release(rebuild, ReleaseScope(inputs.catalog.variables)),
                rebuild.keep_the_rest,
            ],
        )
    return target.facts()


def _get_rollup_variables(catalog: Catalog) -> Sequence[Variable]:
    return [
        variable
        for variable in catalog.collected_at(*model.TARGET_LEVELS)
        if variable.method
    ]


def _initialize_totals(inputs: Inputs, folder: AtomicPath, totals_name: str) -> None:
    """Populate the partials and totals tables from the staged rows, unless already populated from the same rows."""

    @scratch_scope()
    def populate_tables() -> None:
        staged_df = inputs.read(STAGED_COLLECTED)
        variables = _get_rollup_variables(inputs.catalog)
        partials_df = materialize(
            totals.compute_staged_partials(
                staged_df, inputs.hierarchy, inputs.catalog, variables
            )
        )
        totals.get_partials_table(folder / totals_name).upsert(partials_df, batch_id=0)
        totals.get_totals_table(folder / totals_name).upsert(
            totals.aggregate_totals(partials_df, variables), batch_id=0
        )

    with inputs.write(folder.path, totals_name, "count totals") as target:
        target.run_stage("count", populate_tables)


def _assign_delivery_number(folder: AtomicPath, totals_name: str, version: str) -> int:
    """Return the 1-based batch id of ``version``. A new id is only assigned once the previous batch is complete."""
    registry_dir = folder / totals_name / "deliveries"
    registered_versions = [
        (registry_dir / name).read_json() for name in registry_dir.children()
    ]
    if version not in registered_versions:
        for last_version in registered_versions[-1:]:
            require_complete(folder / last_version)
        (registry_dir / f"{len(registered_versions) + 1:09d}.json").write_json(version)
    return [*registered_versions, version].index(version) + 1


def _resolve_latest_revisions(inputs: Inputs, target: Version) -> DataFrame:
    """Return the latest valid revision for each key, and quarantine invalid revisions in ``target``."""
    valid_df, invalid_df = validate_revisions(
        inputs.read(REVISIONS), inputs.hierarchy, inputs.catalog
    )
    latest_df, _ = run_concurrently(
        inputs.spark,
        [
            lambda: materialize(get_latest_revisions(valid_df)),
            lambda: target.quarantine("revisions").write_table(invalid_df),
        ],
    )
    return latest_df


def _merge_revisions(
    inputs: Inputs, target: Version, revisions_df: DataFrame
) -> DataFrame:
    return target.table(STAGED_COLLECTED).store(
        apply_revisions(inputs.read(STAGED_COLLECTED), revisions_df)
    )


def _affected(revised_inputs: Inputs, revisions_df: DataFrame) -> DataFrame:
    """Return the (``country``, ``var_detail_id``) pairs that ``revisions_df`` can change, including dependents."""
    graph = build_dependencies(revised_inputs)
    edges = [
        (v.id, dependent.id)
        for v in revised_inputs.catalog.variables
        for dependent in {v, *graph.dependents(v)}
    ]
    dependents_df = create_small_df(
        revised_inputs.spark, edges, "corrected_id bigint, var_detail_id bigint"
    )
    changed_df = revisions_df.select(
        extract_country(), F.col("var_detail_id").alias("corrected_id")
    )
    return (
        changed_df.join(F.broadcast(dependents_df), "corrected_id")
        .select("country", "var_detail_id")
        .distinct()
    )


class _IncrementalRun(PipelineRun):
    """A run that recomputes only the countries and variables in ``affected_df``, and inherits the rest from ``base``."""

    def __init__(
        self,
        inputs: Inputs,
        version: Version,
        base: PipelineRun,
        affected_df: DataFrame,
    ):
        # Safe to collect: the results are bounded by the catalog size and the length of a country code, respectively.
        var_counts, country_counts = (
            dict(affected_df.groupBy(key).count().collect())
            for key in ("var_detail_id", "country")
        )
        super().__init__(
            inputs,
            version,
            (
                variable
                for variable in inputs.catalog.variables
                if variable.id in var_counts
            ),
        )
        self._base = base
        self._affected = affected_df.withColumn(
            "country", encode_partition_value(F.col("country"))
        )
        self._is_small = fits_broadcast(
            inputs.spark, sum(var_counts.values()) * _BYTES_PER_PAIR
        )
        self._wholly_redone_ids = {
            var_id
            for var_id, count in var_counts.items()
            if count == len(country_counts)
        }
        self._partly_redone_countries = sorted(
            country
            for country, count in country_counts.items()
            if count < len(var_counts)
        )
        version.inherit(
            base.version,
            PartitionFilter(
                sorted(var_counts), None, sorted(country_counts), _UNCORRECTED_STAGES
            ),
        )
        # Use the stored filter: a resumed run must replace the partitions that it masked when it first started.
        self._touched = PartitionFilter(**version.layers()[0]["hidden"][-1])
        for stage in self._touched.except_stages:
            version.run_stage(stage, lambda: None)
        routes_df = base.routes().withColumn(
            "country", country_partition_value("parent_code")
        )
        (version.folder / ROUTES / RETAINED_STAGE).write_table(
            self._unaffected(routes_df).drop("country")
        )

    def keep_the_rest(self) -> None:
        """Copy the unaffected rows from the base version's masked partitions into the new version."""
        null_country_df = self._base.version.all_facts().filter(
            self._touched.condition() & F.col("country").isNull()
        )
        unaffected_df = self._spared(self._variables).filter(
            F.col("country").isNotNull()
        )
        self.version.run_stage(
            RETAINED_STAGE,
            lambda: self.add(
                RETAINED_STAGE, unaffected_df.unionByName(null_country_df)
            ),
        )

    def due(self, df: DataFrame) -> DataFrame:
        with_country_df = (
            df
            if "country" in df.columns
            else df.withColumn("country", country_partition_value())
        )
        return self._match(
            with_country_df, ["country", "var_detail_id"], "left_semi"
        ).select(df.columns)

    def in_due_countries(self, df: DataFrame) -> DataFrame:
        return df.filter(PartitionFilter(countries=self._touched.countries).condition())

    def facts(self, *parts: str) -> DataFrame:
        return self.facts_of(self.inputs.catalog.variables, *parts)

    def facts_of(self, variables: Collection[Variable], *parts: str) -> DataFrame:
        inherited_df = self._spared(variables, *parts)
        if reused_stages := [
            stage for stage in self._touched.except_stages if stage.startswith(parts)
        ]:
            inherited_df = inherited_df.unionByName(
                self.in_due_countries(self._base.version.all_facts(*reused_stages))
            )
        return super().facts(*parts).unionByName(inherited_df.drop("stage"))

    def _spared(self, variables: Collection[Variable], *parts: str) -> DataFrame:
        """Return the unaffected base rows of ``variables``, limited to the affected countries and the rerun stages.

        Fully recomputed countries and variables are pruned from the scan, so their rows are never read.
        """
        var_ids = [
            variable.id
            for variable in variables
            if variable.id not in self._wholly_redone_ids
        ]
        countries = (
            self._partly_redone_countries
            if all(map(self.is_due, variables))
            else self._touched.countries
        )
        scan_filter = replace(self._touched, variables=var_ids, countries=countries)
        return self._unaffected(
            self._base.version.all_facts(*parts).filter(scan_filter.condition())
        )

    def _unaffected(self, df: DataFrame) -> DataFrame:
        return self._match(df, ["country", "var_detail_id"], "left_anti")

    def _match(self, df: DataFrame, join_keys: list[str], how: str) -> DataFrame:
        affected_df = self._affected.select(join_keys)
        return (
            df.join(F.broadcast(affected_df), join_keys, how)
            if self._is_small
            else join_skewed(df, affected_df, join_keys, how)
        )
