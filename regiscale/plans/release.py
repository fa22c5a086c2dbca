"""Jobs that build a full release: every variable at every level of every country, with a confidence rating."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regiscale import model
from regiscale.catalog import Catalog, Variable
from regiscale.concurrency import run_concurrently
from regiscale.functions.codes import normalize_codes
from regiscale.operators.slices import build_finer_slices
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.stages import ALLOCATED, LOADED, PipelineRun, derive, load
from regiscale.plans.updates import write_update
from regiscale.plans.waves import WaveRunner
from regiscale.session import create_child_session, limit_task_sizes
from regiscale.sources.schemas import MINI_VARIABLES
from regiscale.sources.small import collect_small
from regiscale.sources.versions import (
    FIRST_VERSION,
    OutputDir,
    PartitionFilter,
    Version,
)

# Jobs whose output versions contain a release, with every row stored under the same stage as in a full build.
RELEASE_JOB, REBUILD_JOB = "release", "rebuild"

# Maps each variable family to the allow-lists that can include its variables in a mini release.
_ALLOW_LISTS = {
    model.COLLECTED: ("collected",),
    model.PATHWAY: ("pathway",),
    model.PROJECTION: ("climate",),
    model.IMPACT: ("climate",),
    model.DERIVED: ("collected", "pathway"),
}


@dataclass(frozen=True)
class ReleaseScope:
    """The variables that a release disaggregates and derives, and the publication grid it uses."""

    variables: Sequence[Variable]
    grid: model.PublicationGrid = model.FULL_GRID
    unknown_names: Sequence[str] = ()

    @classmethod
    def from_allow_lists(cls, catalog: Catalog, allow_lists: DataFrame) -> ReleaseScope:
        entries = {
            (row.var_name, row.list_name)
            for row in collect_small(allow_lists, MINI_VARIABLES)
        }
        allowed = [
            v
            for v in catalog.variables
            if any((v.name, name) in entries for name in _ALLOW_LISTS[v.family])
        ]
        return cls(
            allowed,
            model.MINI_GRID,
            sorted({name for name, _ in entries} - set(catalog.by_name)),
        )


def run_release(run: PipelineRun, scope: ReleaseScope) -> None:
    """Run the load, roll-up, disaggregation and derivation stages, then report their durations."""
    spark = run.inputs.spark
    catalog = run.inputs.catalog
    wave_runner = WaveRunner(
        run,
        build_finer_slices(catalog, scope.variables),
        model.TARGET_LEVELS,
        scope.grid,
    )
    derived = [
        variable for variable in scope.variables if variable.family == model.DERIVED
    ]
    run_concurrently(spark, [lambda: load(run), wave_runner.prepare])
    wave_runner.allocate(run.facts(LOADED))
    operand_names = {
        name
        for v in derived
        if v.formula and run.is_due(v)
        for name in v.formula.operands
    }
    operands = [
        variable
        for variable in catalog.named(*operand_names)
        if variable.family != model.DERIVED
    ]
    run_concurrently(
        spark,
        [
            lambda: derive(run, run.facts_of(operands, LOADED, ALLOCATED), derived),
            wave_runner.report,
        ],
    )
    run.version.report("stage_durations", run.version.stage_durations())


def build_release(
    inputs: Inputs, output_dir: OutputDir, version: str, mini: bool = False
) -> Version:
    """Write a release from ``inputs``, or resume an interrupted run of the same version."""
    with inputs.write(
        output_dir, version, RELEASE_JOB, by_area=True, mini=mini
    ) as target:
        scope = ReleaseScope(inputs.catalog.variables)
        if mini:
            scope = ReleaseScope.from_allow_lists(
                inputs.catalog, inputs.read(MINI_VARIABLES)
            )
            target.warn("unknown_allow_list_names", list(scope.unknown_names))
        run_release(PipelineRun(inputs, target), scope)
    return target


def build_all_levels(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    mini: bool = False,
) -> DataFrame:
    """Build a release from the staged tables alone and return its fact table.

    Staged rows are loaded, rolled up, disaggregated to every finer level and combined into derived indicators.
    Each level is allocated directly from the staged row, so municipal values sum to their source value but not always
    to the estimate for their NUTS3 region. Unallocated source rows are quarantined with a reason. Rerunning the same
    version skips its completed stages. ``mini`` limits the run as described in ``build_mini_release``.
    """
    return build_release(Inputs(spark, input_dir), output_dir, version, mini).facts()


def build_mini_release(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = f"{FIRST_VERSION}-mini",
) -> DataFrame:
    """Build a reduced release for testing and return its fact table.

    All data is loaded and rolled up, but only the variables in ``mini_variables`` are disaggregated and derived,
    and only for two years of each time series.
    """
    return build_all_levels(spark, input_dir, output_dir, version, mini=True)


def rebuild_countries(
    spark: SparkSession,
    input_dir: InputDir,
    countries: Sequence[str] | None = None,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Rebuild the release for ``countries`` (all by default) and return the full fact table.

    All stored rows for their listed regions are replaced with the rows that ``build_all_levels`` would produce.
    Countries are independent, so the others are not recomputed. Their rows are retained, as are those of unlisted
    regions.
    """
    session = create_child_session(spark)
    inputs = Inputs(session, input_dir)
    countries = normalize_codes(countries)
    # Rows retained from an unversioned directory are all joined to the hierarchy and sorted by area, even if only a
    # few countries are rebuilt.
    limit_task_sizes(session, inputs.facts_at(model.LEVELS, countries).count())
    partition_filter = PartitionFilter(countries=countries)
    scoped_inputs = inputs.within(
        inputs.hierarchy.countries() if countries is None else countries
    )
    with write_update(
        inputs,
        output_dir,
        version,
        "rebuild countries",
        partition_filter,
        True,
        countries=countries,
    ) as update:
        run_concurrently(
            session,
            [
                lambda: run_release(
                    PipelineRun(scoped_inputs, update.version),
                    ReleaseScope(inputs.catalog.variables),
                ),
                lambda: update.keep(
                    lambda stored_df: scoped_inputs.hierarchy.locate(
                        stored_df, how="left_anti"
                    )
                ),
            ],
        )
    return update.version.in_session(spark).facts()
