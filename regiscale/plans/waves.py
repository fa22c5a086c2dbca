"""The disaggregation stages of a release.

Variables are processed in waves from fine to coarse, so that the results of one wave can serve as weights for the
next. Target levels are independent of each other, so each wave computes all of them in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Variable
from regiscale.concurrency import locked_cached_property, run_concurrently
from regiscale.operators.allocation import (
    Allocation,
    AllocationSources,
    count_equal_splits,
    unallocated,
)
from regiscale.operators.slices import (
    Slice,
    drop_located_slices,
    join_sources_to_slices,
    get_wave,
)
from regiscale.operators.weights import (
    filter_operand_rows,
    get_operand_variables,
    compute_weight_arrays,
)
from regiscale.plans.stages import ALLOCATED, ROUTES, PipelineRun
from regiscale.sources.schemas import FACT_COLUMNS
from regiscale.sources.scratch import materialize, scratch_scope
from regiscale.sources.versions import PartitionFilter, Version

_SOURCE_REPORT_STAGE = "report_on_sources"


def report_equal_splits(
    version: Version, report_df: DataFrame, levels: Sequence[str]
) -> None:
    """Write one bad-proxy report for each of ``levels``, even if it is empty."""
    reports = {
        f"bad_proxy_{level}": report_df.filter(F.col("target_level") == level)
        for level in levels
    }
    run_concurrently(
        report_df.sparkSession,
        (partial(version.report, name, df) for name, df in reports.items()),
    )


class WaveRunner:
    """Runs the waves that populate ``slices`` from the staged rows on ``grid``. All slices must be at ``levels``."""

    def __init__(
        self,
        run: PipelineRun,
        slices: Sequence[Slice],
        levels: Sequence[str],
        grid: model.PublicationGrid = model.FULL_GRID,
    ):
        self._run = run
        self._inputs = run.inputs
        self._slices = slices
        self._levels = levels
        self._grid = grid
        self._wave_of = {
            slice_.variable: get_wave(run.inputs.catalog, slice_.variable)
            for slice_ in slices
        }
        self._due = [variable for variable in self._wave_of if run.is_due(variable)]

    def prepare(self) -> None:
        """Precompute the inputs that do not depend on operands, so that this work can overlap with earlier stages."""
        if not self._run.version.has_finished(_SOURCE_REPORT_STAGE):
            compute_layout = partial(self._inputs.hierarchy.census.layout, self._levels)
            run_concurrently(
                self._inputs.spark,
                [
                    lambda: self._sources,
                    lambda: self._inputs.catalog.proxies,
                    compute_layout,
                ],
            )

    def allocate(self, stored_df: DataFrame) -> None:
        """Run the waves. Operands are read from ``stored_df``, with slices replaced by the results of earlier waves.

        Waves run concurrently in batches. A wave starts a new batch only if it depends on a wave in the current one.
        """
        version, batches = self._run.version, []
        for wave in sorted({self._wave_of[variable] for variable in self._due}):
            if version.has_finished(get_wave_part_name(wave)):
                continue
            if not batches or any(
                self._wave_of[operand] in batches[-1]
                for operand in self._fresh_operands(wave)
            ):
                batches.append([])
            batches[-1].append(wave)
        for batch in batches:
            stages = (
                partial(
                    version.run_stage,
                    get_wave_part_name(n),
                    partial(self._run_wave, n, stored_df),
                )
                for n in batch
            )
            run_concurrently(self._inputs.spark, stages)

    def report(self) -> None:
        """Quarantine unallocated source rows, and report equal splits and variables without source rows."""
        self._run.version.run_stage(_SOURCE_REPORT_STAGE, self._report)

    @locked_cached_property
    def _sources(self) -> AllocationSources:
        sources_df = self._run.due(self._inputs.sources(self._due, self._grid))
        joined_df = materialize(join_sources_to_slices(sources_df, self._slices))
        return AllocationSources.profile(
            joined_df, self._due, self._inputs.catalog.proxies
        )

    def _sources_of(self, wave: int) -> AllocationSources:
        return self._sources.of(
            variable for variable in self._due if self._wave_of[variable] == wave
        )

    def _fresh_operands(self, wave: int) -> list[Variable]:
        """Return the operands of ``wave`` that are computed by earlier waves."""
        operands = get_operand_variables(
            self._inputs.catalog, self._sources_of(wave).equations
        )
        return [
            operand for operand in operands if self._wave_of.get(operand, wave) < wave
        ]

    def _run_wave(self, wave: int, stored_df: DataFrame) -> None:
        sources = self._sources_of(wave)
        version = self._run.version
        with scratch_scope():
            weights_df = (
                materialize(self._weights(wave, sources, stored_df))
                if sources.equations
                else None
            )
            allocation = Allocation(sources, self._inputs.hierarchy, weights_df)
            routes_df = (version.folder / ROUTES / get_wave_part_name(wave)).store(
                allocation.routes()
            )
            self._run.add(get_wave_part_name(wave), allocation.spread(routes_df))

    def _weights(
        self, wave: int, sources: AllocationSources, stored_df: DataFrame
    ) -> DataFrame:
        catalog = self._inputs.catalog
        hierarchy = self._inputs.hierarchy

        def get_operand_rows(
            facts_df: DataFrame, variables: Sequence[Variable]
        ) -> DataFrame:
            if "resolution" in facts_df.columns:
                facts_df = facts_df.filter(
                    PartitionFilter(levels=sources.target_levels).condition()
                )
            filtered_df = filter_operand_rows(
                self._run.in_due_countries(facts_df), variables
            ).select(*FACT_COLUMNS)
            return hierarchy.locate(filtered_df, sources.target_levels)

        operands_df = get_operand_rows(
            stored_df, get_operand_variables(catalog, sources.equations)
        )
        if recomputed := self._fresh_operands(wave):
            results_df = self._run.facts_of(
                recomputed,
                *{
                    get_wave_part_name(self._wave_of[variable])
                    for variable in recomputed
                },
            )
            stale_slices = [
                slice_ for slice_ in self._slices if slice_.variable in recomputed
            ]
            operands_df = drop_located_slices(operands_df, stale_slices).unionByName(
                get_operand_rows(results_df, recomputed)
            )
        return compute_weight_arrays(operands_df, hierarchy, catalog, sources.equations)

    def _report(self) -> None:
        inputs = self._inputs
        version = self._run.version
        routes_df = self._run.routes()

        def quarantine_unallocated() -> None:
            unallocated_df = unallocated(
                routes_df,
                inputs.hierarchy,
                inputs.catalog,
                self._levels,
                self._sources.salt,
            )
            version.quarantine("sources").write_table(unallocated_df)

        def write_equal_split_reports() -> None:
            report_df = count_equal_splits(routes_df, inputs.catalog)
            report_equal_splits(
                version,
                materialize(report_df) if len(self._levels) > 1 else report_df,
                self._levels,
            )

        variables_with_sources = {kind.variable for kind in self._sources.kinds}
        version.report(
            "variables_without_sources",
            [v.name for v in self._due if v not in variables_with_sources],
        )
        run_concurrently(
            inputs.spark, [quarantine_unallocated, write_equal_split_reports]
        )


def get_wave_part_name(wave: int) -> str:
    """Return the name of the fact table part written by ``wave``."""
    return f"{ALLOCATED}_{wave}"
