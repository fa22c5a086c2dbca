"""Release pipeline stages. Each appends one part to a version's fact table and is skipped if already complete.

Later stages read the parts written by earlier ones. This truncates lineage between stages, and a failed run loses at
most the stages in progress. This module covers loading and derivation; disaggregation is in ``waves``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from regiscale import model
from regiscale.catalog import Variable, matches_variables
from regiscale.concurrency import run_concurrently
from regiscale.operators.allocation import ROUTES_SCHEMA
from regiscale.operators.derivation import evaluate_formulas, order_formulas
from regiscale.operators.hierarchy import Hierarchy, repartition_by_area
from regiscale.operators.rollup import roll_up_climate, roll_up_collected
from regiscale.operators.slices import drop_variables
from regiscale.operators.staging import select_fact_columns, is_native
from regiscale.plans.inputs import Inputs
from regiscale.sources import schemas
from regiscale.sources.scratch import materialize, scratch_scope
from regiscale.sources.versions import Version

# Part name prefixes for each stage type.
LOADED = "load"
ALLOCATED = "wave"
DERIVED = "derived"
# Directory in which a version records, per wave, the allocation outcome of each source row at each level.
ROUTES = "routes"


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one staged table into the fact table."""

    part: str
    table: str
    families: tuple[str, ...]
    roll_up: Callable[[DataFrame, Hierarchy, Sequence[Variable]], DataFrame] | None = (
        None
    )


CLIMATE_LOAD = LoadSpec(
    f"{LOADED}_climate", schemas.STAGED_CLIMATE, model.CLIMATE_FAMILIES, roll_up_climate
)
COLLECTED_LOAD = LoadSpec(
    f"{LOADED}_collected",
    schemas.STAGED_COLLECTED,
    (model.COLLECTED,),
    roll_up_collected,
)
PATHWAY_LOAD = LoadSpec(f"{LOADED}_pathways", schemas.STAGED_PATHWAYS, (model.PATHWAY,))
LOAD_SPECS = (CLIMATE_LOAD, COLLECTED_LOAD, PATHWAY_LOAD)


class PipelineRun:
    """State shared by the stages of one run: the inputs, the scope to compute and the results written so far.

    By default a run computes everything. Its scope (what is *due*) is narrower if it is limited to some ``variables``,
    if its inputs are restricted to some countries with ``within``, or if it updates an earlier version.
    """

    def __init__(
        self,
        inputs: Inputs,
        version: Version,
        variables: Iterable[Variable] | None = None,
    ):
        self.inputs = inputs
        self.version = version
        self._variables = None if variables is None else set(variables)

    def is_due(self, variable: Variable) -> bool:
        """Return whether this run computes ``variable`` for any country."""
        return self._variables is None or variable in self._variables

    def of_due_variables(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._variables is None
            else df.filter(matches_variables(self._variables))
        )

    def due(self, df: DataFrame) -> DataFrame:
        """Filter rows of due variables to the countries in which each variable is due.

        ``df`` must already be joined to the hierarchy or partitioned by area.
        """
        return df

    def in_due_countries(self, df: DataFrame) -> DataFrame:
        """Filter area-partitioned rows to the countries in which this run computes any variable."""
        return df

    def add(self, part: str, df: DataFrame) -> None:
        """Append a part to the version's fact table.

        If the version is partitioned by area and ``df`` lacks the area columns, add them and repartition first.
        """
        if self.version.is_by_area and not set(schemas.AREA) <= set(df.columns):
            df = repartition_by_area(self.inputs.hierarchy.locate(df, how="left"))
        self.version.append_facts(part, df)

    def facts(self, *prefixes: str) -> DataFrame:
        """Return the facts written so far to parts whose names start with one of ``prefixes``."""
        return self.version.stored_facts(*prefixes)

    def facts_of(self, variables: Collection[Variable], *prefixes: str) -> DataFrame:
        """Return the ``facts`` for ``variables``. The result may also include rows of other variables."""
        return self.facts(*prefixes)

    def routes(self) -> DataFrame:
        """Read the allocation routes of all waves written so far."""
        routes_dir = self.version.folder / ROUTES
        return self.inputs.spark.read.schema(ROUTES_SCHEMA).parquet(
            *((routes_dir / n).path for n in routes_dir.children())
        )


def load(run: PipelineRun, specs: Sequence[LoadSpec] = LOAD_SPECS) -> None:
    """Load staged tables and their roll-ups into the fact table concurrently."""
    run_concurrently(
        run.inputs.spark,
        (partial(run.version.run_stage, x.part, partial(_load, run, x)) for x in specs),
    )


def derive(
    run: PipelineRun, facts_df: DataFrame, variables: Sequence[Variable]
) -> None:
    """Compute derived ``variables`` from ``facts_df`` in dependency order, ignoring its existing derived rows."""
    catalog = run.inputs.catalog
    order = order_formulas(catalog, variables)
    run.version.warn(
        "formula_problems",
        [
            {"var_name": name, "problem": reason}
            for name, reason in order.problems.items()
        ],
    )
    base_facts_df = drop_variables(facts_df, catalog.of_family(model.DERIVED))
    for pass_number, formulas in enumerate(order.passes, start=1):
        if due_variables := [variable for variable in formulas if run.is_due(variable)]:
            part = f"{DERIVED}_{pass_number}"
            run.version.run_stage(
                part,
                partial(_derive_indicators, run, part, base_facts_df, due_variables),
            )


@scratch_scope()
def _load(run: PipelineRun, how: LoadSpec) -> None:
    catalog = run.inputs.catalog
    hierarchy = run.inputs.hierarchy
    staged_df = select_fact_columns(run.of_due_variables(run.inputs.read(how.table)))
    # Rows of unlisted regions are also loaded, unless the run is restricted to specific countries.
    df = run.due(
        hierarchy.locate(
            staged_df, how="left" if run.inputs.countries is None else "inner"
        )
    )
    if how.roll_up and (
        variables := [v for v in catalog.of_family(*how.families) if run.is_due(v)]
    ):
        # The rows are used twice, so materialize them to avoid repeating a shuffle join.
        df = df if hierarchy.census.fits_broadcast() else materialize(df)
        df = df.unionByName(
            how.roll_up(df.filter(is_native(catalog, variables)), hierarchy, variables)
        )
    if how is COLLECTED_LOAD:
        collected = catalog.of_family(model.COLLECTED)
        unsupported = [
            {"var_name": v.name, "method": v.declared_method}
            for v in collected
            if not v.method
        ]
        run.version.warn("unsupported_methods", unsupported)
    run.add(how.part, repartition_by_area(df))


def _derive_indicators(
    run: PipelineRun, part: str, given: DataFrame, formulas: Sequence[Variable]
) -> None:
    catalog = run.inputs.catalog
    operands = {
        operand
        for variable in formulas
        for operand in catalog.named(*variable.formula.operands)
    }
    if derived_operands := [
        operand
        for operand in operands.difference(formulas)
        if operand.family == model.DERIVED
    ]:
        given = given.unionByName(
            run.facts_of(derived_operands, DERIVED).select(given.columns)
        )
    run.add(
        part, run.due(evaluate_formulas(run.in_due_countries(given), catalog, formulas))
    )
