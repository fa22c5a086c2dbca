"""Dry runs that show how a catalog change would affect a release."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.catalog import Variable, matches_variables
from regiscale.concurrency import run_concurrently
from regiscale.functions.lookups import is_in
from regiscale.operators.checks import find_changed_values
from regiscale.operators.staging import union_all
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.planning import build_dependencies
from regiscale.plans.release import ReleaseScope, run_release
from regiscale.plans.stages import LOADED, LOAD_SPECS, PipelineRun
from regiscale.sources.files import TemporaryFolder
from regiscale.sources.schemas import PROXIES
from regiscale.sources.scratch import materialize, get_checkpoint_dir
from regiscale.sources.small import collect_small
from regiscale.sources.versions import Version


def preview_proxy_change(
    spark: SparkSession, input_dir: InputDir, old_equation: str, new_equation: str
) -> DataFrame:
    """List every value and confidence level in the release that would change if a proxy equation were replaced.

    The change affects variables that use the proxy, variables weighted by them and indicators derived from either.
    Only these are built with both equations; their other operands are built once. Output goes to temporary
    directories, so the catalog and existing versions are unchanged. Raises ``ValueError`` if the new equation is
    malformed or references an unknown variable.
    """
    old_inputs = Inputs(spark, input_dir)
    if not (
        new_proxy := old_inputs.catalog.interpret_proxy(0, new_equation, 0, None)
    ).is_usable:
        raise ValueError(
            f"{new_equation!r} cannot serve as a proxy: {new_proxy.status.replace('_', ' ')}"
        )
    proxies_df = old_inputs.read(PROXIES)
    equation_col = F.col("disaggregation_proxy")
    updated_col = F.when(equation_col == old_equation, new_equation).otherwise(
        equation_col
    )
    new_inputs = old_inputs.replacing(
        PROXIES, proxies_df.withColumn("disaggregation_proxy", updated_col)
    )
    new_inputs.hierarchy = old_inputs.hierarchy

    proxy_ids = [
        row.id
        for row in collect_small(
            proxies_df.filter(equation_col != updated_col), PROXIES
        )
    ]
    var_ids_df = (
        old_inputs.staged(old_inputs.catalog.variables)
        .filter(is_in("proxy_detail_id", proxy_ids))
        .select("var_detail_id")
        .distinct()
    )
    var_ids = {
        row.var_detail_id
        for row in collect_small(var_ids_df, "the variables that use the proxy")
    }
    graphs = run_concurrently(
        spark,
        [partial(build_dependencies, inputs) for inputs in (old_inputs, new_inputs)],
    )
    affected_vars = {
        variable for variable in old_inputs.catalog.variables if variable.id in var_ids
    }
    affected_vars |= {
        dependent
        for graph in graphs
        for variable in affected_vars
        for dependent in graph.dependents(variable)
    }

    temp_dir = TemporaryFolder(get_checkpoint_dir(spark), "preview")
    required_vars = {
        variable for graph in graphs for variable in graph.prerequisites(affected_vars)
    }
    scope = ReleaseScope(
        [
            variable
            for variable in old_inputs.catalog.variables
            if variable in required_vars
        ]
    )
    base_run = PipelineRun(
        old_inputs, Version(temp_dir / "old", by_area=True), required_vars
    )
    preview_run = _PreviewRun(
        new_inputs, Version(temp_dir / "new", by_area=True), base_run, affected_vars
    )
    for run in (base_run, preview_run):
        run_release(run, scope)
    fact_dfs = base_run.version.facts(), base_run.version.facts(LOADED).union(
        preview_run.version.facts()
    )
    before_df, after_df = (
        facts_df.filter(matches_variables(affected_vars)) for facts_df in fact_dfs
    )
    diff_df = find_changed_values(before_df, after_df)
    # Unless the regions are broadcast, locate() scans its input twice. Materialize to compute the diff only once.
    diff_df = (
        diff_df
        if old_inputs.hierarchy.census.fits_broadcast()
        else materialize(diff_df)
    )
    changes_df = old_inputs.catalog.with_names(old_inputs.hierarchy.locate(diff_df))
    diff_columns = ("old_value", "new_value", "old_confidence", "new_confidence")
    return changes_df.select(
        "region_code", "var_name", "year", "pathway", *diff_columns
    )


class _PreviewRun(PipelineRun):
    """A run that reruns disaggregation and derivation for ``affected_vars`` and reads all other rows from ``base``."""

    def __init__(
        self,
        inputs: Inputs,
        version: Version,
        base: PipelineRun,
        affected_vars: Collection[Variable],
    ):
        super().__init__(inputs, version, affected_vars)
        self._base = base
        self._moved = affected_vars
        # Load and rollup stages do not depend on proxy equations, so mark them complete and reuse the base output.
        for spec in LOAD_SPECS:
            version.run_stage(spec.part, lambda: None)

    def facts(self, *parts: str) -> DataFrame:
        loaded_parts = [part for part in parts if part.startswith(LOADED)]
        unaffected_df = self._base.facts(*set(parts).difference(loaded_parts)).filter(
            ~matches_variables(self._moved)
        )
        return union_all(
            [super().facts(*parts), self._base.facts(*loaded_parts), unaffected_df]
        )
