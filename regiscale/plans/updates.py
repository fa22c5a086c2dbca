"""Incremental updates: versions that replace part of the stored fact table and retain the rest.

If the stored table is itself a version, the new version references its files and writes only the affected data,
partitioned by area. An unversioned directory or a database may change or be deleted, so its rows are copied without
repartitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame

from regiscale.catalog import Variable
from regiscale.operators.slices import Slice
from regiscale.plans.inputs import Inputs
from regiscale.plans.stages import PipelineRun
from regiscale.sources.schemas import AREA
from regiscale.sources.versions import (
    RETAINED_STAGE,
    OutputDir,
    PartitionFilter,
    Version,
)


def build_variable_selection(
    variables: Iterable[Variable], countries: Sequence[str] | None = None
) -> PartitionFilter:
    return PartitionFilter(
        sorted({variable.id for variable in variables}), None, countries
    )


def build_slice_selection(
    slices: Sequence[Slice], countries: Sequence[str] | None = None
) -> PartitionFilter:
    levels = {slice_.level for slice_ in slices}
    variable_ids = sorted({slice_.variable.id for slice_ in slices})
    return PartitionFilter(
        variable_ids, None if None in levels else sorted(levels), countries
    )


class UpdateRun(PipelineRun):
    """A pipeline run that may remove only the stored rows matching the ``touched`` partition filter."""

    def __init__(self, inputs: Inputs, version: Version, touched: PartitionFilter):
        super().__init__(inputs, version)
        self._candidates = inputs.stored(touched).drop(*AREA)
        if inputs.base:
            version.inherit(inputs.base, touched)

    def keep(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Copy the stored rows returned by ``filter_rows`` into the new version."""
        self.version.run_stage(
            RETAINED_STAGE,
            lambda: self.add(RETAINED_STAGE, filter_rows(self._candidates)),
        )


@contextmanager
def write_update(
    inputs: Inputs,
    output_dir: OutputDir,
    version: str,
    job: str,
    touched: PartitionFilter,
    by_area: bool = False,
    **settings: Any,
) -> Iterator[UpdateRun]:
    """Wrap ``Inputs.write`` and yield an ``UpdateRun``. With ``by_area``, copied rows are also partitioned by area."""
    with inputs.write(
        output_dir, version, job, by_area or inputs.base is not None, **settings
    ) as target:
        yield UpdateRun(inputs, target, touched)
