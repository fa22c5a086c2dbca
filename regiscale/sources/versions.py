"""Versioned output directories. Each run writes one version and never modifies earlier ones.

::

    <output directory>/<version>/
        processed_data.parquet/part=<stage>/     releases are subpartitioned by country=<code>/resolution=<level>/
        fact_changes.parquet/part=<stage>/       used instead when the remaining rows are inherited from a base version
        quarantine/<name>/                       rejected rows, each with a reason
        reports/<name>.json
        run/                                     settings, inputs, inherited layers, stages, errors, completion marker
"""

from __future__ import annotations

import logging
import time
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import or_
from os import PathLike
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiscale.functions.codes import encode_partition_value
from regiscale.functions.lookups import is_in
from regiscale.sources.files import AtomicPath, scan_by_file_size
from regiscale.sources.schemas import AREA, FACT_COLUMNS, FACTS, SCHEMAS
from regiscale.sources.scratch import get_checkpoint_dir

log = logging.getLogger(__name__)

OutputDir = str | PathLike | None
FIRST_VERSION = "v1"
# The fact table part holding the rows that a job carries over from the existing table.
RETAINED_STAGE = "kept"

_SETTINGS_PATH = "run/settings.json"
_COMPLETION_MARKER_PATH = "run/complete.json"
_INPUTS_PATH = "run/inputs"
_INHERITED_PATH = "run/inherited.json"
_FACT_CHANGES_TABLE = "fact_changes"
# For carried-over rows, ``stage`` records the part they were originally written to.
_OPTIONAL_COLUMNS = ("is_bad_proxy", "stage")
STORED_SCHEMA = (
    StructType(list(SCHEMAS[FACTS]))
    .add("is_bad_proxy", "boolean")
    .add("stage", "string")
    .add("country", "string")
    .add("resolution", "string")
)


@dataclass(frozen=True)
class PartitionFilter:
    """A filter on stored rows by variable ID, level and country. Unset fields match all rows.

    Rows that are not partitioned by area match any level and country. For the rest, non-matching partitions are
    pruned. Rows originally written by one of ``except_stages`` never match.
    """

    variables: Sequence[int] | None = None
    levels: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    except_stages: Sequence[str] = ()

    def condition(self) -> Column:
        condition = (
            F.lit(True)
            if self.variables is None
            else is_in("var_detail_id", self.variables)
        )
        for column, values in (
            ("resolution", self.levels),
            ("country", self.countries),
        ):
            if values is not None:
                encoded_values = [
                    value if value.isascii() else encode_partition_value(F.lit(value))
                    for value in values
                ]
                condition &= F.col(column).isNull() | F.col(column).isin(encoded_values)
        return (
            condition & ~is_in("stage", self.except_stages)
            if self.except_stages
            else condition
        )


def resolve_output_dir(spark: SparkSession, output_dir: OutputDir) -> AtomicPath:
    """Return ``output_dir``, defaulting to a new path under the shared checkpoint directory for trial runs."""
    if output_dir is not None:
        return AtomicPath(spark, output_dir)
    folder = get_checkpoint_dir(spark) / f"output-{uuid.uuid4().hex}"
    log.info("no output folder given; writing to %s", folder)
    return folder


def require_complete(folder: AtomicPath) -> None:
    """Raise ``ValueError`` if ``folder`` is a version whose run has not completed.

    Unversioned directories are accepted, as are streaming versions, which are consistent after every micro-batch.
    """
    version = Version(folder)
    if (
        version.exists()
        and not version.is_complete()
        and not version.settings().get("streamed")
    ):
        raise ValueError(
            f"{folder} is an unfinished version; run its job again to finish it"
        )


def get_latest_version(
    spark: SparkSession, output_dir: str | PathLike
) -> Version | None:
    """Return the most recently completed version, if any. Versions still being written are never returned."""
    folder = AtomicPath(spark, output_dir)
    completed_dirs = [
        folder / name
        for name in folder.children()
        if (folder / name / _COMPLETION_MARKER_PATH).exists()
    ]
    latest_dir = max(
        completed_dirs,
        key=lambda path: (path / _COMPLETION_MARKER_PATH).read_json()["completed_at"],
        default=None,
    )
    return None if latest_dir is None else Version(latest_dir)


@contextmanager
def write_version(
    folder: AtomicPath, settings: Mapping[str, Any], by_area: bool = False
) -> Iterator[Version]:
    """Start or resume the version in ``folder``, marking it complete on success and logging the error on failure.

    Resuming with different ``settings`` raises ``ValueError``, because it would mix the results of two different runs.
    """
    (folder / _SETTINGS_PATH).write_json(settings)
    original = (folder / _SETTINGS_PATH).read_json()
    if changed_keys := sorted(
        key
        for key in original.keys() | settings.keys()
        if original.get(key) != settings.get(key)
    ):
        raise ValueError(
            f"{folder} was started with other {', '.join(changed_keys)}; choose a new version"
        )
    try:
        yield Version(folder, by_area)
    except Exception:
        log.exception("writing %s failed", folder)
        error = {"failed_at": _utc_now_iso(), "error": traceback.format_exc()}
        (folder / f"run/errors/{uuid.uuid4().hex}.json").write_json(error)
        raise
    (folder / _COMPLETION_MARKER_PATH).write_json({"completed_at": _utc_now_iso()})


class Version:
    """The tables, reports and progress of one run. All contents are write-once.

    With ``by_area``, facts are partitioned by country and level. The fact table consists of *layers*: this version's
    own parts plus the parts inherited from earlier versions, excluding rows hidden by later versions.
    """

    def __init__(self, folder: AtomicPath, by_area: bool = False):
        self.folder = folder
        self._partitions = AREA if by_area else ()

    @property
    def is_by_area(self) -> bool:
        return bool(self._partitions)

    def in_session(self, spark: SparkSession) -> Version:
        """Return this version bound to another Spark session."""
        return Version(AtomicPath(spark, self.folder.path), self.is_by_area)

    def exists(self) -> bool:
        return (self.folder / _SETTINGS_PATH).exists()

    def is_complete(self) -> bool:
        return (self.folder / _COMPLETION_MARKER_PATH).exists()

    def settings(self) -> dict[str, Any]:
        return (self.folder / _SETTINGS_PATH).read_json()

    def record_input(self, table_name: str, fingerprint_fn: Callable[[], Any]) -> None:
        """Record an input table's fingerprint the first time it is read for this version."""
        fingerprint_path = self.folder / _INPUTS_PATH / f"{table_name}.json"
        if not fingerprint_path.exists():
            fingerprint_path.write_json(fingerprint_fn())

    def recorded_inputs(self) -> dict[str, Any]:
        inputs_dir = self.folder / _INPUTS_PATH
        return {
            name.removesuffix(".json"): (inputs_dir / name).read_json()
            for name in inputs_dir.children()
        }

    def table(self, name: str) -> AtomicPath:
        """Return the path of a table, named so that this version can be read as an input directory."""
        return self.folder / f"{name}.parquet"

    def inherit(self, base: Version, exclude: PartitionFilter) -> None:
        """Inherit the facts of ``base`` not matching ``exclude`` by referencing its files. Call before any append."""
        layers = [
            {**layer, "hidden": [*layer["hidden"], asdict(exclude)]}
            for layer in base.layers()
            if layer["parts"]
        ]
        (self.folder / _INHERITED_PATH).write_json(layers)

    def layers(self) -> list[dict[str, Any]]:
        """Return the inherited layers, then this version's own, each with ``table``, ``parts`` and ``hidden`` keys."""
        manifest_path = self.folder / _INHERITED_PATH
        facts_path = self.own_facts()
        inherited_layers = manifest_path.read_json() if manifest_path.exists() else []
        return [
            *inherited_layers,
            {
                "table": facts_path.absolute(),
                "parts": facts_path.children(),
                "hidden": [],
            },
        ]

    def own_facts(self) -> AtomicPath:
        """Return the path of this version's own parts. A delta is named differently so it is not read as a full table."""
        return self.table(
            _FACT_CHANGES_TABLE if (self.folder / _INHERITED_PATH).exists() else FACTS
        )

    def has_facts(self) -> bool:
        return (self.folder / _INHERITED_PATH).exists() or self.table(FACTS).exists()

    def append_facts(self, part: str, df: DataFrame) -> None:
        """Append ``df`` to the fact table, matching columns by name, unless ``part`` already exists."""
        optional_columns = (
            column for column in _OPTIONAL_COLUMNS if column in df.columns
        )
        output_df = df.select(*FACT_COLUMNS, *optional_columns, *self._partitions)
        (self.own_facts() / f"part={part}").write_table(output_df, self._partitions)

    def facts(self, *part_prefixes: str) -> DataFrame:
        """Read ``FACT_COLUMNS`` from the full fact table, or only from this version's parts matching ``part_prefixes``."""
        return (
            self.stored_facts(*part_prefixes) if part_prefixes else self.all_facts()
        ).select(*FACT_COLUMNS)

    def stored_facts(self, *part_prefixes: str) -> DataFrame:
        """Read this version's own parts matching ``part_prefixes``, filling missing columns with null."""
        facts_path = self.own_facts()
        prefixes = tuple(f"part={prefix}" for prefix in part_prefixes)
        return self._read(
            facts_path,
            [name for name in facts_path.children() if name.startswith(prefixes)],
        ).drop("stage")

    def all_facts(self, *stages: str) -> DataFrame:
        """Read all layers with ``STORED_SCHEMA``, optionally only rows whose ``stage`` starts with one of ``stages``."""
        prefixes = (
            tuple(f"part={part}" for part in (*stages, RETAINED_STAGE))
            if stages
            else ""
        )
        layer_dfs = []
        for layer in self.layers():
            parts = [name for name in layer["parts"] if name.startswith(prefixes)]
            predicates = (
                ~PartitionFilter(**exclusion).condition()
                for exclusion in layer["hidden"]
            )
            layer_dfs.append(
                reduce(
                    lambda df, predicate: df.filter(predicate),
                    predicates,
                    self._read(layer["table"], parts),
                )
            )
        facts_df = reduce(DataFrame.union, layer_dfs)
        return (
            facts_df.filter(reduce(or_, map(F.col("stage").startswith, stages)))
            if stages
            else facts_df
        )

    def quarantine(self, name: str) -> AtomicPath:
        """Return the path for quarantined rows, each of which has a ``reason``."""
        return self.folder / "quarantine" / name

    def report(self, name: str, content: DataFrame | Any) -> None:
        """Write a report as a single JSON document for Python data, or as JSON Lines for a DataFrame."""
        report_path = self.folder / f"reports/{name}.json"
        if isinstance(content, DataFrame):
            report_path.write_table(content, file_format="json")
        else:
            report_path.write_json(content)

    def warn(self, name: str, issues: list) -> None:
        """Write a report of non-fatal issues and log a warning if there are any."""
        if issues:
            log.warning("%s: %s", name.replace("_", " "), issues)
        self.report(name, issues)

    def has_finished(self, stage: str) -> bool:
        return self._record(stage).exists()

    def run_stage(self, stage: str, stage_fn: Callable[[], Any]) -> None:
        """Run ``stage_fn`` unless the stage already finished. It is marked finished only after its output is written."""
        if self.has_finished(stage):
            log.info("stage %s is already finished", stage)
            return
        start_time = time.monotonic()
        stage_fn()
        seconds = round(time.monotonic() - start_time, 3)
        self._record(stage).write_json(
            {"stage": stage, "seconds": seconds, "finished_at": _utc_now_iso()}
        )
        log.info("stage %s took %.1f s", stage, seconds)

    def stage_durations(self) -> dict[str, float]:
        """Return the duration in seconds of each finished stage, in completion order."""
        stages_dir = self.folder / "run/stages"
        records = sorted(
            ((stages_dir / name).read_json() for name in stages_dir.children()),
            key=lambda r: r["finished_at"],
        )
        return {record["stage"]: record["seconds"] for record in records}

    def _read(self, path: AtomicPath | str, parts: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType(list(STORED_SCHEMA)).add("part", "string")
        )
        df = (reader.option("basePath", str(path)) if parts else reader).parquet(
            *(f"{path}/{p}" for p in parts)
        )
        df = scan_by_file_size(df) if parts and self.is_by_area else df
        return df.withColumn("stage", F.coalesce("stage", "part")).select(
            STORED_SCHEMA.names
        )

    def _record(self, stage: str) -> AtomicPath:
        return self.folder / f"run/stages/{stage}.json"


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")
