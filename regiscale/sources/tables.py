"""Read the input tables from Parquet with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiscale.functions.numeric import finite_or_null
from regiscale.sources.files import AtomicPath
from regiscale.sources.schemas import FACTS, SCHEMAS
from regiscale.sources.versions import Version, require_complete

Folders = str | PathLike | Sequence[str | PathLike]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns declared for ``table_name``, replacing NaN and infinity in ``value`` with null."""
    columns = SCHEMAS[table_name].names
    return df.select(
        *(
            finite_or_null(F.col(name)).alias(name) if name == "value" else name
            for name in columns
        )
    )


class ParquetTables:
    """Tables stored as ``<folder>/<table>.parquet``, each either a single file or a directory.

    With multiple directories, each table is read from the first one that contains it. This lets a version written by
    one job overlay the delivered data and serve as input to the next job.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        self.spark = spark
        paths = [folders] if isinstance(folders, (str, PathLike)) else folders
        self._folders = [AtomicPath(spark, path) for path in paths]
        for folder in self._folders:
            require_complete(folder)

    def __str__(self) -> str:
        return ", ".join(folder.path for folder in self._folders)

    def fingerprint(self, table_name: str) -> list:
        """Return a fingerprint that detects a modified or replaced table without reading any rows."""
        if table_name == FACTS and (version := self.fact_version()):
            return [version.own_facts().fingerprint(), version.layers()]
        return [self._location(table_name).fingerprint()]

    def fact_version(self) -> Version | None:
        """Return the version that provides the fact table, or ``None`` if it comes from an unversioned directory."""
        candidate = next(
            (version for version in map(Version, self._folders) if version.has_facts()),
            None,
        )
        return candidate if candidate and candidate.exists() else None

    def read(self, table_name: str) -> DataFrame:
        if table_name == FACTS and (version := self.fact_version()):
            return conform_to_schema(version.all_facts(), table_name)
        return conform_to_schema(
            self._location(table_name).read_table(SCHEMAS[table_name]), table_name
        )

    def stored_schema(self, table_name: str) -> StructType:
        """Return the actual schema, merged across the table's Parquet files."""
        return (
            self.spark.read.option("mergeSchema", "true")
            .parquet(self._location(table_name).path)
            .schema
        )

    def stream(self, table_name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive."""
        location = self._location(table_name)
        # The file source expects a directory or glob, so a single file is passed as a glob matching only that file.
        path = (
            location.path
            if location.is_folder()
            else location.path.removesuffix(".parquet") + "{.parquet}"
        )
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The default maxFileAge would skip late-arriving files that are over a week older than the newest file.
        return conform_to_schema(
            reader.option("maxFileAge", "36500d").parquet(path), table_name
        )

    def _location(self, table_name: str) -> AtomicPath:
        *overlays, base = (folder / f"{table_name}.parquet" for folder in self._folders)
        return next((location for location in overlays if location.exists()), base)
