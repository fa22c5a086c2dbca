"""Write-once files and tables on any file system accessible to Spark."""

from __future__ import annotations

import hashlib
import itertools
import json
import sys
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_FILE_SIZE_CLASSES = (0, 2**18, 2**21, sys.maxsize)
_WRITERS_PER_PARTITION = 8
# Above this threshold, files are listed by a Spark job instead of sequentially on the driver.
MAX_FILES_LISTED_DIRECTLY = 200


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition ``df`` so a partitioned write produces few files and spreads large partitions across tasks.

    Rebalancing splits by compressed size, which underestimates highly repetitive partitions, so a salt is also added.
    """
    salted_df = df.withColumn("writer", F.spark_partition_id() % _WRITERS_PER_PARTITION)
    return salted_df.hint("rebalance", *partition_by, "writer").drop("writer")


def scan_by_file_size(df: DataFrame) -> DataFrame:
    """Split a freshly read DataFrame into one scan per file size class and union the results.

    Spark also sizes tasks by file count, so with many small files it would assign all large files to a single task.
    """
    file_size = F.col("_metadata.file_size")
    scans = (
        df.filter((file_size >= low) & (file_size < high))
        for low, high in itertools.pairwise(_FILE_SIZE_CLASSES)
    )
    return reduce(DataFrame.union, scans)


def compute_content_digest(df: DataFrame) -> str:
    """Return an order-independent digest of all rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return "{} rows, hashes adding up to {}".format(
        *df.select(F.count("*"), F.sum(row_hash)).first()
    )


class AtomicPath:
    """A path that is written atomically and never overwritten.

    Content is written to a hidden sibling path and then renamed. Writing to an existing path is a no-op, which makes
    writes idempotent: a restarted job can rerun its steps without duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> AtomicPath:
        return AtomicPath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def fingerprint(self) -> str | None:
        """Return a digest of the file paths, sizes and modification times, or ``None`` if the path does not exist."""
        if not self.exists():
            return None
        pending = [self._file_system.getFileStatus(self._hadoop_path)]
        files = []
        while pending:
            if len(pending) + len(files) > MAX_FILES_LISTED_DIRECTLY:
                files_df = (
                    self.spark.read.format("binaryFile")
                    .option("recursiveFileLookup", "true")
                    .load(self.path)
                )
                return compute_content_digest(
                    files_df.select("path", "length", F.unix_millis("modificationTime"))
                )
            if (entry := pending.pop()).isDirectory():
                children = self._file_system.listStatus(entry.getPath())
                pending += (
                    child
                    for child in children
                    if _is_visible(child.getPath().getName())
                )
            else:
                files.append(
                    (
                        entry.getPath().toString(),
                        entry.getLen(),
                        entry.getModificationTime(),
                    )
                )
        return hashlib.sha256(json.dumps(sorted(files)).encode()).hexdigest()

    def glob(self, pattern: str) -> list[AtomicPath]:
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [AtomicPath(self.spark, match.getPath().toString()) for match in matches]

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(filter(_is_visible, names))

    def read_table(
        self, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.schema(schema).format(file_format).load(self.path)

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Write ``df`` with the given format ``options``, unless the path already exists."""
        writer = (
            df.write.format(file_format)
            .partitionBy(*partition_by)
            .option("ignoreNullFields", "false")
        )
        self.publish(lambda temp_path: writer.save(temp_path.path, **options))

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` with ``write_table`` and read the stored table back."""
        self.write_table(df)
        return self.read_table(df.schema)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON document, unless the path already exists."""

        def write(temp_path: AtomicPath) -> None:
            stream = self._file_system.create(temp_path._hadoop_path, False)
            try:
                stream.write(json.dumps(content, indent=2).encode())
            finally:
                stream.close()

        self.publish(write)

    def publish(self, write_fn: Callable[[AtomicPath], None]) -> None:
        """Call ``write_fn`` on a hidden temporary path, then rename it to this path. Clean up on failure."""
        if self.exists():
            return
        temp_path = (
            AtomicPath(self.spark, self._hadoop_path.getParent().toString())
            / f"_attempt-{uuid.uuid4().hex}"
        )
        try:
            write_fn(temp_path)
            if self.exists() or not self._file_system.rename(
                temp_path._hadoop_path, self._hadoop_path
            ):
                raise OSError(
                    f"could not publish {self.path}; is another run writing to it?"
                )
        except Exception:
            temp_path.remove()
            raise

    def remove(self) -> None:
        """Recursively delete this path. Use only on directories that the caller created."""
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(AtomicPath):
    """A uniquely named directory under ``parent`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, parent: AtomicPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
