"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from regiscale.sources.files import AtomicPath, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def get_checkpoint_dir(spark: SparkSession) -> AtomicPath:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="regiscale-"))
        path = sc.getCheckpointDir()
    return AtomicPath(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table persists until released or the application exits.

    Unlike caching, this survives executor loss, truncates the lineage, and gives later joins accurate size statistics.
    """
    scratch_dir = TemporaryFolder(get_checkpoint_dir(df.sparkSession), "scratch")
    df.write.parquet((scratch_dir / "rows").path)
    materialized_df = (scratch_dir / "rows").read_table(df.schema)
    _SCRATCH_FOLDERS[materialized_df] = scratch_dir
    _SCOPED_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _SCRATCH_FOLDERS.pop(df, None):
            scratch_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release on exit the DataFrames this thread materializes in the scope, unless removed from the yielded list."""
    scoped_dfs: list[DataFrame] = []
    token = _SCOPED_TABLES.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _SCOPED_TABLES.reset(token)
        release(*scoped_dfs)
