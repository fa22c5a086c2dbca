"""A Parquet table that supports upserts in numbered batches.

::

    <table>/batch=<number>/is_snapshot=<true or false>/bucket=<number>/
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiscale.concurrency import locked_cached_property
from regiscale.functions.lookups import is_in
from regiscale.sources.files import AtomicPath, repartition_for_write

MAX_CHANGE_FOLDERS = 15
MIN_BUCKETS = 8
_PARTITION_COLUMNS = ("is_snapshot", "bucket")


class _BucketSegment(NamedTuple):
    """The data written to one bucket by one batch."""

    batch: int
    is_snapshot: bool
    folder: AtomicPath


class UpsertTable:
    """A merge-on-read table with a snapshot plus deltas per bucket. A batch replaces all earlier rows for its keys.

    Rows are bucketed by a hash of the ``bucket_by`` SQL expressions, which must be determined by the keys and default
    to the keys. A batch writes only its own rows, and a reader scans only the requested buckets. Each bucket is
    compacted into a new snapshot independently once it has too many deltas. The bucket count is the shuffle partition
    count of the session that creates the table, with a minimum of ``MIN_BUCKETS``.
    """

    def __init__(
        self,
        location: AtomicPath,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        self._location = location
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._bucket_by = bucket_by or keys
        self._own_batches: set[int] = set()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Already applied batches are skipped, so replaying one after a failure is safe."""
        batch_dir = self._location / f"batch={batch_id}"
        if batch_dir.exists():
            return
        history = self._history()
        buckets_to_compact = [
            bucket
            for bucket, segments in history.items()
            if len(_get_active_segments(segments)) > MAX_CHANGE_FOLDERS
        ]
        rows = rows.select(self._schema.names).to(self._schema)
        if buckets_to_compact:
            rows = self._overlay(
                self._read(history[bucket] for bucket in buckets_to_compact), rows
            )
        bucketed_df = rows.withColumn("bucket", self._bucket)
        bucketed_df = bucketed_df.withColumn(
            "is_snapshot", ~is_in("bucket", history.keys() - buckets_to_compact)
        )
        batch_dir.write_table(
            repartition_for_write(bucketed_df, _PARTITION_COLUMNS), _PARTITION_COLUMNS
        )
        self._own_batches.add(batch_id)
        # Retain the just-compacted segments for in-flight readers; the older segments they superseded can be deleted.
        for segments in (history[bucket] for bucket in buckets_to_compact):
            for segment in segments[: -len(_get_active_segments(segments))]:
                if segment.batch in self._own_batches:
                    segment.folder.remove()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table state, optionally pruned to the buckets that the rows of ``near`` hash to."""
        history = self._history()
        if near is None or not history:
            return self._read(history.values())
        return self._read(
            history.get(bucket, [])
            for (bucket,) in near.select(self._bucket).distinct().collect()
        )

    @locked_cached_property
    def _bucket(self) -> Column:
        layout_path = self._location / "layout.json"
        shuffle_partitions = layout_path.spark.conf.get("spark.sql.shuffle.partitions")
        layout_path.write_json({"buckets": max(MIN_BUCKETS, int(shuffle_partitions))})
        return F.expr(
            f"pmod(xxhash64({', '.join(self._bucket_by)}), {layout_path.read_json()['buckets']})"
        )

    def _history(self) -> dict[int, list[_BucketSegment]]:
        history = defaultdict(list)
        for folder in self._location.glob("batch=*/is_snapshot=*/bucket=*"):
            batch_id, is_snapshot, bucket = (
                name.partition("=")[2] for name in folder.path.split("/")[-3:]
            )
            history[int(bucket)].append(
                _BucketSegment(int(batch_id), is_snapshot == "true", folder)
            )
        return {bucket: sorted(segments) for bucket, segments in history.items()}

    def _read(self, buckets: Iterable[list[_BucketSegment]]) -> DataFrame:
        def read_segments(segments: list[_BucketSegment]) -> DataFrame:
            reader = self._location.spark.read.schema(
                StructType(list(self._schema)).add("batch", "long")
            )
            reader = (
                reader.option("basePath", self._location.path) if segments else reader
            )
            return reader.parquet(*(segment.folder.path for segment in segments))

        active = [
            segment
            for segments in buckets
            for segment in _get_active_segments(segments)
        ]
        snapshot_df = read_segments(
            [segment for segment in active if segment.is_snapshot]
        ).select(self._schema.names)
        if not (deltas := [segment for segment in active if not segment.is_snapshot]):
            return snapshot_df
        recency_window = Window.partitionBy(self._keys).orderBy(F.desc("batch"))
        ranked_df = read_segments(deltas).withColumn(
            "recency", F.rank().over(recency_window)
        )
        return self._overlay(
            snapshot_df, ranked_df.filter("recency = 1").select(self._schema.names)
        )

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self._keys
        ]
        return (
            existing_df.alias("old")
            .join(updates_df.alias("new"), join_condition, "left_anti")
            .unionByName(updates_df)
        )


def _get_active_segments(segments: list[_BucketSegment]) -> list[_BucketSegment]:
    """Return a bucket's latest snapshot and all subsequent deltas."""
    return segments[
        max(
            (index for index, segment in enumerate(segments) if segment.is_snapshot),
            default=0,
        ) :
    ]
