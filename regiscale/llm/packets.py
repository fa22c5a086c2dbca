"""Pack many small records into a few binary rows to reduce shuffle overhead.

Shuffling one row per shingle or signature would cost more than processing it. The input rows are therefore grouped into
*bundles* and their hashes into *buckets*, both of a fixed size, and one *packet* holds all records for a (bundle, bucket)
pair. Each bundle pre-aggregates to one record per hash, so a hash present in every row does not skew its bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from regiscale.llm import batches

PACKET_SCHEMA = "bundle int, bucket int, tallies binary"


def hash_to_group(hash_col: Column | str, groups: int) -> Column:
    """Map a hash to its bundle or bucket ID."""
    return F.pmod(hash_col, F.lit(groups)).cast("int")


def group_by_partition_id(rows: DataFrame, key: str, groups: int) -> GroupedData:
    """Group by a ``key`` in the range 0 to ``groups - 1``, with one partition per group.

    Hash partitioning so few keys would give some tasks several groups and others none. A task with several groups also
    sends the next ones to its Python worker while the worker returns the previous one, which can deadlock on full buffers.
    """
    return rows.repartitionById(groups, key).groupBy(key)


def to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize ``records`` into one binary value per pair of consecutive ``offsets``."""
    buffers = (offsets * records.itemsize).astype(np.int32), records.tobytes()
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary array into a flat array of records and the record count of each row."""
    data, offsets = batches.get_bytes_and_offsets(packed)
    return np.frombuffer(data, dtype), np.diff(offsets) // dtype.itemsize


def pack(
    bundle_ids: np.ndarray, bucket_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Build one packet per run of consecutive ``records`` with the same bundle and bucket."""
    run_starts, _ = batches.find_run_bounds(bundle_ids, bucket_ids)
    bundle, bucket = (
        ids[run_starts].astype(np.int32) for ids in (bundle_ids, bucket_ids)
    )
    return pa.table(
        {
            "bundle": bundle,
            "bucket": bucket,
            "tallies": to_binary(records, np.append(run_starts, len(records))),
        }
    )


def deal(bundle: pa.Table, bucket_ids: np.ndarray, records: np.ndarray) -> pa.Table:
    """Partition the ``records`` of one bundle by ``bucket_ids`` and return one packet per bucket."""
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & (2**32 - 1)
    return pack(
        np.full(len(order), bundle["bundle"][0].as_py()),
        bucket_ids[order],
        records.take(order),
    )


def unpack(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all records in ``packets``, with the bundle ID and bucket ID of each."""
    records, sizes = from_binary(packets["tallies"].combine_chunks(), dtype)
    return records, *(
        np.repeat(packets[name].to_numpy(), sizes) for name in ("bundle", "bucket")
    )
