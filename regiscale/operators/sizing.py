"""Scale shuffle partition counts with data volume to keep per-task memory bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Smaller partitions are not worth the task overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 20_000


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition up to ``max_rows`` rows for a high-cardinality aggregation by ``keys``.

    By default, Spark would build a hash table of nearly every row on both sides of the shuffle, and size the tasks
    by compressed bytes, which greatly underestimates the memory that table needs.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        max_rows // _MIN_ROWS_PER_TASK,
    )
    return rows.repartition(
        max(2, parallelism, math.ceil(max_rows / ROWS_PER_TASK)), *keys
    )
