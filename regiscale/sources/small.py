"""Convert catalog-sized tables between Spark and Python, enforcing a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 1_000_000


def collect_small(
    rows: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect a table whose size scales with the catalog, not the data. Raise above the limit instead of truncating.

    Pass a lower ``limit`` for tables with wide rows.
    """
    limit = min(limit or MAX_SMALL_ROWS, MAX_SMALL_ROWS)
    collected_rows = rows.limit(limit + 1).collect()
    _check_row_limit(len(collected_rows), description, limit)
    return collected_rows


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from Python records that is known to be small enough to broadcast."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    _check_row_limit(len(rows), f"a table of {', '.join(schema.names)}", MAX_SMALL_ROWS)
    # Converting via Arrow produces a local relation of known size and avoids starting Python workers.
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _check_row_limit(rows: int, description: str, limit: int) -> None:
    if rows > limit:
        raise ValueError(
            f"{description} has more than {limit:,} rows, too many for catalog data"
        )
