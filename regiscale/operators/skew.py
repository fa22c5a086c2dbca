"""Salted and broadcast joins for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.functions.lookups import map_values
from regiscale.session import get_size_setting_bytes
from regiscale.sources.small import create_small_df

ROWS_PER_BLOCK = 200_000
# Any key outside the top million holds less than a millionth of the rows, and is joined unsalted.
MAX_HOT_KEYS = 1_000_000
# Up to this many hot keys are inlined in an expression; more are broadcast as a lookup table.
MAX_KEYS_IN_EXPRESSION = 1000
MAX_BLOCKS = 16_384
_SAMPLED_ROWS_PER_BLOCK = 500
_BYTES_PER_FIELD = 8


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this measured size is within the session's broadcast threshold."""
    return size_in_bytes <= get_size_setting_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_num_blocks(size: float, block_size: float) -> int:
    """Return the number of blocks to split a group into. Powers of two keep the generated lookup expression short."""
    return min(MAX_BLOCKS, 2 ** math.ceil(math.log2(max(1.0, size / block_size))))


@dataclass(frozen=True)
class Salt:
    """A salt column, ``name``, added to the join key to spread each hot key over several blocks (salt buckets).

    ``key`` is a SQL expression for the hash of a row's join key, and ``blocks`` maps each hot key's hash to its block
    count. ``dealt_by`` is a SQL expression for a number that varies between rows of one key and selects their block.
    """

    name: str
    key: str
    blocks: Mapping[int, int]
    dealt_by: str
    blocks_of_other_keys: int = 1

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the salt column, assigning each row to one block."""
        rows, num_blocks = self._with_blocks(rows)
        return rows.withColumn(
            self.name,
            F.coalesce(F.pmod(F.expr(self.dealt_by), num_blocks).cast("int"), F.lit(0)),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all blocks of its key."""
        rows, num_blocks = self._with_blocks(rows)
        return rows.withColumn(
            self.name, F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )

    def row_by_row(self) -> Salt:
        """Return a copy that salts by row position, which also spreads adjacent exact duplicates.

        Use it only on a materialized table: row order after a shuffle is not deterministic across task retries.
        """
        return replace(self, dealt_by="xxhash64(monotonically_increasing_id())")

    def _with_blocks(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        if len(self.blocks) <= MAX_KEYS_IN_EXPRESSION:
            num_blocks = map_values(self.key, self.blocks, "int")
        else:
            hot_keys = F.broadcast(
                create_small_df(
                    rows.sparkSession,
                    self.blocks.items(),
                    f"hot_key bigint, {self.name} int",
                )
            )
            rows = rows.join(hot_keys, F.expr(f"{self.key} = hot_key"), "left").drop(
                "hot_key"
            )
            num_blocks = F.col(self.name)
        return rows, F.coalesce(num_blocks, F.lit(self.blocks_of_other_keys))


# For when hot keys cannot be known in advance: salts every key, at the cost of a larger lookup side.
UNIFORM_SALT = Salt(
    "block", "NULL", {}, "spark_partition_id()", blocks_of_other_keys=16
)


def build_salt_from_sample(
    rows: DataFrame, keys: Sequence[str], rows_per_block: int | None = None
) -> Salt | None:
    """Build a salt for the keys that exceed one block, or return ``None`` if there are none.

    Hot keys are detected by sampling, which affects only partitioning, never the join result. Rows are salted by input
    partition id, so a key stays about as distributed as it was and task retries assign the same salt.
    """
    rows_per_block = rows_per_block or ROWS_PER_BLOCK
    fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / rows_per_block)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return build_salt_from_counts(counts, keys, rows_per_block * fraction)


def build_salt_from_counts(
    counts: DataFrame, keys: Sequence[str], count_per_block: float | None = None
) -> Salt | None:
    """Like ``build_salt_from_sample``, but use precomputed key counts from a ``count`` column."""
    count_per_block = count_per_block or ROWS_PER_BLOCK
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    hot_keys = counts.filter(F.col("count") > count_per_block).select(
        F.expr(key_hash_sql), "count"
    )
    top_keys = hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    blocks_by_hash = {
        key_hash: get_num_blocks(count, count_per_block)
        for key_hash, count in reversed(top_keys)
    }
    return (
        Salt("hot_key_block", key_hash_sql, blocks_by_hash, "spark_partition_id()")
        if blocks_by_hash
        else None
    )


def join_on(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
    salt: Salt | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, using null-safe equality for the ``nullable`` keys."""
    keys, salt_columns = list(keys), []
    if salt is not None:
        rows, lookup, salt_columns = (
            salt.deal(rows),
            salt.replicate(lookup),
            [salt.name],
        )
    if not nullable:
        return rows.join(lookup, keys + salt_columns, how).drop(*salt_columns)
    aliases = {key: f"lookup_{key}" for key in keys + salt_columns}
    condition = " AND ".join(
        f"{key} {'<=>' if key in nullable else '='} {alias}"
        for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *salt_columns, *aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Run ``join_on`` with the hot keys of ``rows`` salted. Detecting them costs an extra scan of the key columns."""
    return join_on(
        rows, lookup, keys, how, nullable, build_salt_from_sample(rows, keys)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Join with a materialized, flat ``lookup``: broadcast it if its measured size allows, otherwise salt the join."""
    byte_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    size_in_bytes = lookup.select(
        F.sum(sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(lookup.columns))))
    ).first()[0]
    if fits_broadcast(rows.sparkSession, size_in_bytes or 0):
        return join_on(rows, F.broadcast(lookup), keys, how, nullable)
    return join_skewed(rows, lookup, keys, how, nullable)
