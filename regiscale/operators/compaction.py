"""Deduplication of the fact table to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.sources.schemas import FACT_COLUMNS, FACT_KEY


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep one row per key, adding its ``stored_rows`` count and a ``has_conflict`` flag for differing values.

    Rows with a non-null value take priority. Ties are broken by highest confidence, then largest value, then smallest
    proxy id (nulls last), so the result does not depend on row order.
    """
    priority = F.struct(
        F.col("value").isNotNull().alias("has_value"),
        "confidence_level_id",
        "value",
        # Bitwise NOT reverses the sort order of the ids without overflow, and null still sorts lowest.
        F.bitwise_not("proxy_detail_id").alias("reversed_proxy"),
    )
    aggregated = facts.groupBy(*FACT_KEY).agg(
        F.max(priority).alias("best"),
        F.count("*").alias("stored_rows"),
        F.coalesce(F.min("value") < F.max("value"), F.lit(False)).alias("has_conflict"),
    )
    deduplicated = aggregated.select("*", "best.*").withColumn(
        "proxy_detail_id", F.bitwise_not("reversed_proxy")
    )
    return deduplicated.select(*FACT_COLUMNS, "stored_rows", "has_conflict")
