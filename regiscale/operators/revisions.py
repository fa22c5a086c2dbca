"""Revisions to collected statistics, which may arrive late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.catalog import Catalog
from regiscale.operators.hierarchy import Hierarchy
from regiscale.operators.skew import join_skewed

SET, WITHDRAW = "set", "withdraw"
REVISION_KEY = ("region_id", "var_detail_id", "year")
_PAYLOAD_COLUMNS = (
    "revision_id",
    "issued_at",
    "change_kind",
    "confidence_level_id",
    "proxy_detail_id",
    "value",
)


def resolve_keys(
    revisions: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> DataFrame:
    """Look up ``region_id``, ``resolution`` and ``var_detail_id``, and add a ``status`` that flags failed lookups."""
    resolved = catalog.with_ids(
        hierarchy.locate(revisions, how="left", by="region_code")
    )
    unknown_region = F.col("region_id").isNull()
    unknown_variable = F.col("var_detail_id").isNull()
    status = (
        F.when(unknown_region & unknown_variable, "unknown_both")
        .when(unknown_region, "unknown_region")
        .when(unknown_variable, "unknown_variable")
        .otherwise("ok")
    )
    return resolved.withColumn("status", status)


def validate_revisions(
    revisions: DataFrame, hierarchy: Hierarchy, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Split revisions into valid rows with resolved ids, and invalid rows with their input columns and a ``reason``."""
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(
            ~F.coalesce(F.col("change_kind").isin(SET, WITHDRAW), F.lit(False)),
            "unknown_change_kind",
        )
        .when(F.col("issued_at").isNull(), "no_issue_time")
    )
    checked = resolve_keys(revisions, hierarchy, catalog).withColumn("reason", reason)
    invalid = checked.filter(F.col("reason").isNotNull()).select(
        *revisions.columns, "reason"
    )
    return checked.filter(F.col("reason").isNull()), invalid


def get_latest_revisions(valid_revisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently issued revision per region, variable and year, breaking ties by highest id."""
    latest = F.max_by(
        F.struct(*_PAYLOAD_COLUMNS), F.struct("issued_at", "revision_id")
    ).alias("winner")
    grouped = valid_revisions.groupBy(*REVISION_KEY, "region_code", "resolution").agg(
        latest, *aggregates
    )
    return grouped.select("*", "winner.*").drop("winner")


def apply_revisions(staged: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Merge the latest revisions into ``staged``, upserting ``SET`` keys and deleting ``WITHDRAW`` keys."""
    unchanged = join_skewed(
        staged,
        latest_revisions.select(*REVISION_KEY),
        REVISION_KEY,
        "left_anti",
        nullable=["year"],
    )
    upserts = latest_revisions.filter(F.col("change_kind") == SET)
    return unchanged.select(staged.columns).unionByName(upserts.select(staged.columns))
