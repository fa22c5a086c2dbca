"""Sessionize revisions into bursts: runs of revisions for one country and variable with no long inactivity gap.

Revisions in the same tumbling window of the gap's length always belong to the same burst, so they are pre-aggregated
per window. This limits skew: a sender that produces a third of all revisions still yields only one row per window to sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscale.functions.codes import extract_country

BURST_KEY = ("country", "var_name")
BURST_SCHEMA = (
    "country string, var_name string, first_received timestamp, last_received timestamp, revisions bigint, "
    "late_revisions bigint"
)


def aggregate_burst_windows(
    revisions: DataFrame, gap: timedelta, late_threshold: timedelta
) -> DataFrame:
    """Aggregate deduplicated ``revisions`` into one burst per country, variable and tumbling window of length ``gap``."""
    received_micros = F.unix_micros("received_at")
    window_start = (received_micros - F.pmod(received_micros, _to_micros(gap))).alias(
        "slot"
    )
    bursts = revisions.groupBy(extract_country(), "var_name", window_start).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("*").alias("revisions"),
        F.count_if(
            received_micros - F.unix_micros("issued_at") > _to_micros(late_threshold)
        ).alias("late_revisions"),
    )
    return bursts.drop("slot")


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge ``bursts`` that overlap or are at most ``gap`` apart."""
    window_spec = Window.partitionBy(*BURST_KEY).orderBy("first_received")
    previous_end = F.max("last_received").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.unix_micros("first_received") - F.unix_micros(
        previous_end
    ) > _to_micros(gap)
    with_burst_ids = bursts.withColumn("starts", is_new_burst).withColumn(
        "burst", F.count_if("starts").over(window_spec)
    )
    merged = with_burst_ids.groupBy(*BURST_KEY, "burst").agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("revisions").alias("revisions"),
        F.sum("late_revisions").alias("late_revisions"),
    )
    return merged.drop("burst")


def _to_micros(duration: timedelta) -> Column:
    return F.lit(duration // timedelta(microseconds=1))
