"""Integer apportionment of counts using the largest remainder method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.functions.numeric import non_negative
from regiscale.model import LAU
from regiscale.operators.hierarchy import (
    PARENT_KEY,
    Hierarchy,
    with_self_as_parent,
    explode_ancestors,
)
from regiscale.operators.ordering import with_positions

# Wide enough for any 64-bit count, and the product of two such values is still exact.
_EXACT_DECIMAL_TYPE = "decimal(19,0)"


def apportion(
    totals: DataFrame, weights: DataFrame, hierarchy: Hierarchy, levels: Sequence[str]
) -> DataFrame:
    """Give each municipality an integer ``amount`` of each ancestor's total, so the amounts sum exactly to that total.

    ``totals`` has one located value per region of ``levels``, variable and year, and ``weights`` one per municipality;
    both are truncated to integers. Each municipality gets the integer part of its quota, and leftover units go to the
    largest remainders, with ties broken by lowest region code. If all weights are 0, the total is split equally.
    """
    weight = (
        non_negative("value").cast("long").cast(_EXACT_DECIMAL_TYPE).alias("weight")
    )
    municipalities = hierarchy.at(LAU).join(
        weights.select("region_id", "value"), "region_id", "left"
    )
    receivers = explode_ancestors(
        municipalities.select("region_code", "resolution", weight), levels
    )
    parent_weights = receivers.groupBy(*PARENT_KEY).agg(
        F.sum("weight").alias("total_weight"), F.count("*").alias("receivers")
    )
    source_key = [*PARENT_KEY, "var_detail_id", "year"]
    sources = with_self_as_parent(totals.dropna(subset="value")).select(
        *source_key, F.col("value").cast("long").alias("total")
    )

    is_equal_split = F.col("total_weight") == 0
    numerator = F.abs(F.col("total").cast(_EXACT_DECIMAL_TYPE)) * F.when(
        is_equal_split, 1
    ).otherwise(F.col("weight"))
    denominator = F.when(is_equal_split, F.col("receivers")).otherwise(
        F.col("total_weight")
    )
    pairs = hierarchy.fan_out(
        sources.join(parent_weights, list(PARENT_KEY)), receivers, PARENT_KEY, [LAU]
    )
    quotient = F.call_function("div", numerator, denominator).alias("whole")
    remainder = (numerator % denominator).alias("rest")
    quotas = pairs.select(*source_key, "region_code", "total", quotient, remainder)

    ranked = with_positions(
        quotas, source_key, [F.desc("rest"), "region_code"], summed="whole"
    )
    gets_extra_unit = F.col("before") < F.abs("total") - F.col("group_sum")
    amount = (F.col("whole") + gets_extra_unit.cast("long")) * F.signum("total").cast(
        "long"
    )
    return ranked.select("region_code", "var_detail_id", "year", amount.alias("amount"))
