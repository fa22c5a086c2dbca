"""A model of municipal shares, trained only on regional totals.

The model is linear with no intercept, so coefficients fitted on regional sums also apply to individual municipalities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.functions.numeric import dot_product, allocate_by_weight, literal_vector
from regiscale.learning.least_squares import compute_moments_by_key
from regiscale.operators.hierarchy import Hierarchy
from regiscale.sources.files import AtomicPath


@dataclass(frozen=True)
class ShareModel:
    """Linear model with one coefficient per variable. ``stand_ins`` holds the values used to impute missing data."""

    variables: Sequence[str]
    stand_ins: Sequence[float]
    coefficients: Sequence[float]

    @classmethod
    def fit(
        cls,
        municipalities_df: DataFrame,
        totals_df: DataFrame,
        variables: Sequence[str],
    ) -> ShareModel:
        """Fit the model on each municipality's ``values`` array and the ``total`` of each ``parent_code``."""
        indices = range(len(variables))
        means = municipalities_df.agg(
            F.count("*"), *(F.avg(F.col("values")[k]) for k in indices)
        ).first()[1:]
        fill_values = [mean or 0.0 for mean in means]
        sums = (
            F.array(*(F.sum(F.col("features")[k]) for k in indices))
            .cast("array<double>")
            .alias("features")
        )
        features_df = municipalities_df.withColumn(
            "features", _build_imputed_features(fill_values)
        )
        regions_df = features_df.groupBy("parent_code").agg(F.count("*"), sums)
        train_df = regions_df.join(totals_df, "parent_code").selectExpr(
            "0 AS target", "features", "total AS value"
        )
        # Variance grows with the total, as for count data. Without this weight the capital would dominate the fit.
        moments = compute_moments_by_key(
            "target", train_df, len(variables), weight=1 / (1 + F.col("value"))
        ).get(0)
        return cls(
            list(variables),
            fill_values,
            moments.fit().tolist() if moments else [0.0] * len(variables),
        )

    @classmethod
    def load(cls, path: AtomicPath) -> ShareModel:
        return cls(**path.read_json())

    def save(self, path: AtomicPath) -> None:
        path.write_json(asdict(self))

    def split(
        self, municipalities_df: DataFrame, totals_df: DataFrame, hierarchy: Hierarchy
    ) -> DataFrame:
        """Add each municipality's allocation of the ``total`` as ``estimate``, and ``equal_part`` as a baseline."""
        features_df = municipalities_df.withColumn(
            "features", _build_imputed_features(self.stand_ins)
        )
        score = dot_product("features", literal_vector(self.coefficients))
        scored_df = features_df.withColumn("score", score).drop("values", "features")
        sums_df = scored_df.groupBy("parent_code").agg(
            F.sum("score").alias("total_score"), F.count("*").alias("receivers")
        )
        total = F.col("total")
        num_receivers = F.col("receivers")
        estimate = allocate_by_weight(
            total, F.col("score"), F.col("total_score"), num_receivers
        )
        columns = {"estimate": estimate, "equal_part": total / num_receivers}
        return hierarchy.join_parents(
            scored_df, sums_df.join(totals_df, "parent_code"), ["parent_code"]
        ).withColumns(columns)


def _build_imputed_features(fill_values: Sequence[float]) -> Column:
    imputed = (
        F.coalesce(F.col("values")[k], F.lit(fill_value))
        for k, fill_value in enumerate(fill_values)
    )
    return F.array(*(F.greatest(value, F.lit(0.0)) for value in imputed)).cast(
        "array<double>"
    )
