"""Log-transformed, standardised feature vectors for municipalities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.functions.lookups import literal_sql
from regiscale.functions.numeric import literal_vector


@dataclass(frozen=True)
class FeatureScaler:
    """Converts a ``values`` array to features by applying ``ln(1 + max(v, 0))`` and standardising to z-scores.

    Missing values and constant variables, whose standard deviation is stored as 0, are both mapped to 0.
    """

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, num_features: int) -> FeatureScaler:
        """Compute the log-scale mean and standard deviation of the first ``num_features`` elements of ``values``."""
        log_value = _clipped_log1p(F.col("value"))
        stddev_expr = F.when(
            F.min(log_value) < F.max(log_value), F.stddev_pop(log_value)
        ).otherwise(0.0)
        non_null_df = df.select(
            F.posexplode(F.slice("values", 1, num_features)).alias("position", "value")
        ).dropna()
        means = [0.0] * num_features
        deviations = [0.0] * num_features
        for position, mean, stddev in (
            non_null_df.groupBy("position").agg(F.avg(log_value), stddev_expr).collect()
        ):
            means[position], deviations[position] = mean, stddev
        return cls(means, deviations)

    def features(self) -> Column:
        def scale(value: Column, position: Column) -> Column:
            centred = _clipped_log1p(value) - literal_vector(self.means)[position]
            return F.coalesce(
                F.try_divide(centred, literal_vector(self.deviations)[position]),
                F.lit(0.0),
            )

        return F.transform(F.slice("values", 1, len(self.means)), scale).alias(
            "features"
        )


def euclidean_distance_to(point: Sequence[float]) -> Column:
    """Return the Euclidean distance from each row's ``features`` to ``point``."""
    deltas = [
        f"(features[{i}] - {literal_sql(coordinate)})"
        for i, coordinate in enumerate(point)
    ]
    return F.expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.when(value < 0, 0.0).otherwise(value))
