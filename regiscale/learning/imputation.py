"""Impute a municipal variable from the other variables using out-of-fold predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regiscale.concurrency import run_concurrently
from regiscale.functions.numeric import dot_product, literal_vector
from regiscale.learning.least_squares import (
    NUM_FOLDS,
    Moments,
    assign_fold,
    compute_moments_by_key,
)

# Ridge penalty in pseudo-observations, so it regularises small samples and has little effect on large ones.
PRIOR_OBSERVATIONS = 10


def predict_out_of_fold(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``predicted`` to rows with ``region_code``, standardised ``features`` and a nullable ``observed``.

    Regions are hashed into folds, and each fold is predicted by a ridge regression trained on the other folds. Errors
    on observed values are therefore out of sample, and a region's own value never leaks into its prediction. Per-fold
    moments are additive, so a single pass over the data trains all the models.

    If all observed values fall into one fold, the observed region with the smallest code is moved to the next fold.
    A single observed value is used as the prediction for every row. With no observed values, the prediction is null.
    """
    folds_df = df.select("*", assign_fold()).withColumn(
        "features", F.array_append("features", 1.0)
    )
    moments, fold_stats = _compute_fold_stats(folds_df, num_features)
    if len(fold_stats) == 1 and fold_stats[0].size > 1:
        fold_offset = (F.col("region_code") == fold_stats[0].first_code).cast("int")
        folds_df = folds_df.withColumn(
            "fold", (F.col("fold") + fold_offset) % NUM_FOLDS
        )
        moments, fold_stats = _compute_fold_stats(folds_df, num_features)
    predictions = (
        F.when(F.col("fold") == fold, _fit_excluding_fold(fold, moments, fold_stats))
        for fold in range(NUM_FOLDS)
    )
    return folds_df.withColumn("predicted", F.coalesce(*predictions)).drop(
        "fold", "features"
    )


def compute_holdout_rmse(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the RMSE on the observed regions, along with the baseline RMSE of always predicting their mean."""
    metrics_df = predictions_df.selectExpr(
        "count(observed) AS municipalities",
        "sqrt(avg(pow(predicted - observed, 2))) AS root_mean_squared_error",
        "stddev_pop(observed) AS standard_deviation",
    )
    return metrics_df.first().asDict()


def _compute_fold_stats(
    folds_df: DataFrame, num_features: int
) -> tuple[dict[int, Moments], list[Row]]:
    labelled_df = folds_df.dropna(subset="observed").withColumnRenamed(
        "observed", "value"
    )
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS size",
        "min(region_code) AS first_code",
    )
    stats_df = labelled_df.groupBy("fold").agg(*map(F.expr, agg_exprs))
    return tuple(
        run_concurrently(
            folds_df.sparkSession,
            [
                lambda: compute_moments_by_key("fold", labelled_df, num_features + 1),
                stats_df.collect,
            ],
        )
    )


def _fit_excluding_fold(
    fold: int, moments: dict[int, Moments], fold_stats: list[Row]
) -> Column:
    """Fit a model with ``fold`` held out and return its prediction, clipped to the range of the training labels."""
    train_stats = [stats for stats in fold_stats if stats.fold != fold]
    if not train_stats:
        return F.lit(fold_stats[0].low if fold_stats else None).cast("double")
    gram = sum(moments[stats.fold].products for stats in train_stats)
    # The last feature is the constant intercept term, which is not penalised.
    penalty = np.diag([*[PRIOR_OBSERVATIONS] * (len(gram) - 2), 0])
    prediction = dot_product(
        "features",
        literal_vector(np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])),
    )
    min_label = min(stats.low for stats in train_stats)
    max_label = max(stats.high for stats in train_stats)
    return F.least(F.greatest(prediction, F.lit(min_label)), F.lit(max_label))
