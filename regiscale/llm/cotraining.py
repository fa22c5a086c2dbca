"""Semi-supervised quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses a page's content (its tokens). The other uses only its metadata (source, language, size and layout).
In each round, both score the unlabelled documents, and each is retrained with the other's high-confidence
pseudo-labels. Finally, both are calibrated on held-out labels and their outputs are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.corpus import bounded_sample, deterministic_uniform, store
from regiscale.llm.page_features import NUM_FEATURES, VIEW_NAMES, unpack_vectors
from regiscale.sources.scratch import release

_MINIBATCH_SIZE = 128
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labels`` labelled documents are used, with ``calibration_share`` of them held out for calibration.
    In round ``r``, each view contributes about ``r * labels_per_round`` pseudo-labels, stratified to match the labelled
    class distribution and sampled from all documents whose predicted class probability is at least ``confidence``. Each
    classifier is a logistic regression, fitted on this bounded sample in its own task for ``steps`` mini-batches.
    """

    max_labels: int = 20_000
    calibration_share: float = 0.25
    rounds: int = 2
    labels_per_round: int = 3000
    confidence: float = 0.9
    steps: int = 800


@dataclass(frozen=True)
class QualityModel:
    """Per-view feature ``weights`` and ``calibrations``, the slope and intercept that map a margin to log-odds.

    ``pseudo_labels`` holds the number of pseudo-labels exchanged in each round.
    """

    weights: Mapping[str, np.ndarray]
    calibrations: Mapping[str, tuple[float, float]]
    pseudo_labels: tuple[int, ...] = ()


def cotrain(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on the output of ``page_features.build_feature_views`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels, labels for unknown documents and conflicting labels are ignored. If the training split does not contain
    both classes, the model predicts the smoothed positive rate for every document, or 0.5 if there are no labels.
    """
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels_df = store(
        valid_labels_df.filter(F.col("label").isin(0, 1)).join(
            views.select("doc_id").distinct(), "doc_id"
        )
    )
    sample_df = F.broadcast(store(bounded_sample(valid_labels_df, config.max_labels)))
    labelled_df = _deduplicate_by(views.join(sample_df, "doc_id"), ["doc_id", "label"])
    unlabelled_df = views.join(sample_df, "doc_id", "left_anti")
    is_holdout = (
        deterministic_uniform("doc_id", F.lit("calibration")) < config.calibration_share
    )
    train_df = labelled_df.filter(~is_holdout).withColumn(
        "pupil", F.explode(F.lit(list(VIEW_NAMES)))
    )
    label_stats = (
        F.avg(F.when(~is_holdout, F.col("label"))),
        F.count_if(F.col("label") == 1),
        F.count("*"),
    )
    positive_rate, num_positive, num_labelled = labelled_df.select(*label_stats).first()
    if positive_rate in (None, 0, 1):
        prior = float(np.log((num_positive + 1) / (num_labelled - num_positive + 1)))
        return QualityModel(
            dict.fromkeys(VIEW_NAMES, np.zeros(NUM_FEATURES)),
            dict.fromkeys(VIEW_NAMES, (0.0, prior)),
        )

    weights = _fit_views(train_df, config.steps)
    pseudo_label_counts = []
    for round_number in range(1, config.rounds + 1):
        quota = round_number * config.labels_per_round
        pseudo_labels_df = _select_pseudo_labels(
            _with_margins(unlabelled_df, weights),
            config.confidence,
            quota,
            positive_rate,
        )
        weights = _fit_views(train_df.unionByName(pseudo_labels_df), config.steps)
        pseudo_label_counts.append(pseudo_labels_df.count())
        release(pseudo_labels_df)

    holdout = (
        _with_margins(labelled_df.filter(is_holdout), weights)
        .drop(*VIEW_NAMES)
        .toArrow()
        .sort_by("doc_id")
    )
    holdout_labels = holdout["label"].to_numpy()
    calibrations = {
        view: fit_platt_scaling(holdout[f"{view}_margin"].to_numpy(), holdout_labels)
        for view in VIEW_NAMES
    }
    release(valid_labels_df, labelled_df)
    return QualityModel(weights, calibrations, tuple(pseudo_label_counts))


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, overall and per-view quality probabilities, and ``kept`` (score >= ``threshold``)."""
    logits = {
        view: slope * F.col(f"{view}_margin") + intercept
        for view, (slope, intercept) in model.calibrations.items()
    }
    score = _sigmoid(sum(logits.values()) / len(logits))
    return _with_margins(views, model.weights).select(
        "doc_id",
        score.alias("quality_score"),
        (score >= threshold).alias("kept"),
        *(_sigmoid(logits[view]).alias(f"{view}_score") for view in VIEW_NAMES),
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map ``margins`` to log-odds (Platt, 1999), regularized towards the identity."""
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])

    def loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum((candidate - prior) ** 2) / 2
        )

    params, improvement = prior, np.inf
    while improvement > 1e-9:
        probabilities = np.exp(-np.logaddexp(0, -inputs @ params))
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        newton_step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + params - prior
        )
        best_params = min(
            (params - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
        params, improvement = best_params, loss(params) - loss(best_params)
    return float(params[0]), float(params[1])


def _deduplicate_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` so that a duplicated ID counts only once in a sample."""
    return store(
        df.groupBy(*keys)
        .agg(F.min(F.struct(*VIEW_NAMES)).alias("views"))
        .select(*keys, "views.*")
    )


def _fit_views(train_df: DataFrame, steps: int) -> dict[str, np.ndarray]:
    """Fit each view's weights on the rows whose ``pupil`` column names that view."""

    def fit_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        minibatches = (
            pa.Table.from_batches(record_batches)
            .sort_by("lot")
            .combine_chunks()
            .to_batches(_MINIBATCH_SIZE)
        )
        weights = np.zeros(NUM_FEATURES)
        squared_gradient_sums = np.full(NUM_FEATURES, 0.1)
        for step in range(steps):
            batch = minibatches[step % len(minibatches)]
            row_indices, features, values = unpack_vectors(batch["vector"])
            margins = np.bincount(row_indices, weights[features] * values, len(batch))
            residuals = batch["label"].to_numpy() - (1 + np.tanh(margins / 2)) / 2
            gradient = np.bincount(
                features, residuals[row_indices] * values, NUM_FEATURES
            )[features]
            squared_gradient_sums[features] += gradient**2
            weights[features] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[features])
            )
        yield pa.record_batch(
            {"view": minibatches[0]["pupil"][:1], "weights": [weights.tobytes()]}
        )

    view_index = (
        F.array_position(F.lit(list(VIEW_NAMES)), F.col("pupil")).cast("int") - 1
    )
    examples_df = train_df.select(
        "pupil",
        "label",
        deterministic_uniform("doc_id").alias("lot"),
        F.array(*VIEW_NAMES)[view_index].alias("vector"),
    )
    weights_df = examples_df.repartitionById(len(VIEW_NAMES), view_index).mapInArrow(
        fit_partition, "view string, weights binary"
    )
    return {view: np.frombuffer(weights) for view, weights in weights_df.collect()}


def _with_margins(views: DataFrame, weights: Mapping[str, np.ndarray]) -> DataFrame:
    def margin_column(view: str) -> Column:
        def compute_margins(
            vectors: pa.Array, view_weights: np.ndarray = weights[view]
        ) -> pa.Array:
            row_indices, features, values = unpack_vectors(vectors)
            return pa.array(
                np.bincount(row_indices, view_weights[features] * values, len(vectors))
            )

        return batches.make_text_udf(compute_margins, "double")(view)

    return views.withColumns(
        {f"{view}_margin": margin_column(view) for view in VIEW_NAMES}
    )


def _select_pseudo_labels(
    scored_df: DataFrame, confidence: float, quota: int, positive_rate: float
) -> DataFrame:
    """Sample documents that one view labels confidently, unless the student view (``pupil``) confidently disagrees."""
    min_margin = float(np.log(confidence / (1 - confidence)))

    def pseudo_label(teacher: str, student: str) -> Column:
        teacher_margin = F.col(f"{teacher}_margin")
        student_margin = F.col(f"{student}_margin")
        candidate = F.struct(
            F.lit(student).alias("pupil"),
            (teacher_margin > 0).cast("double").alias("label"),
        )
        return F.when(
            (F.abs(teacher_margin) >= min_margin)
            & (student_margin * F.signum(teacher_margin) > -min_margin),
            candidate,
        )

    candidates_df = scored_df.select(
        "doc_id",
        *VIEW_NAMES,
        F.inline(
            F.array_compact(
                F.array(pseudo_label(*VIEW_NAMES), pseudo_label(*VIEW_NAMES[::-1]))
            )
        ),
    )
    sample_rate = F.lit(0.0)
    for student, label, count in (
        candidates_df.groupBy("pupil", "label").count().collect()
    ):
        target_count = quota * (positive_rate if label else 1 - positive_rate)
        sample_rate = F.when(
            (F.col("pupil") == student) & (F.col("label") == label),
            target_count / count,
        ).otherwise(sample_rate)
    return _deduplicate_by(
        candidates_df.filter(deterministic_uniform("doc_id", "pupil") < sample_rate),
        ["doc_id", "pupil", "label"],
    )


def _sigmoid(logit: Column) -> Column:
    return (1 + F.tanh(logit / 2)) / 2
