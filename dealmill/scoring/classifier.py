"""Spark ML logistic regression for any DataFrame of examples with ``split`` and ``label`` columns."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    signum,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows
from dealmill.sources.scratch import pin

log = logging.getLogger(__name__)

# Categorical features are hashed into a sparse vector. This many buckets per distinct value keeps collisions rare.
_HASH_BUCKETS_PER_VALUE = 64
_MAX_HASH_BUCKETS = 1 << 22
# L2 regularization strength in equivalent training examples, so its effect shrinks as the training set grows.
_REGULARIZATION_EXAMPLES = 20
_MAX_ITERATIONS = 30
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics for the test split. A metric is None when it is undefined for that split."""

    examples: int
    positives: int
    mean_probability: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """Scored examples, holdout metrics, and the intercept and numeric feature coefficients in log odds."""

    rows: DataFrame
    quality: HoldoutMetrics
    intercept: float
    weights: Mapping[str, float]


def log_scale_features(*columns: str) -> dict[str, Column]:
    """Apply a signed log1p transform to count or amount columns so that outliers don't dominate."""
    return {f"log_{name}": signum(name) * log1p(F.abs(name)) for name in columns}


def fit_and_score(
    examples: DataFrame,
    keep: Sequence[str],
    numbers: Mapping[str, Column],
    categories: Sequence[str],
    probability: str,
) -> ScoringResult:
    """Fit a logistic regression on the ``train`` split and predict a probability for every example.

    Categorical values have no minimum frequency. Null numeric features are imputed with the training mean.
    If the training split lacks either class, every example gets the Laplace-smoothed positive rate.

    Args:
        keep: Columns to return alongside the probability. Must include ``split`` and ``label``.
        numbers: Numeric feature expressions, keyed by name.
        categories: String columns to use as categorical features.
    """
    prepared = pin(examples.select(*keep, *named(**numbers), *categories))
    is_training = col("split") == "train"
    cardinality_expr = sum(map(approx_count_distinct, categories), lit(1))
    train_stats = prepared.filter(is_training).agg(
        count_rows(), count_if("label"), cardinality_expr, *map(avg, numbers)
    )
    train_size, positives, cardinality, *means = train_stats.first()
    if 0 < positives < train_size:
        imputed_cols = {
            name: coalesce(name, lit(mean or 0.0)) for name, mean in zip(numbers, means)
        }
        assembled = _assemble_features(
            prepared.withColumns(imputed_cols),
            list(numbers),
            list(categories),
            cardinality,
        )
        estimator = LogisticRegression(
            maxIter=_MAX_ITERATIONS,
            regParam=_REGULARIZATION_EXAMPLES / train_size,
            tol=1e-4,
        )
        model = estimator.fit(
            assembled.filter(is_training).select(
                "features", col("label").cast("double")
            )
        )
        intercept = model.intercept
        weights = dict(zip(numbers, model.coefficients.toArray().tolist()))
        predictions = model.transform(assembled).select(
            *keep, vector_to_array(col("probability"))[1].alias(probability)
        )
    else:
        intercept = math.log((positives + 1) / (train_size - positives + 1))
        weights = {}
        predictions = prepared.select(
            *keep, lit((positives + 1) / (train_size + 2)).alias(probability)
        )

    metrics = evaluate_holdout(predictions.filter(col("split") == "test"), probability)
    log.info("%s, fitted on %d examples: %s", probability, train_size, metrics)
    return ScoringResult(predictions, metrics, intercept, weights)


def evaluate_holdout(predictions: DataFrame, probability: str) -> HoldoutMetrics:
    """Compute metrics for labelled predictions, using a fine-grained probability histogram to avoid a global sort."""
    measures = named(
        true=count_if("label"), false=count_if(~col("label")), total=F.sum(probability)
    )
    bins = sorted(
        predictions.groupBy(floor(col(probability) * _SCORE_BINS))
        .agg(*measures)
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for score_bin in bins:
        concordant_pairs += score_bin.true * (negatives + score_bin.false / 2)
        positives = positives + score_bin.true
        negatives = negatives + score_bin.false
    holdout_size = positives + negatives
    return HoldoutMetrics(
        examples=holdout_size,
        positives=positives,
        mean_probability=(
            sum(score_bin.total for score_bin in bins) / holdout_size
            if holdout_size
            else None
        ),
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    )


def _assemble_features(
    examples: DataFrame, numbers: list[str], categories: list[str], cardinality: int
) -> DataFrame:
    """Add the ``features`` vector: numeric features, then hash buckets sized for the approximate ``cardinality``."""
    num_buckets = min(
        1 << (cardinality * _HASH_BUCKETS_PER_VALUE).bit_length(), _MAX_HASH_BUCKETS
    )
    hashed = FeatureHasher(
        numFeatures=num_buckets, inputCols=categories, outputCol="slots"
    ).transform(examples)
    # VectorAssembler adds column metadata for every hash bucket. Clear it to avoid bloating downstream query plans.
    assembled = VectorAssembler(
        inputCols=[*numbers, "slots"], outputCol="features"
    ).transform(hashed)
    return assembled.withMetadata("features", {})
