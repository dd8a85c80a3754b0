"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The model is fitted on a bounded sample of labelled texts, and Spark then scores every text in full.
A model is overconfident on its training data, so the thresholds come from a *trial* model fitted with
a quarter of the texts held out. They are calibrated on its scores for all labelled holdout rows.
"""

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from dealmill.functions.columns import named
from dealmill.llm.batches import CHUNK_BYTES, iter_chunk_slices, map_texts
from dealmill.llm.sampling import SampleLimit, balanced_sample, collect_examples
from dealmill.llm.text_cnn import TextCNN, fit_cnn, hash_words
from dealmill.operators.joins import lookup_join
from dealmill.sources.scratch import pin

TRAINING_SAMPLE = SampleLimit(rows=8_000)
DEFAULT_THRESHOLD = 0.3
MIN_CALIBRATION_ROWS = 10
THRESHOLD_STEPS = 100

# Each distinct word is hashed once per chunk, so scoring uses larger chunks than usual.
_SCORING_CHUNK_BYTES = 4 << 20


def score_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score`` (0 to 1), per-language ``threshold`` and ``flagged``.

    The score depends only on the text, and a null text is scored as an empty string. ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1). Labels with a null in either column are ignored, and an id is
    toxic if any of its labels is. Without labels, all scores are low. Null languages and those with too
    few labels use the default threshold. Duplicate rows are preserved, other input columns are
    ignored, and empty input returns no rows.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = pin(
        doc_labels.agg(
            F.max((col("toxic").cast("int") != 0).cast("int")).alias("label")
        )
    )
    scores = toxicity_scores(docs.sparkSession, *fit_toxicity(docs, doc_labels, limit))
    scored = pin(
        docs.select("doc_id", "lang", scores.alias("scores")).select(
            "doc_id", "lang", "scores.*"
        )
    )
    holdout_scores = scored.select(
        "doc_id", "lang", *named(score="trial_score")
    ).dropna(subset="score")
    thresholds = pin(
        calibrate_thresholds(lookup_join(holdout_scores, doc_labels, "doc_id", "inner"))
    )
    with_thresholds = lookup_join(
        scored.drop("trial_score"), thresholds, "lang"
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return with_thresholds.withColumn("flagged", col("score") >= col("threshold"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE
) -> tuple[TextCNN, TextCNN]:
    """Fit the final and trial models on a sample of ``labels`` (``doc_id``, ``label``).

    The sample overrepresents the minority class, so both models are corrected to the class prior of all labels.
    """
    sampled_labels = broadcast(balanced_sample(labels, "doc_id", limit.rows))
    examples = collect_examples(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), limit
    )
    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_numpy()
    hashed_texts = [
        words
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        for words in hash_words(texts[chunk])
    ]
    prior_odds = _smoothed_odds(
        *labels.agg(count_if(col("label") == 1), count("*")).first()
    )

    def fit_subset(train_mask: np.ndarray) -> TextCNN:
        model = fit_cnn(list(compress(hashed_texts, train_mask)), targets[train_mask])
        return model.with_odds_times(
            prior_odds / _smoothed_odds(targets[train_mask].sum(), train_mask.sum())
        )

    return fit_subset(np.ones(len(hashed_texts), bool)), fit_subset(
        ~is_calibration_text(texts)
    )


def toxicity_scores(spark: SparkSession, network: TextCNN, trial: TextCNN) -> Column:
    """Compute ``score`` from ``text``, plus ``trial_score`` for holdout texts. The broadcast models are fixed-size."""
    broadcast_models = spark.sparkContext.broadcast((network, trial))

    def score_texts(texts: pa.Array) -> list[tuple]:
        predict_final, predict_trial = (
            model.probability for model in broadcast_models.value
        )
        pairs = zip(hash_words(texts), is_calibration_text(texts))
        return [
            (predict_final(words), predict_trial(words) if is_holdout else None)
            for words, is_holdout in pairs
        ]

    return map_texts(
        spark,
        score_texts,
        "score double, trial_score double",
        chunk_bytes=_SCORING_CHUNK_BYTES,
    )


def is_calibration_text(texts: pa.Array) -> np.ndarray:
    """Return a mask of the 25% of texts held out from the trial model. Duplicate texts fall in the same split."""
    return np.array([zlib.crc32(text.as_buffer()) % 4 == 0 for text in texts], bool)


def calibrate_thresholds(
    scored: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximizes F1 against ``label`` for each ``lang``, in steps of 0.01.

    Ties go to the threshold closest to the default. A language needs at least ``min_rows`` rows of each label.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_toxic = col("label") == 1
    is_flagged = col("step") >= col("cut")
    f1 = try_divide(
        2 * count_where(is_toxic & is_flagged),
        count_where(is_toxic) + count_where(is_flagged),
    )
    metrics = candidates.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(*named(f1=f1, support=least(count_where(is_toxic), count_where(~is_toxic))))
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = metrics.filter(col("support") >= min_rows)
    return eligible.groupBy("lang").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def _smoothed_odds(toxic_rows: int, rows: int) -> float:
    return (toxic_rows + 1) / (rows - toxic_rows + 1)
