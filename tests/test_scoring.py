import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from dealmill.plain_sql import statement
from dealmill.scoring import queries
from dealmill.scoring.churn import active_quarters
from dealmill.scoring.classifier import fit_and_score
from dealmill.sources.store import TableStore
from tests.rows import events
from tests.support import assert_matches_sql, make_df, name_of, make_snapshot, values

# Per model: the reference SQL for all columns except the probability, and the minimum ROC AUC.
EXPECTATIONS = {
    queries.deal_win_model: ("deal_examples", 0.70),
    queries.lead_conversion_model: ("lead_examples", 0.62),
    queries.account_churn_model: ("churn_examples", 0.70),
}
EXAMPLE_SCHEMA = "id bigint, split string, label boolean, size double, kind string"


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    return float(
        (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2
    )


def score(spark, rows: list[tuple]):
    examples = make_df(spark, EXAMPLE_SCHEMA, rows)
    return fit_and_score(
        examples, ["id", "split", "label"], {"bulk": col("size")}, ["kind"], "chance"
    )


@pytest.mark.parametrize("query", EXPECTATIONS, ids=name_of)
@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_every_example_has_split_label_and_probability(spark, datasets, dataset, query):
    scored_df = query(spark, datasets[dataset])
    probability_col = scored_df.columns[-1]
    assert_matches_sql(
        scored_df.drop(probability_col),
        statement(EXPECTATIONS[query][0]),
        datasets[dataset],
    )
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, probability_col)
    )


@pytest.mark.parametrize("query", EXPECTATIONS, ids=name_of)
@pytest.mark.parametrize("dataset", ["typical", "large"])
def test_holdout_predictions_meet_auc_and_calibration_thresholds(
    spark, datasets, dataset, query, tmp_path
):
    scored_df = query(spark, datasets[dataset], location=str(tmp_path)).filter(
        "split = 'test'"
    )
    labels, scores = map(
        np.array, zip(*values(scored_df, "label", scored_df.columns[-1]))
    )
    assert area_under_roc(labels, scores) >= EXPECTATIONS[query][1]
    assert abs(scores.mean() - labels.mean()) <= 0.12
    (reported_metrics,) = values(
        TableStore(spark, str(tmp_path)).latest()[f"{name_of(query)}_quality"]
    )
    expected_metrics = (
        len(labels),
        labels.sum(),
        scores.mean(),
        area_under_roc(labels, scores),
    )
    assert reported_metrics == pytest.approx(expected_metrics, abs=1e-3)


def test_model_is_fit_on_training_split_only(spark):
    rng = random.Random(6)
    sizes = [rng.random() for _ in range(300)]
    train_rows = [
        (n, "train", rng.random() < size, size, "ab"[n % 2])
        for n, size in enumerate(sizes)
    ]
    test_rows = [
        (1000 + n, "test", rng.random() < size, size, "unseen")
        for n, size in enumerate(sizes)
    ]
    baseline = score(spark, train_rows)
    result = score(spark, [*train_rows, *test_rows, (-1, "score", None, None, None)])
    assert result.weights == pytest.approx(baseline.weights, abs=1e-6)
    assert (
        result.weights["bulk"] > 1
        and result.rows.dropna(subset="chance").count() == 601
    )

    labels, scores = map(
        np.array, zip(*values(result.rows.filter("split = 'test'"), "label", "chance"))
    )
    expected = (300, labels.sum(), scores.mean(), area_under_roc(labels, scores))
    assert astuple(result.quality) == pytest.approx(expected, abs=1e-3)


def test_single_class_training_predicts_smoothed_base_rate(spark):
    result = score(spark, [(n, "train", False, 1.0, None) for n in range(3)])
    assert values(result.rows, "chance") == pytest.approx([0.2] * 3)
    assert result.quality.area_under_roc is None


def test_model_learns_from_rare_values_of_high_cardinality_feature(spark):
    common = [(f"common {n % 100}", n // 100 % 2 == 0) for n in range(3000)]
    rare = [(f"rare {n % 200}", n % 2 == 0) for n in range(2000)]
    examples = [("train", *example) for example in common + rare] + [
        ("test", *example) for example in rare[:200]
    ]
    result = score(
        spark,
        [
            (n, split, label, 1.0, kind)
            for n, (split, kind, label) in enumerate(examples)
        ],
    )
    assert result.quality.area_under_roc > 0.99


def test_inactive_quarter_counts_as_zero_events(spark):
    usage = make_snapshot(
        spark, product_events=events(1, 1, 5) + events(1, 4, 6) + events(1, 10, 7)
    ).monthly_usage
    assert values(active_quarters(usage), "recent_events", "prior_events") == [
        (5, 0),
        (6, 5),
        (7, 0),
    ]
