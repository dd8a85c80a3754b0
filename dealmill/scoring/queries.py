"""Entry points that fit and apply each model on a directory of Parquet feeds.

Scores are written to a table named after the query at ``location`` (a scratch directory by default).
A single-row ``<name>_quality`` table in the same location holds the metrics for the test split.
"""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.models.snapshot import Snapshot
from dealmill.scoring.churn import score_churn
from dealmill.scoring.classifier import ScoringResult
from dealmill.scoring.deals import score_deals
from dealmill.scoring.leads import score_leads
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import TableStore, open_store

_METRICS_SCHEMA = (
    "examples bigint, positives bigint, mean_probability double, area_under_roc double"
)


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Predict each deal's win probability, training on the call, stakeholder and account features of closed deals."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    store = open_store(spark, location)
    with scratch_scope(spark):
        return _publish_scores(
            store,
            "deal_win_model",
            score_deals(snapshot.fct_opportunities, snapshot.as_of),
        )


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Predict each lead's conversion probability from its source and early marketing touches."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    store = open_store(spark, location)
    with scratch_scope(spark):
        result = score_leads(
            *map(snapshot.staged, ("leads", "lead_activities", "campaigns")),
            snapshot.as_of,
        )
        return _publish_scores(store, "lead_conversion_model", result)


def account_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Predict each active account's next-quarter churn probability from its monthly usage."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    store = open_store(spark, location)
    with scratch_scope(spark):
        result = score_churn(
            snapshot.monthly_usage, snapshot.staged("accounts"), snapshot.as_of
        )
        return _publish_scores(store, "account_churn_model", result)


def _publish_scores(
    store: TableStore, model_name: str, result: ScoringResult
) -> DataFrame:
    metrics = literal_table(store.spark, _METRICS_SCHEMA, [astuple(result.quality)])
    tables = {model_name: result.rows, f"{model_name}_quality": metrics}
    return store.publish(
        {table_name: store.write(table_name, df) for table_name, df in tables.items()}
    )[model_name]
