"""Expose warehouse tables to other sessions and external tools under stable names and paths."""

from dataclasses import astuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split

from dealmill.errors import JobError
from dealmill.functions.columns import identifier, named
from dealmill.operators.joins import union_all
from dealmill.plans.journal import Journal
from dealmill.plans.warehouse import LAYERS, Warehouse
from dealmill.search.catalog import discover_columns, get_searchable_values
from dealmill.sources.audit import table_sizes
from dealmill.sources.literals import literal_table
from dealmill.sources.sql_names import catalog_lock, view_names
from dealmill.sources.store import Release

SEARCHABLE_LAYERS = ("marts", "staging")

# Pre-aggregate calls by deal, the bucketing column, so that the join to deals needs no shuffle.
CALLS_AND_USAGE_SQL = """
WITH deal_months AS (
    SELECT opp_id, account_id, trunc(date(call_date), 'month') AS month, count(*) AS calls
    FROM marts.fct_calls
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), attention AS (
    SELECT called.account_id, month, sum(calls) AS calls, count(opp_id) AS deals_called,
        sum(amount) FILTER (WHERE is_won) AS won_amount
    FROM deal_months AS called LEFT JOIN marts.fct_opportunities USING (opp_id)
    GROUP BY ALL
), usage AS (
    SELECT account_id, usage_month AS month, total_events, active_users
    FROM marts.fct_product_usage
    WHERE account_id IS NOT NULL
)
SELECT
    account_id, month, name AS account_name,
    zeroifnull(calls) AS calls, zeroifnull(deals_called) AS deals_called, zeroifnull(won_amount) AS won_amount,
    zeroifnull(total_events) AS total_events, zeroifnull(active_users) AS active_users
FROM attention FULL JOIN usage USING (account_id, month) LEFT JOIN staging.stg_accounts USING (account_id)
"""


def publish_mart_folders(warehouse: Warehouse) -> Release:
    """Copy each mart to ``<warehouse>/published/<mart>``, skipping copies that are up to date.

    After the first call, every refresh and merge also updates the copies.
    """
    marts = warehouse.marts.published()
    store = warehouse.published
    current_folders = {name: marts.tables[name].parts[-1].folder for name in marts}
    copied_folders = store.latest().notes.get("copied", {})
    stale_marts = [
        name
        for name in marts
        if copied_folders.get(name) != current_folders[name]
        or not store.folder.has(name)
    ]
    written_tables = Journal().write_tables("published", store, stale_marts, marts.get)
    return store.publish(
        written_tables, {"marts_release": marts.number, "copied": current_folders}
    )


def expose_marts(warehouse: Warehouse) -> None:
    """Update the marts' catalog entries, and their published folders if any, after the marts change."""
    warehouse.update_layer("marts")
    if warehouse.published.latest().number:
        publish_mart_folders(warehouse)


def query_warehouse(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse at ``location``, with tables referenced as ``layer.table``.

    The result is bound to the current table versions, regardless of what is published or opened later.
    Non-query statements raise ``JobError`` because they could have side effects.
    """
    statement = statement.strip().removesuffix(";")
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException as error:
        raise JobError(f"this is no query: {error}") from error
    with catalog_lock:
        Warehouse(spark, location).register_layers()
        return spark.sql(statement)


def get_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """All that the catalog then lists, by names like ``raw.accounts``, ``staging.stg_calls`` and ``marts.dim_reps``."""
    spark = warehouse.spark
    with catalog_lock:
        warehouse.register_layers()
        views = [(layer, name) for layer in LAYERS for name in view_names(spark, layer)]
        return {
            f"{layer}.{name}": spark.table(f"{layer}.{identifier(name)}")
            for layer, name in views
        }


def describe_relations(warehouse: Warehouse) -> DataFrame:
    """Return the position and type of each column in each relation, with the relation's row count."""
    relations = get_relations(warehouse)
    columns = [
        (name, column, position, data_type)
        for name, table in relations.items()
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    metadata_df = literal_table(warehouse.spark, schema, columns).join(
        table_sizes(relations), "table_name"
    )
    name_parts = split("table_name", r"\.", 2)
    name_columns = named(layer=name_parts[0], table_name=name_parts[1])
    return metadata_df.select(
        *name_columns, "column_name", "position", "data_type", "row_count"
    )


def profile_searchable_columns(warehouse: Warehouse) -> DataFrame:
    """Profile every mart and staging column in the catalog that has a search role.

    Reports ``filled_rows``, case-insensitive ``distinct_values``, and ``largest_tie``: the row count
    of the most frequent value, which indicates the column's worst-case selectivity.
    """
    relations = get_relations(warehouse)
    aggregations = {
        "filled_rows": F.sum("row_count"),
        "distinct_values": count("*"),
        "largest_tie": F.max("row_count"),
    }
    schema = "table_name string, column_name string, position int, data_type string, role string"

    def profile_layer(layer: str) -> DataFrame:
        tables = {
            name.partition(".")[2]: table
            for name, table in relations.items()
            if name.startswith(f"{layer}.")
        }
        columns_df = literal_table(
            warehouse.spark,
            schema,
            [astuple(column) for column in discover_columns(tables) if column.role],
        )
        stats_df = (
            get_searchable_values(tables)
            .groupBy("table_name", "column_name")
            .agg(*named(**aggregations))
        )
        return columns_df.join(stats_df, ["table_name", "column_name"], "left").select(
            lit(layer).alias("layer"), "*"
        )

    warehouse.marts.published()
    return union_all(map(profile_layer, SEARCHABLE_LAYERS)).fillna(
        0, list(aggregations)
    )
