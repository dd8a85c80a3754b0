import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealmill.concurrency import map_concurrently
from dealmill.functions.dates import AS_OF_ENV_VAR
from dealmill.plain_sql import statement
from dealmill.session import build_session
from tests.datasets import write_edge_case_copy, write_empty_copy
from tests.support import AS_OF, assert_matches_sql, name_of

DATASET_VARIANTS = ("typical", "awkward", "empty")


@pytest.fixture(autouse=True)
def fixed_snapshot_time(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setenv(AS_OF_ENV_VAR, AS_OF.isoformat())


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time, since results must not depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tests run many short queries, where the JVM's optimizing compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return Parquet feed directories by name: three scale factors, an edge-case copy and an empty copy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_copy(data_root / "sf0.001", edge_case_dir)
    write_empty_copy(data_root / "sf0.001", empty_dir)
    source_dirs = {
        "tiny": data_root / "sf0.001",
        "typical": data_root / "sf0.01",
        "large": data_root / "sf0.1",
    }
    return {
        name: str(path)
        for name, path in {
            **source_dirs,
            "awkward": edge_case_dir,
            "empty": empty_dir,
        }.items()
    }


@pytest.fixture
def on_each_dataset(
    spark: SparkSession, datasets: dict[str, str]
) -> Callable[[Callable[[str], None]], None]:
    """Run a check on the typical, edge-case and empty data directories, concurrently to save time."""

    def run(check: Callable[[str], None]) -> None:
        def check_variant(name: str) -> None:
            try:
                check(datasets[name])
            except Exception as error:
                error.add_note(f"on the {name} feeds")
                raise

        map_concurrently(spark, check_variant, DATASET_VARIANTS)

    return run


@pytest.fixture
def check_against_sql(
    spark: SparkSession, on_each_dataset: Callable
) -> Callable[..., None]:
    """Compare a query with the SQL statement of the same name on each dataset."""

    def compare(query: Callable, ordered: bool = False, sql: str | None = None) -> None:
        reference_sql = sql or statement(name_of(query))
        on_each_dataset(
            lambda data_dir: assert_matches_sql(
                query(spark, data_dir), reference_sql, data_dir, ordered
            )
        )

    return compare


@pytest.fixture(params=DATASET_VARIANTS)
def data_dir(request: pytest.FixtureRequest, datasets: dict[str, str]) -> str:
    return datasets[request.param]
