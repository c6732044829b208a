from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from opsflow.session import build_session
from tests.support import explain_plan, sample_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "opsflow-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(explain_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
