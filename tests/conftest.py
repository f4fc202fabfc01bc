import datetime as dt
import os
import tempfile

import pytest

from valorem.session import build_session
from valorem.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="valorem-test-")
    session = build_session(
        "valorem-tests", master="local[8]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(root_sf001):
    from tests.compare import duck_views
    return duck_views(root_sf001)


@pytest.fixture(scope="session")
def make_root(spark):
    """Write hand-made tables as parquet files in a fresh folder; other tables are empty."""

    def make(tables: dict[str, list[tuple]]) -> str:
        root = tempfile.mkdtemp(prefix="valorem-tables-")
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                os.path.join(root, f"{name}.parquet"))
        return root

    return make


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
