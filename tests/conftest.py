from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from keystride.crawl.store import CrawlStore
from keystride.plans.buckets import MIN_BUCKET_ROWS_CONF
from keystride.session import build_session
from tests import awkward_tables
from tests.support import (
    PRODUCTION_CONF,
    NO_BROADCAST_CONF,
    override_conf,
    get_sample_data_dir,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with codegen and AQE disabled, since their overhead dominates on tiny tables."""
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            # Force bucketing so that tiny tables take the same code path as large ones.
            MIN_BUCKET_ROWS_CONF: "1",
            # Use a zone with a half-hour offset and DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def production_settings(spark) -> Iterator[None]:
    with override_conf(spark, PRODUCTION_CONF):
        yield


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    with override_conf(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path) -> CrawlStore:
    return CrawlStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
