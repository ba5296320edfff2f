import os

import pytest

from tests.messy_shop import write_empty_shop, write_messy_shop
from tillhouse.session import create_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={temp_dir}/derby.log"
            ),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone with daylight saving time to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def usual_shop(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_shop(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_messy_shop(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_empty_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual_shop", "messy_shop"])
def filled_shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["usual_shop", "messy_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)
