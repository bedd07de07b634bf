import os
import uuid

import pytest

from ledgerloom.locations import Locations
from ledgerloom.plans.skew import BROADCAST_ROWS_SETTING, ROWS_PER_SALT_SETTING
from ledgerloom.session import build_session, using_settings
from tests.building import make_edge_case_tables, write_tables

# The tests run many tiny query plans, for which the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgerloom-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the generated bank dataset at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def bank(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    """Write a small bank dataset with edge-case rows and hot keys, and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def at(tmp_path):
    return Locations(str(tmp_path / "site"), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture
def crowded(spark):
    """Force the large-table code paths on small inputs by disabling broadcast joins and salting hot keys."""
    thresholds = {
        ROWS_PER_SALT_SETTING: 10,
        BROADCAST_ROWS_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with using_settings(spark, {**thresholds, "spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def any_size(request):
    """Run a test both with and without the `crowded` fixture."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
