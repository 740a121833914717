import os

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="eventide-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g",
                             "spark.sql.autoBroadcastJoinThreshold": "-1"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def testdata():
    return os.environ["TEST_DATA_DIR"]
