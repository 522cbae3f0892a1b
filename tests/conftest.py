import pytest

from tallyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use four cores and retry failed tasks once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # Tests are too short for the optimising JIT compiler to be worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyard-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session
