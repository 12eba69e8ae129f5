import pytest

from tests.support import LARGE_SCALE_CONF, configured
from tinetrack.scratch import scratch_scope
from tinetrack.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_scratch_folder(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["whole", "sliced"])
def both_layouts(spark, request):
    """Run a test once with regular windows and once with long series split into slices."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "sliced" else {}):
        yield
