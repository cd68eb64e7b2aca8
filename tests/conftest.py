from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target

from forecourt.session import ROWS_PER_TASK
from tests.damage import DataFuzzer
from tests.support import create_local_session, get_sample_data_dir


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(spark, request, finished_cases):
    """Run a check with the test's `job` parameter. Jobs on small tables leave most cores idle, so the first
    case runs the checks for all selected cases concurrently, and later cases report their cached results.
    """

    def run(check):
        if request.function not in finished_cases:
            jobs = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                futures = {
                    job: pool.submit(inheritable_thread_target(spark)(check), job)
                    for job in jobs
                }
            finished_cases[request.function] = futures
        finished_cases[request.function][request.node.callspec.params["job"]].result()

    return run


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def tiny_tasks(settings):
    """Lower the hot-key threshold so that a few rows are enough to exercise skew handling."""
    with settings({ROWS_PER_TASK: "8"}):
        yield


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def damaged(spark, sample, tmp_path_factory):
    return DataFuzzer(seed=1).copy(sample, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def damaged_whole_files(spark, sample, tmp_path_factory):
    return DataFuzzer(seed=2, whole_files=True).copy(
        sample, tmp_path_factory.mktemp("damaged")
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")
