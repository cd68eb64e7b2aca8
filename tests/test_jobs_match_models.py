"""Compare each job with its row-by-row Python reference model and, where available, its SQL equivalent."""

import pytest

from forecourt import jobs
from tests.examples import bind_example_args
from tests.models import MODELS, expected_rows
from tests.sql import SQL_FILES, run_sql
from tests.support import assert_same_rows, drop_nondeterministic_columns, write_source


def assert_job_matches_model(spark, job, source):
    result = bind_example_args(job)(spark, source)
    assert_same_rows(
        drop_nondeterministic_columns(job, result), expected_rows(job, source)
    )
    return result


@pytest.mark.parametrize("job", sorted(MODELS))
def test_job_matches_model_on_sample_tables(spark, sample, side_by_side, job):
    def check_model_and_sql(job):
        result = assert_job_matches_model(spark, job, sample)
        if job in SQL_FILES:
            sql_result = run_sql(job, sample)
            assert result.columns == sql_result.column_names
            assert_same_rows(result, sql_result.to_pylist())

    side_by_side(check_model_and_sql)


def test_every_sql_file_is_compared_with_its_job():
    assert SQL_FILES and SQL_FILES.keys() <= MODELS.keys()


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", jobs.__all__)
def test_job_returns_no_rows_on_empty_tables(spark, nothing, side_by_side, job):
    side_by_side(
        lambda job: assert_same_rows(bind_example_args(job)(spark, nothing), [])
    )
