from types import SimpleNamespace

import pytest
from forecourt.storage.layouts import Table
from forecourt.storage.scratch import scratch_path
from tests.support import create_df

KEYED_TABLE = Table("things", "key string, value int", key=["key"])
UNKEYED_TABLE = Table("others", KEYED_TABLE.columns)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, KEYED_TABLE.columns)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="spark://master:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(
            SimpleNamespace(
                conf={"spark.app.id": "elsewhere"}, sparkContext=spark_context
            )
        )
