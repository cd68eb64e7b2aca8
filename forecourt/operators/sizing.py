"""Size estimation and size-based repartitioning."""

from pyspark.sql import DataFrame

# Below this many bytes per core, a scan produces too few partitions to use all cores.
_BYTES_PER_CORE = 256 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores filters and so tends to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input to run expensive per-row work on all cores. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if estimate_size_bytes(df) < parallelism * _BYTES_PER_CORE
        else df
    )
