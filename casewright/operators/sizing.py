"""Size estimation helpers for broadcast and partitioning decisions."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

BYTES_PER_TASK = 16 * 1024 * 1024

# Tables whose file size is at least this many times below the broadcast threshold skip the uncompressed size check.
MAX_COMPRESSION_RATIO = 32

EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Generate|Sort|Repartition|\w*(Python|Arrow|Pandas))",
    re.M,
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for stored tables, pessimistic after joins and aggregations.

    The estimate ignores row growth from ``explode``, so materialize an exploded DataFrame before relying on it.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold`` once it is in memory.

    Spark's estimate is of compressed files, so a table that is anywhere near the limit is measured uncompressed.
    """
    estimated_bytes = estimate_size_bytes(df)
    threshold = _broadcast_threshold(df)
    if (
        estimated_bytes > threshold
        or estimated_bytes * MAX_COMPRESSION_RATIO <= threshold
    ):
        return estimated_bytes <= threshold
    (uncompressed_bytes,) = df.agg(
        F.sum(octet_length(struct("*").cast("string")) + 8 * len(df.columns))
    ).first()
    return (uncompressed_bytes or 0) <= threshold


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would otherwise auto-broadcast ``df``, whose size may be underestimated."""
    return (
        df.hint("merge") if estimate_size_bytes(df) <= _broadcast_threshold(df) else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within the threshold; otherwise fall back to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else disable_broadcast(df)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects, so rereading a few columns is cheap."""
    return not EXPENSIVE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().toString()
    )


def estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the task count for an expensive stage: one per core, scaling with size up to the shuffle partition count.

    ``growth`` is the approximate ratio of the stage's output size to the size of ``df``.
    """
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_size_bytes(df) * growth // BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame so that expensive per-row work uses every core.

    ``key`` should be nearly unique. Large DataFrames are returned unchanged, so this never shuffles more than a few
    megabytes per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * BYTES_PER_TASK
        else df
    )
