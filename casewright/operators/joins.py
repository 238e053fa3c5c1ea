"""Null-safe equi-joins, with salting to handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casewright.operators.sizing import (
    fits_broadcast,
    is_plain_scan,
    estimate_task_count,
    disable_broadcast,
)
from casewright.scratch import materialize

# Keys with more rows than this are salted. Can be overridden per call or in the session config.
ROWS_PER_SALT = 100_000
ROWS_PER_SALT_SETTING = "spark.casewright.rowsPerSalt"
# Threshold for self-joins, where the cost of a key is quadratic in its row count.
PAIR_ROWS_PER_SALT = 500
SAMPLED_ROWS_PER_SALT = 100

# Limits on hot keys and salts per key. A key outside the 10,000 most frequent holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names, treating null keys as equal. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition or "true"), how
    ).drop(*right_aliases.values())


def _hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> list[tuple[int, int]]:
    """Return ``(key hash, salt count)`` for the most frequent keys that exceed ``rows_per_salt``.

    Counts are estimated from a sample, which affects only partitioning and never the join result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    counts = (
        df.select(xxhash64(*on).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    num_salts = least(ceil(col("count") / (fraction * rows_per_salt)), lit(MAX_SALTS))
    return (
        counts.filter(num_salts > 1)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("key", num_salts)
        .collect()
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Semi-join on ``keys`` to drop unmatched rows before expensive work. See ``skew_join`` for ``spread_by``."""
    return skew_join(df, keys, keys.columns, "left_semi", spread_by=spread_by)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    rows_per_salt: int | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` with skew handling for hot keys on the left side.

    The right side is broadcast if it is known to be small. Otherwise the left side is sampled for hot keys, and is
    materialized first unless it is a plain scan, so it is computed only once. Left rows with a hot key are salted,
    and only the matching right rows are replicated to each salt. The salt is a hash of the ``spread_by`` columns,
    or of the whole left row, so task retries are deterministic. Exact duplicates share a salt; drop them beforehand.
    """
    if not on:
        return null_safe_join(left, right, on, how)
    if fits_broadcast(right):
        return null_safe_join(left, broadcast(right), on, how)
    left = left if is_plain_scan(left) else materialize(left)
    right = disable_broadcast(right)
    spark = left.sparkSession
    hot_keys = _hot_keys(
        left,
        on,
        rows_per_salt or int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))),
    )
    if not hot_keys:
        return null_safe_join(left, right, on, how)

    # A VALUES clause stays in the JVM, whereas a DataFrame created from a Python list would start Python workers.
    values_sql = ", ".join(f"({key}L, {num_salts}L)" for key, num_salts in hot_keys)
    hot_keys_df = broadcast(spark.sql(f"VALUES {values_sql} AS hot(_hot_key, _salts)"))
    num_salts = coalesce("_salts", lit(1))
    num_partitions = estimate_task_count(left)

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(
            hot_keys_df, xxhash64(*on) == col("_hot_key"), "left"
        ).withColumn("_salt", salt)
        join_keys = xxhash64(*on, "_salt").alias("_slot"), struct(*on, "_salt").alias(
            "_key"
        )
        # An explicit partition count prevents adaptive query execution from coalescing the salted partitions.
        return salted.select(*df.columns, *join_keys).repartition(
            num_partitions, "_slot", "_key"
        )

    salted_left = apply_salt(
        left, pmod(xxhash64(*(spread_by or left.columns)), num_salts)
    )
    replicated_right = apply_salt(right, explode(sequence(lit(0), num_salts - 1))).drop(
        *on
    )
    return salted_left.join(replicated_right, ["_slot", "_key"], how).drop(
        "_slot", "_key"
    )
