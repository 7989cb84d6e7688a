"""Equi-joins that mitigate data skew by salting hot keys.

Only detected hot keys are salted, so every other row is shuffled exactly once, as in a regular
join. Hot key detection affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from duebook.plans.sizing import (
    MAX_SPLITS,
    fits_broadcast,
    get_rows_per_split,
    create_local_df,
    repartition_for_fanout,
    estimate_num_partitions,
)

# Any key outside the top 10,000 accounts for under 0.01% of the work and is joined unsalted.
MAX_HOT_KEYS = 10_000
SAMPLES_PER_SPLIT = 32


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join where ``left`` may be skewed on the join keys.

    If ``right`` is small enough, use a regular join and let Spark broadcast it. Otherwise, detect
    hot keys by sampling, salt them by ``row_id`` and scale the task count with the row count. If
    ``left`` is expensive to compute, pass its source table as ``probe`` to count and sample that
    instead.
    """
    if fits_broadcast(right):
        return left.join(right, list(keys), how)
    probe = left if probe is None else probe
    row_count = probe.count()
    loads = estimate_key_splits(probe, keys, row_count)
    tasks = estimate_num_partitions(left.sparkSession, row_count)
    return salted_join(left, right, keys, how, row_id=row_id, loads=loads, tasks=tasks)


def estimate_key_splits(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Estimate each key's split count (``pieces``) by sampling. Rare keys may be omitted."""
    fraction = min(
        1.0, SAMPLES_PER_SPLIT / get_rows_per_split(df.sparkSession, row_count)
    )
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / SAMPLES_PER_SPLIT).alias("pieces"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    loads: DataFrame,
    multiplies: bool = False,
    tasks: int = 1,
) -> DataFrame:
    """Join on ``keys``, taking each key's salt bucket count from ``pieces`` in ``loads``.

    Left rows are salted by a hash of ``row_id``, so task retries are deterministic. Right rows are
    replicated to every bucket of their key. Set ``multiplies`` for a fan-out join to stop Spark
    from coalescing small input partitions. ``tasks`` is the minimum number of tasks for the join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join copies its right side, so it can't be a {how} join"
        )
    hot_keys_df = (
        loads.filter(col("pieces") > 1)
        .orderBy(desc("pieces"))
        .select(
            *keys, least(ceil("pieces"), lit(MAX_SPLITS)).cast("int").alias("_pieces")
        )
    )
    hot_keys = hot_keys_df.take(MAX_HOT_KEYS)
    if not hot_keys:
        return _repartition_and_join(left, right, keys, how, tasks)

    # Wrap keys in a struct for null-safe matching, so null keys are salted like any other hot key.
    salt_lookup = create_local_df(
        left.sparkSession, hot_keys, hot_keys_df.schema
    ).select(struct(*keys).alias("_hot_key"), "_pieces")
    is_hot = struct(*keys) == col("_hot_key")
    num_buckets = coalesce("_pieces", lit(1))
    salted_left = left.join(broadcast(salt_lookup), is_hot, "left").select(
        *left.columns, pmod(F.hash(row_id), num_buckets).alias("_salt")
    )
    if multiplies:
        salted_left = repartition_for_fanout(salted_left, *keys, "_salt")
    replicated_right = right.join(broadcast(salt_lookup), is_hot, "left").select(
        *right.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return _repartition_and_join(
        salted_left, replicated_right, [*keys, "_salt"], how, tasks
    ).drop("_salt")


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Join on ``keys``, repartitioning first if needed to reach ``tasks`` partitions.

    Spark coalesces partitions down to one per core, so higher parallelism must be set explicitly.
    """
    spark = left.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        left, right = (
            df.repartition(max(tasks, shuffle_partitions), *keys)
            for df in (left, right)
        )
    return left.join(right, list(keys), how)
