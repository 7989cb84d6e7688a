"""Skew-aware aggregation for data where only hot keys benefit from pre-aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from duebook.plans.joins import MAX_HOT_KEYS, estimate_key_splits
from duebook.plans.sizing import (
    fits_broadcast,
    create_local_df,
    repartition_for_fanout,
    estimate_num_partitions,
)


def reduce_by_key(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to ``df``, partitioned by ``key`` so grouping needs no further shuffle.

    ``reducer`` combines rows with the same key and must give the same result on partially reduced
    input. Only hot keys are pre-aggregated before the shuffle: other keys would fill task memory
    while barely reducing the row count.
    """
    if fits_broadcast(df):
        return reducer(repartition_for_fanout(df, key))
    spark, row_count = df.sparkSession, df.count()
    hot_keys_df = (
        estimate_key_splits(df, [key], row_count)
        .filter(col("pieces") > 1)
        .orderBy(desc("pieces"))
    )
    hot_keys_df = hot_keys_df.select(col(key).alias("_hot_key"))
    if hot_keys := hot_keys_df.take(MAX_HOT_KEYS):
        hot_keys_df = broadcast(create_local_df(spark, hot_keys, hot_keys_df.schema))
        is_hot = col(key).eqNullSafe(col("_hot_key"))
        pre_aggregated = reducer(df.join(hot_keys_df, is_hot, "left_semi"))
        df = df.join(hot_keys_df, is_hot, "left_anti").unionByName(pre_aggregated)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_num_partitions(spark, row_count)
    )
    return reducer(df.repartition(num_partitions, key))
