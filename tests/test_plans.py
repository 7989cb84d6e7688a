"""Tests that skew-aware plans match standard plans and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, ntile, spark_partition_id, when

from duebook.plans import workspace
from duebook.plans.grouping import reduce_by_key
from duebook.plans.joins import skew_aware_join, salted_join
from duebook.plans.numbering import allocate_sequence_numbers, with_ntile
from duebook.plans.ordered_groups import OrderedGroups
from duebook.plans.sizing import (
    MAX_SPLITS,
    SPLIT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    collect_bounded,
    get_rows_per_split,
    create_local_df,
)
from duebook.plans.top_rows import top_n_per_group
from duebook.session import session_settings
from tests.support import physical_plan, to_tuples

STEPS_SCHEMA = "account long, month int, id long, step int"


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    """Return skewed rows with random IDs: about half in one account, mostly in one month."""
    rng = Random(0)
    return [
        (
            rng.choice([0, rng.randrange(1, 300)]),
            rng.choice([5, 5, 5, rng.randrange(12)]),
            row_id,
            rng.choice([1, -1]),
        )
        for row_id in rng.sample(range(-(2**60), 2**60), 6_000)
    ]


@pytest.mark.parametrize("slice_rows", [10, 400, 1_000_000])
def test_ordered_groups_match_python_reference(spark, steps, slice_rows):
    expected, expected_closing = [], []
    for account, rows in groupby(sorted(steps), key=lambda row: row[0]):
        rows, balance, total = list(rows), 0, 0
        for i, (_, _, row_id, step) in enumerate(rows):
            rolling_sum = sum(row[3] for row in rows[max(i - 9, 0) : i + 1])
            boundary_flags = (i == 0, i == len(rows) - 1)
            expected.append(
                (row_id, rolling_sum, total, balance, *boundary_flags, -account)
            )
            balance = max(balance + step, 0)
            total = total + step
        expected_closing.append((account, rows[-1][1], balance))

    with session_settings(spark, {SPLIT_ROWS_SETTING: str(slice_rows)}):
        groups = OrderedGroups.of(
            create_local_df(spark, steps, STEPS_SCHEMA), ["account"], ["month", "id"], 9
        )
    lookup_df = spark.range(300).select(
        col("id").alias("account"), (-col("id")).alias("label")
    )
    result_df = (
        groups.look_back(recent=F.sum("step").over(groups.window.rowsBetween(-9, 0)))
        .totals_before(total=col("step"))
        .balance_before("balance", col("step"))
        .mark_ends()
        .join(lookup_df)
        .select("id", "recent", "total", "balance", "is_first", "is_last", "label")
    )
    assert sorted(to_tuples(result_df)) == sorted(expected)
    combined_df = groups.balance_before("balance", col("step"), total=col("step")).rows
    combined_rows = sorted(to_tuples(combined_df.select("id", "total", "balance")))
    assert combined_rows == sorted((row[0], *row[2:4]) for row in expected)
    assert (
        sorted(to_tuples(groups.closing_balances("balance", col("step"))))
        == expected_closing
    )


def test_slices_stay_under_twice_the_target_size(spark, steps):
    with session_settings(spark, {SPLIT_ROWS_SETTING: "200"}):
        groups = OrderedGroups.of(
            create_local_df(spark, steps, STEPS_SCHEMA), ["account"], ["month", "id"]
        )
    slice_sizes = Counter(to_tuples(groups.rows.select(groups.slice_keys)))
    assert max(slice_sizes.values()) < 400
    assert {account for account, slice_index in slice_sizes if slice_index > 0} == {0}


def test_split_count_is_bounded_for_large_tables(spark):
    assert 10**13 / get_rows_per_split(spark, 10**13) <= MAX_SPLITS


def test_sequence_numbers_are_allocated_in_contiguous_blocks(spark, as_if_large):
    df = spark.range(200).select((col("id") % 7).alias("key"), "id").repartition(5)
    numbered_df = allocate_sequence_numbers(
        df, ["key", "id"], number=lit(1), block=col("id") % 3
    )
    expected, block_start = [], 1
    for row_number, (key, row_id) in enumerate(
        sorted((n % 7, n) for n in range(200)), start=1
    ):
        expected.append((key, row_id, row_number, block_start))
        block_start += row_id % 3
    assert sorted(to_tuples(numbered_df)) == expected


@pytest.mark.parametrize("count", [0, 3, 150])
def test_with_ntile_matches_builtin_ntile(spark, as_if_large, count):
    df = spark.range(count).select((col("id") % 2).alias("score"), "id")
    expected_df = df.withColumn("tile", ntile(4).over(Window.orderBy("score", "id")))
    assert sorted(to_tuples(with_ntile(df, ["score", "id"], 4, "tile"))) == sorted(
        to_tuples(expected_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, steps, as_if_large, how):
    df = create_local_df(
        spark, [*steps, *((None, 0, n, 1) for n in range(500))], STEPS_SCHEMA
    )
    lookup_df = spark.range(150).select(
        col("id").alias("account"), (-col("id")).alias("label")
    )
    salted_df = skew_aware_join(df, lookup_df, ["account"], how, row_id="id")
    expected_df = df.join(lookup_df, "account", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(to_tuples(salted_df)) == Counter(to_tuples(expected_df))


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    key = when(col("id") < 2_000, lit(hot_key)).otherwise(col("id"))
    df = spark.range(4_000).withColumn("key", key)
    lookup_df = spark.range(4_000).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(df, lookup_df, ["key"], "left", row_id="id")
        partition_sizes = Counter(to_tuples(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 4_000 / 4


@pytest.mark.parametrize("hot_rows", [0, 2_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_scales_partitions_with_row_count(
    spark, as_if_large, how, hot_rows
):
    key = when(col("id") < hot_rows, 0).otherwise(col("id"))
    df = spark.range(8_000).withColumn("key", key)
    lookup_df = spark.range(4_000).toDF("key")
    with session_settings(spark, {TASK_ROWS_SETTING: "200"}):
        joined_df = skew_aware_join(df, lookup_df, ["key"], how, row_id="id")
    joined_rows = to_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert sorted(row[:2] for row in joined_rows) == sorted(
        to_tuples(df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[2] for row in joined_rows).values()) < 2 * 200


def test_many_to_many_salted_join_distributes_output_across_partitions(spark):
    left_df = spark.range(400, numPartitions=1).withColumn(
        "key", floor(col("id") / 1_000)
    )
    right_df = left_df.toDF("other", "key")
    salt_counts_df = create_local_df(spark, [(0, 64)], "key long, pieces int")
    pairs_df = salted_join(
        left_df, right_df, ["key"], row_id="id", loads=salt_counts_df, multiplies=True
    )
    partition_sizes = dict(to_tuples(pairs_df.groupBy(spark_partition_id()).count()))
    assert sum(partition_sizes.values()) == 400 * 400
    assert max(partition_sizes.values()) < 400 * 400 / 3


def test_skew_aware_join_rejects_join_types_that_duplicate_lookup_rows(
    spark, as_if_large
):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(3), spark.range(3), ["id"], "full", row_id="id")


@pytest.mark.parametrize("hot_key", [0, None])
def test_reduce_by_key_matches_group_by(spark, as_if_large, hot_key):
    def aggregate_totals(df):
        return df.groupBy("key", "month").agg(F.sum("id").alias("id"))

    key = when(col("id") < 2_000, lit(hot_key)).otherwise(col("id"))
    df = spark.range(4_000).withColumns({"key": key, "month": col("id") % 3})
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        reduced_df = reduce_by_key(df, "key", aggregate_totals)
    assert Counter(to_tuples(reduced_df)) == Counter(to_tuples(aggregate_totals(df)))
    assert (
        max(Counter(to_tuples(reduced_df.select(spark_partition_id()))).values()) <= 100
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, steps):
    top_df = top_n_per_group(
        create_local_df(spark, steps, STEPS_SCHEMA),
        ["account"],
        [desc("id")],
        3,
        "place",
    )
    assert "row_number(), 3, Partial" in physical_plan(top_df)
    expected_ids = sorted((row[2] for row in steps if row[0] == 0), reverse=True)[:3]
    assert [
        row[2] for row in to_tuples(top_df.filter("account = 0").orderBy("place"))
    ] == expected_ids


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5)) == 5
    with pytest.raises(ValueError, match="at most 4"):
        collect_bounded(spark.range(5), 4)


class FakeSession:
    """Minimal SparkSession stub for testing checkpoint directory resolution."""

    def __init__(self, master: str, configured_dir: str | None) -> None:
        self.master, self.checkpoint_dir, self.sparkContext = master, None, self
        self.conf = {workspace.CHECKPOINT_DIR_SETTING: configured_dir}
        self.getCheckpointDir = lambda: self.checkpoint_dir
        self.setCheckpointDir = lambda path: setattr(self, "checkpoint_dir", path)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = FakeSession("yarn", "hdfs:///shared/")
    assert workspace.new_scratch_path(session, "book").startswith(
        "hdfs:///shared/book-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_checkpoint_dir(FakeSession(master, None))


def test_local_session_reuses_fallback_checkpoint_dir():
    session = FakeSession("local[2]", None)
    assert workspace.get_checkpoint_dir(session) == workspace.get_checkpoint_dir(
        session
    )
