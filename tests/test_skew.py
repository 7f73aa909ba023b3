"""Test that salted joins match plain joins while avoiding skewed partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, count_shuffled_rows
from tests.ward import create_df_from_columns, collect_sorted_rows
from wardlink.operators import skew
from wardlink.operators.ordered import ordered_groups_with_tiebreaker
from wardlink.operators.rollup import attach_rollups
from wardlink.operators.skew import spread_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_salted_join_matches_plain_join(spark, small_slices, no_broadcast, how):
    rng = random.Random(4)
    keys = [rng.choice([1, 1, 2, None, rng.randint(3, 40)]) for _ in range(300)]
    # With fewer input partitions than salts, some replicas of a hot key have no matching left row.
    left_df = create_df_from_columns(
        spark, value=[key and key % 2 for key in keys], key=keys
    ).coalesce(3)
    right_df = create_df_from_columns(
        spark, key=[1, 1, None, *range(20, 60)], other=range(43)
    )
    joined_df = spread_join(left_df, right_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        joined_df, left_df.join(right_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_split_across_partitions(spark, no_broadcast, hot_key):
    left_df = spark.range(900_000, numPartitions=16).selectExpr(
        f"if(id % 3 > 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(900_000).selectExpr("id AS key", "id AS other")
    partition_counts_df = (
        spread_join(left_df, right_df, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(partition_counts_df)) < 350_000


def test_large_duplicate_group_is_sliced_regardless_of_compressibility(spark):
    duplicates_df = spark.range(5_000_000, numPartitions=8).selectExpr(
        "1 AS patient", "2 AS moment"
    )
    assert ordered_groups_with_tiebreaker(
        duplicates_df, ["patient"], ["moment"]
    ).is_sliced


def test_all_keys_above_skew_threshold_are_salted(spark, small_slices):
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        assert (
            len(
                skew._compute_hot_key_salts(
                    spark.range(30_000).selectExpr("id % 300 AS key"), ["key"]
                )
            )
            == 300
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rollup_lists_are_shuffled_once_without_skew(spark, no_broadcast):
    df = spark.range(3_000).selectExpr("id DIV 3 AS hadm_id")
    stays_df = spark.range(1_000).selectExpr("id % 1000 AS hadm_id")
    rollups = [
        stays_df.selectExpr("*", f"array(hadm_id + {n}) AS matched_{name}")
        for n, name in enumerate("ab")
    ]
    enriched_df = attach_rollups(df, rollups)
    assert count_shuffled_rows(enriched_df, "matched_a") == 1_000
    assert sorted(collect_sorted_rows(enriched_df)) == [
        (n // 3, [n // 3], [n // 3 + 1]) for n in range(3_000)
    ]
