"""Tests that prefiltered joins match regular joins regardless of the filter's false positive rate."""

import pytest

from tests.comparison import count_shuffled_rows
from tests.llm.corpus import collect_sorted_by_id, add_conflicting_columns
from wardlink.llm import sieve


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("keys", "max_bits"), [(0, 1 << 20), (3_000, 1 << 20), (3_000, 512)]
)
def test_prefiltered_join_matches_regular_join(
    spark, no_broadcast, monkeypatch, how, keys, max_bits
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    df = add_conflicting_columns(spark.range(-500, 2_000))
    keys_df = spark.range(0, keys, 7)
    assert collect_sorted_by_id(
        sieve.prefiltered_join(df, keys_df, how), "id"
    ) == collect_sorted_by_id(df.join(keys_df, "id", how), "id")


def test_intersection_and_difference_are_exact_and_shuffle_few_rows(
    spark, no_broadcast
):
    df = spark.range(9_000).selectExpr(
        "if(id = 7, NULL, id) AS key", "string(id) AS text"
    )
    keys_df = spark.range(0, 9_000, 3).toDF("key")
    for join, keeps_matches in (
        (sieve.sieved_intersection, True),
        (sieve.sieved_difference, False),
    ):
        result_df = join(df, keys_df, df.select("key"))
        assert count_shuffled_rows(result_df, "text") < 9_000 / 32
        assert sorted(int(row.text) for row in result_df.collect()) == [
            n for n in range(9_000) if (n % 3 < 1) == keeps_matches
        ]
