"""Test sliced window scans and the operators built on them against Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.ward import create_df_from_columns, collect_sorted_rows
from wardlink.operators.ordered import (
    following,
    group_sum,
    max_before,
    min_after,
    ordered_groups,
    ordered_groups_with_tiebreaker,
    previous,
    sum_before,
)
from wardlink.operators.quantiles import compute_exact_stats
from wardlink.operators.sampling import first_rows_per_group

SIZE = 400


@pytest.fixture(scope="module")
def columns() -> dict[str, list]:
    """Return skewed test data: about half the rows share one key, and most sort values are tied or null."""
    rng = random.Random(3)
    return {
        "id": list(range(SIZE)),
        "key": [rng.choice([0, rng.randint(1, 60)]) for _ in range(SIZE)],
        "moment": [rng.choice([5, None, rng.randint(0, 50)]) for _ in range(SIZE)],
        "value": [rng.choice([None, rng.randint(-99, 99)]) for _ in range(SIZE)],
    }


def get_sorted_groups(columns: dict[str, list]) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for row_id, key, _, value in sorted(
        zip(*columns.values()), key=lambda row: (row[2] is None, row[2], row[0])
    ):
        groups[key].append((row_id, value))
    return groups


@pytest.mark.parametrize("is_sliced", [False, True])
def test_scans_match_python_reference(request, spark, columns, is_sliced):
    if is_sliced:
        request.getfixturevalue("small_slices")
    expected = []
    for rows in get_sorted_groups(columns).values():
        values = [None, *(value for _, value in rows), None]
        for position, (row_id, current) in enumerate(rows, start=1):
            before = [value for value in values[:position] if value is not None]
            after = [value for value in values[position + 1 :] if value is not None]
            total = (
                sum(before + after) + (current or 0)
                if before or after or current is not None
                else None
            )
            extrema = max(before, default=None), min(after, default=None)
            expected.append(
                (
                    row_id,
                    values[position - 1],
                    values[position + 1],
                    sum(before),
                    *extrema,
                    total,
                )
            )

    scan_fns = (previous, following, sum_before, max_before, min_after, group_sum)
    scans = {f"{scan_fn.__name__}_value": scan_fn("value") for scan_fn in scan_fns}
    groups = ordered_groups(
        create_df_from_columns(spark, **columns), ["key"], ["moment", "id"]
    )
    assert groups.is_sliced == is_sliced
    assert collect_sorted_rows(groups.scan(**scans).rows, "id", *scans) == sorted(
        expected, key=repr
    )


def test_skewed_group_is_split_into_bounded_slices(spark):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key", "CAST(NULL AS int) AS moment"
    )
    sliced_df = ordered_groups(df, ["key"], ["moment", "id"]).frame.filter("key = 0")
    slice_sizes = [
        size for _, size in collect_sorted_rows(sliced_df.groupBy("_slice").count())
    ]
    assert len(slice_sizes) >= 4
    assert max(slice_sizes) < 100_000


def test_duplicate_sort_keys_are_sliced_and_numbered_consecutively(spark):
    duplicates_df = spark.range(400_000, numPartitions=16).selectExpr(
        "0 AS key", "1 AS moment", "hash(id) AS payload"
    )
    groups = ordered_groups_with_tiebreaker(duplicates_df, ["key"], ["moment"])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(groups.frame.groupBy("_slice").count())
        )
        <= 100_000
    )
    numbered_df = groups.scan(place=sum_before("1")).rows
    assert collect_sorted_rows(
        numbered_df.selectExpr("count(DISTINCT place)", "max(place)")
    ) == [(400_000, 399_999)]


def test_exact_quantiles_match_numpy(spark, columns, small_slices):
    quantiles = {"low": 0.0, "quarter": 0.25, "half": 0.5, "high": 0.9}
    stats_df = compute_exact_stats(
        create_df_from_columns(spark, **columns), ["key"], "value", quantiles
    )
    result = {key: stats for key, *stats in collect_sorted_rows(stats_df)}
    groups = {
        key: [value for _, value in rows if value is not None]
        for key, rows in get_sorted_groups(columns).items()
    }
    assert result == {
        key: pytest.approx(
            [
                len(values),
                np.mean(values),
                max(values),
                *np.quantile(values, [*quantiles.values()]),
            ]
        )
        for key, values in groups.items()
        if values
    }


def test_first_rows_per_group(spark, columns, small_slices):
    result_df = first_rows_per_group(
        create_df_from_columns(spark, **columns), ["key"], ["moment", "id"], limit=150
    )
    expected = {
        row_id
        for rows in get_sorted_groups(columns).values()
        for row_id, _ in rows[:150]
    }
    assert {row_id for (row_id,) in collect_sorted_rows(result_df, "id")} == expected
