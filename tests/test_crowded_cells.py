"""Test that joins on keys skewed on both sides match plain joins and distribute the work across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.ward import make_timestamp, create_df_from_columns, collect_sorted_rows
from wardlink.analytics.attrition import cohort_funnel
from wardlink.definitions import load_sql_definition
from wardlink.operators import intervals
from wardlink.operators.intervals import StayIndex
from wardlink.operators.tiles import tiled_join
from wardlink.plans.cohort_tables import link_events

SKEWED_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Return a stay index and events for one patient and time bin: each second has an event and starts a two-second stay."""
    time_expr = "TIMESTAMP_NTZ '2150-01-01 00:00:00' + id * INTERVAL 1 SECOND AS time"
    events_df = spark.range(SKEWED_ROW_COUNT, numPartitions=1).selectExpr(
        "id", "1L AS subject_id", time_expr
    )
    interval_exprs = ("time AS admittime", "time + INTERVAL 2 SECONDS AS dischtime")
    return (
        StayIndex.of(
            events_df.selectExpr("id AS hadm_id", "subject_id", *interval_exprs)
        ),
        events_df,
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_tiled_join_matches_plain_join(request, spark, small_crowds, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(4)
    counts_by_key = {
        1: (120, 90),
        2: (1, 200),
        3: (200, 3),
        4: (0, 50),
        5: (50, 0),
        6: (100, 1),
        7: (2, 2),
        None: (30, 30),
    }
    left_keys, right_keys = (
        [key for key, counts in counts_by_key.items() for _ in range(counts[side])]
        for side in (0, 1)
    )
    left_df = create_df_from_columns(
        spark, value=[rng.randrange(4) for _ in left_keys], key=left_keys
    )
    right_df = create_df_from_columns(
        spark, key=right_keys, other=[rng.randrange(4) for _ in right_keys]
    )
    joined_df = tiled_join(left_df, right_df, ["key"], "value <= other")
    assert "_tile" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        joined_df,
        left_df.join(right_df, "key")
        .where("value <= other")
        .select("value", "key", "other"),
    )
    assert tiled_join(left_df.where("false"), right_df, ["key"]).isEmpty()
    assert tiled_join(left_df, right_df.where("key = 7"), ["key"]).count() == 4


def test_tiled_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(6_000, numPartitions=1).selectExpr("1 AS key")
    rows_per_partition = dict(
        collect_sorted_rows(
            tiled_join(duplicates_df, duplicates_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
    )
    assert sum(rows_per_partition.values()) == 6_000**2 and len(rows_per_partition) > 1


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_skewed_time_bin_is_distributed_across_tasks(request, crowd, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("no_broadcast")
    index, events_df = crowd
    links_pdf = (
        index.every_containing(events_df, "time")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    expected = [
        (event_id, hadm_id)
        for event_id in range(SKEWED_ROW_COUNT)
        for hadm_id in range(max(event_id - 2, 0), event_id + 1)
    ]
    assert sorted(zip(links_pdf.id, links_pdf.hadm_id)) == expected
    assert links_pdf.task.value_counts().max() < 0.4 * len(expected)


def test_first_and_any_match_lookups_avoid_pairwise_comparisons(crowd, monkeypatch):
    index, events_df = crowd
    # Raise an error if any event is compared with a stay.
    monkeypatch.setattr(
        intervals,
        "_contains",
        lambda time_col: f"isnull(raise_error(string({time_col} - _from)))",
    )
    first_match_df = index.first_containing(events_df, "time")
    assert dict(collect_sorted_rows(first_match_df, "id", "containing_hadm_id")) == {
        event_id: max(event_id - 2, 0) for event_id in range(SKEWED_ROW_COUNT)
    }
    assert collect_sorted_rows(
        index.containing_any(events_df.where("id = 502"), "time")
    ) == [(500,), (501,), (502,)]


def test_first_containing_handles_mix_of_skewed_and_normal_patients(
    spark, small_crowds
):
    hour = timedelta(hours=1)
    start = make_timestamp("01-01")
    admit_times = [start + i * 3 * hour for i in range(9)]
    stays_df = create_df_from_columns(
        spark,
        hadm_id=range(9),
        subject_id=[1] * 8 + [2],
        admittime=admit_times,
        dischtime=[t + hour for t in admit_times],
    )
    event_times = [
        start - hour,
        start,
        start + hour,
        start + 2 * hour,
        None,
        admit_times[8],
        admit_times[8],
    ]
    events_df = create_df_from_columns(
        spark, case_no=range(7), subject_id=[1] * 6 + [2], time=event_times
    )
    result_df = StayIndex.of(stays_df).first_containing(events_df, "time")
    assert [
        hadm_id
        for _, hadm_id in collect_sorted_rows(
            result_df, "case_no", "containing_hadm_id"
        )
    ] == [None, 0, 0, None, None, None, 8]


@pytest.mark.parametrize("job", [link_events, cohort_funnel])
def test_jobs_match_sql_definitions_on_skewed_tables(
    spark, messy_dir, small_crowds, job
):
    assert_matches_sql(
        job(spark, messy_dir), load_sql_definition(job.__name__), messy_dir
    )
