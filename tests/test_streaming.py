"""Compare streaming output with batch or brute-force results under out-of-order input, duplicates and a crash."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, run_sql
from tests.ward import (
    create_arrow_table,
    make_timestamp,
    generate_edge_case_tables,
    collect_sorted_rows,
)
from wardlink.definitions import load_sql_definition, with_dependencies
from wardlink.operators.cohort import index_cohort
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.tables import Sources
from wardlink.streaming.ecg import (
    StreamingCxrEcgPairs,
    StreamingEcgSeries,
    StreamingEcgStayDays,
)
from wardlink.streaming.feeds import UpsertTable, read_feed
from wardlink.streaming.links import StreamingModalityCounts, StreamingNoteContent
from wardlink.streaming.stays import StreamingCohortStays, StreamingReadmissionLabels

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def sources(spark, messy_dir):
    return Sources.from_parquet(spark, messy_dir)


@pytest.fixture(scope="module")
def index(sources):
    return index_cohort(sources)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that streams tables into a sink in three batches, restarting the query for each.

    For upsert sinks, the query also fails after writing the second batch but before committing it
    to the checkpoint, so that batch is replayed on restart.
    """
    original_apply = BucketedTable.apply

    def apply_then_fail(*args, **kwargs):
        original_apply(*args, **kwargs)
        raise OSError("power cut")

    def run(sink_cls, table_names: list[str], start_query):
        for part in range(3):
            for name in table_names:
                Path(tmp_path, name).mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(
                        name, generate_edge_case_tables()[name][part::3]
                    ),
                    tmp_path / name / f"{part}.parquet",
                )
            sink = sink_cls(spark, str(tmp_path / "live"))
            streams = [
                read_feed(spark, name, str(tmp_path / name)) for name in table_names
            ]
            if part == 1 and isinstance(sink, UpsertTable):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(BucketedTable, "apply", apply_then_fail)
                    start_query(sink, *streams).awaitTermination()
            else:
                start_query(sink, *streams).awaitTermination()
        return sink.read()

    return run


def assert_equals_batch(result, definition: str, data_dir: str) -> None:
    statement = (
        f"-- uses: {definition}\nSELECT {', '.join(result.columns)} FROM {definition}"
    )
    assert_matches_sql(result, with_dependencies(statement), data_dir)


def batch_rows(definition: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql_definition(definition), data_dir).to_pylist()


def distinct_ecgs(data_dir: str) -> list[tuple]:
    rows = batch_rows("timed_ecgs", data_dir)
    return sorted(
        {
            (row["subject_id"], row["ecg_time"], row["study_id"])
            for row in rows
            if row["ecg_time"]
        }
    )


def test_cohort_stays(replay, sources, messy_dir):
    static_dfs = sources.require("admissions", "disease_classes")
    result = replay(
        StreamingCohortStays,
        ["diagnoses"],
        lambda sink, stream: sink.start(stream, *static_dfs),
    )
    assert_equals_batch(result, "cohort_windows", messy_dir)


def test_readmission_labels(replay, messy_dir):
    result = replay(
        StreamingReadmissionLabels, ["admissions"], StreamingReadmissionLabels.start
    )
    assert_equals_batch(result, "admission_outcomes", messy_dir)


def test_note_content(replay, index, messy_dir):
    result = replay(
        StreamingNoteContent, ["notes"], lambda sink, stream: sink.start(stream, index)
    )
    assert_equals_batch(result.drop("linked_by"), "matched_note_content", messy_dir)


def test_skewed_patient_batch_is_distributed_across_tasks(
    spark, index, tmp_path, no_broadcast, small_slices
):
    stay = (
        index.stays.filter("subject_id = 1 AND admittime <= dischtime")
        .toArrow()
        .to_pylist()[0]
    )
    (tmp_path / "feed").mkdir()
    for part in range(8):
        notes = [
            {
                "subject_id": 1,
                "hadm_id": stay["hadm_id"],
                "charttime": stay["admittime"],
            }
        ] * 50
        pq.write_table(
            create_arrow_table("notes", notes), tmp_path / "feed" / f"{part}.parquet"
        )
    sink = StreamingNoteContent(spark, str(tmp_path / "live"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink.start(
            read_feed(spark, "notes", str(tmp_path / "feed")), index
        ).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(sink.table_root).glob("*.parquet")
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) <= 200


def test_batches_are_bounded_by_bytes(spark, tmp_path):
    for part in range(4):
        pq.write_table(
            create_arrow_table("admissions", [{"admittime": make_timestamp("01-01")}]),
            tmp_path / f"{part}.parquet",
        )
    stream = read_feed(
        spark, "admissions", str(tmp_path), 2 * (tmp_path / "0.parquet").stat().st_size
    )
    batch_sizes = []
    writer = stream.writeStream.trigger(availableNow=True).foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.start().awaitTermination()
    assert batch_sizes == [2, 2]


def test_modality_counts(spark, replay, index, messy_dir):
    links_by_stay = defaultdict(list)
    for link in batch_rows("link_events", messy_dir):
        links_by_stay[link["hadm_id"]].append(link)
    expected = [
        (
            hadm_id,
            *(
                len(
                    {
                        link["event_id"]
                        for link in stay_links
                        if link["modality"] == modality
                    }
                    - {None}
                )
                for modality in ("note", "cxr", "ecg", "echo")
            ),
            max(
                (link["event_time"] for link in stay_links if link["event_time"]),
                default=None,
            ),
        )
        for hadm_id, stay_links in links_by_stay.items()
    ]
    table_names = ["notes", "cxr_images", "ecg_measurements", "echo_studies"]

    def start_query(sink, *streams):
        return sink.start(
            Sources.from_frames(spark, **dict(zip(table_names, streams))), index
        )

    assert collect_sorted_rows(
        replay(StreamingModalityCounts, table_names, start_query)
    ) == sorted(expected, key=repr)


def test_ecg_stay_days(replay, index, messy_dir):
    rr_by_stay_day = defaultdict(dict)
    for ecg in batch_rows("linked_ecgs", messy_dir):
        rr_by_stay_day[ecg["hadm_id"], (ecg["ecg_time"] - ecg["admittime"]).days][
            ecg["study_id"]
        ] = ecg["rr_interval"]
    expected = []
    for stay_day, rr_by_study in rr_by_stay_day.items():
        heart_rates = [
            60000 / rr_ms
            for rr_ms in rr_by_study.values()
            if rr_ms and 1 <= rr_ms <= 5000
        ]
        expected.append(
            (
                *stay_day,
                len(rr_by_study),
                min(heart_rates, default=None),
                max(heart_rates, default=None),
            )
        )
    result = replay(
        StreamingEcgStayDays,
        ["ecg_measurements"],
        lambda sink, stream: sink.start(stream, index),
    )
    assert collect_sorted_rows(result) == sorted(expected, key=repr)


def test_ecg_series(replay, messy_dir):
    all_series = []
    for subject_id, ecg_time, study_id in distinct_ecgs(messy_dir):
        if (
            all_series
            and all_series[-1][0] == subject_id
            and ecg_time - all_series[-1][2] <= HOUR
        ):
            all_series[-1][2:4] = ecg_time, all_series[-1][3] + 1
        else:
            all_series.append([subject_id, ecg_time, ecg_time, 1, study_id])
    expected = [tuple(series) for series in all_series if series[3] > 1]
    assert len(expected) > 10
    assert collect_sorted_rows(
        replay(StreamingEcgSeries, ["ecg_measurements"], StreamingEcgSeries.start)
    ) == sorted(expected, key=repr)


def test_late_arriving_ecg_merges_two_series(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    sink = StreamingEcgSeries(spark, str(tmp_path / "live"))
    for part, (hours, expected) in enumerate(
        [((10, 11, 13, 14), [(10, 2), (13, 2)]), ((12, 13), [(10, 5)])]
    ):
        ecgs = [
            {"subject_id": 1, "study_id": hour, "ecg_time": f"2150-01-01 {hour}:00:00"}
            for hour in hours
        ]
        pq.write_table(
            create_arrow_table("ecg_measurements", ecgs),
            tmp_path / "feed" / f"{part}.parquet",
        )
        sink.start(
            read_feed(spark, "ecg_measurements", str(tmp_path / "feed"))
        ).awaitTermination()
        assert (
            collect_sorted_rows(sink.read(), "first_study_id", "ecg_studies")
            == expected
        )


def test_cxr_ecg_pairs(replay, messy_dir):
    ecgs = distinct_ecgs(messy_dir)
    expected = {
        (
            image["dicom_id"],
            study_id,
            subject_id,
            image["study_id"],
            image["cxr_time"],
            ecg_time,
        )
        for image in batch_rows("timed_images", messy_dir)
        for subject_id, ecg_time, study_id in ecgs
        if image["subject_id"] == subject_id
        and image["cxr_time"]
        and abs(image["cxr_time"] - ecg_time) <= HOUR
    }
    result = replay(
        StreamingCxrEcgPairs,
        ["cxr_images", "ecg_measurements"],
        lambda sink, *streams: sink.start(*streams, [1]),
    )
    assert len(expected) > 10
    assert collect_sorted_rows(result) == sorted(expected, key=repr)
