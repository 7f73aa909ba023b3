"""Tests for event-to-stay linking and per-stay rollups against hand-computed expected values."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tests.ward import (
    make_timestamp,
    frame,
    create_df_from_columns,
    collect_sorted_rows,
)
from wardlink.operators import intervals
from wardlink.operators.cohort import WINDOW_COLUMNS
from wardlink.operators.cxr import CXR_ROLLUP, match_labelled_images
from wardlink.operators.ecg import (
    ECG_ROLLUP,
    ecg_details,
    match_ecgs,
    expand_note_links,
)
from wardlink.operators.echo import ECHO_ROLLUP, match_echos, join_image_files
from wardlink.operators.intervals import MAX_CELLS, StayIndex, count_contained_events
from wardlink.operators.notes import NOTE_ROLLUP, assign_notes
from wardlink.operators.rollup import attach_rollups

STAYS = [
    (10, 1, make_timestamp("01-01"), make_timestamp("01-10")),
    (11, 1, make_timestamp("01-08"), make_timestamp("01-20")),
    (12, 1, make_timestamp("03-01"), None),
    (13, 1, make_timestamp("04-09"), make_timestamp("04-01")),
    (20, 2, make_timestamp("01-01"), datetime(9999, 12, 31)),
]

# (event time, note's source hadm_id, expected stay for a note, expected stays for other event types)
CASES = [
    ("01-01 00:00:00", None, 10, [10]),
    ("01-10 00:00:00", None, 10, [10, 11]),
    ("01-10 00:00:00.000001", None, 11, [11]),
    ("01-20 00:00:00", None, 11, [11]),
    ("01-20 00:00:01", None, None, []),
    ("01-09", 11, 10, [10, 11]),
    ("01-15", 10, 11, [11]),
    ("02-01", 10, 10, []),
    (None, 11, 11, []),
    ("03-02", 12, None, []),
    ("04-05", 13, 13, []),
    ("02-01", 20, None, []),
]


@pytest.fixture(scope="module")
def index(spark):
    return StayIndex.of(
        create_df_from_columns(spark, **dict(zip(WINDOW_COLUMNS, zip(*STAYS))))
    )


@pytest.fixture(scope="module")
def events(spark):
    times = [time and make_timestamp(time) for time, *_ in CASES]
    return create_df_from_columns(
        spark, case_no=range(len(CASES)), subject_id=[1] * len(CASES), event_time=times
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_note_links_to_earliest_containing_stay_or_falls_back_to_hadm_id(
    request, spark, index, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("no_broadcast")
    notes = [
        {
            "note_seq": i,
            "subject_id": 1,
            "charttime": time and make_timestamp(time),
            "hadm_id": source_hadm_id,
        }
        for i, (time, source_hadm_id, *_) in enumerate(CASES)
    ]
    linked_df = assign_notes(frame(spark, "notes", notes), index)
    expected = [(i, hadm_id) for i, (_, _, hadm_id, _) in enumerate(CASES) if hadm_id]
    assert collect_sorted_rows(linked_df, "note_seq", "hadm_id") == sorted(
        expected, key=repr
    )


def test_study_links_to_every_containing_stay(index, events):
    expected = [
        (i, hadm_id) for i, (*_, hadm_ids) in enumerate(CASES) for hadm_id in hadm_ids
    ]
    assert collect_sorted_rows(
        index.every_containing(events, "event_time"), "case_no", "hadm_id"
    ) == sorted(expected, key=repr)


def test_event_counts_agree_with_expected_matches(index, events):
    assert collect_sorted_rows(
        count_contained_events(index.stays, events, {"any": "true"})
    ) == [
        (1, 10, 3, make_timestamp("01-01")),
        (1, 11, 5, make_timestamp("01-09")),
        (2, 20, 0, None),
    ]


def test_note_rollup_preserves_nulls_and_defaults_to_empty_arrays(spark, index):
    notes = [
        {"subject_id": 1, "hadm_id": 10, "note_id": "a", "note_type": "RR"},
        {"subject_id": 1, "charttime": make_timestamp("01-02"), "note_type": "RR"},
    ]
    rollup_df = NOTE_ROLLUP.with_lists(
        assign_notes(frame(spark, "notes", notes), index)
    )
    assert collect_sorted_rows(
        attach_rollups(create_df_from_columns(spark, hadm_id=[10, 11, 11]), [rollup_df])
    ) == [
        (10, [None, "a"], ["RR"], [make_timestamp("01-02"), None], 2, 1),
        (11, [], [], [], 0, 0),
        (11, [], [], [], 0, 0),
    ]


def test_findings_and_report_paths_repeat_per_image(spark, index):
    study = {"subject_id": 1, "study_id": 5}
    image_metadata = {**study, "study_date": "21500102", "study_time": "512"}
    images_df = frame(
        spark,
        "cxr_images",
        [
            {**image_metadata, "dicom_id": "b", "view_position": "AP"},
            {**image_metadata, "dicom_id": "a"},
        ],
    )
    studies_df = frame(
        spark, "cxr_studies", [{**study, "report_path": "r", "edema": 1}]
    )
    rollup_df = CXR_ROLLUP.with_lists(
        match_labelled_images(images_df, studies_df, index)
    )
    array_columns = (
        f"matched_cxr_{name}"
        for name in ("dicom_ids", "positions", "report_paths", "edema", "fracture")
    )
    assert collect_sorted_rows(
        rollup_df, "cxr_study_count", "cxr_image_count", *array_columns
    ) == [(1, 2, ["a", "b"], ["AP"], ["r", "r"], [1, 1], [])]


def test_ecg_count_depends_on_note_links_and_cart_id(spark, index):
    ecgs = [
        {
            "study_id": 1,
            "cart_id": 9,
            "ecg_time": "2150-01-02 00:00:00",
            "note_links": [{"note_id": "a"}, {}],
        },
        {"study_id": 2, "ecg_time": "2150-01-15 00:00:00"},
    ]
    matched_df = match_ecgs(
        frame(spark, "ecg_measurements", [{"subject_id": 1, **ecg} for ecg in ecgs]),
        index,
    )
    for rollup_fn in (ECG_ROLLUP.with_lists, ECG_ROLLUP.counts_only):
        assert collect_sorted_rows(
            rollup_fn(expand_note_links(matched_df)), "hadm_id", "has_ecg", "ecg_count"
        ) == [(10, 1, 2), (11, 1, 0)]

    note_versions = [
        ("a", None, "untimed"),
        ("a", make_timestamp("01-03"), None),
        ("a", make_timestamp("01-03"), "kept"),
        (None, None, "no id"),
    ]
    notes_df = frame(
        spark,
        "notes",
        [dict(zip(("note_id", "charttime", "text"), note)) for note in note_versions],
    )
    assert collect_sorted_rows(
        ecg_details(matched_df, notes_df), "study_id", "ecg_note_text"
    ) == [(1, "kept"), (1, None), (2, None)]


def test_echo_study_without_image_files_is_counted(spark, index):
    studies_df = frame(
        spark,
        "echo_studies",
        [{"subject_id": 1, "study_id": 1, "study_datetime": "2150-01-02 00:00:00"}],
    )
    files_df = join_image_files(
        match_echos(studies_df, index), frame(spark, "echo_records", [])
    )
    assert collect_sorted_rows(
        ECHO_ROLLUP.with_lists(files_df),
        "has_echo",
        "echo_study_count",
        "echo_dicom_count",
    ) == [(1, 1, 0)]


def build_stay_index(spark, stays) -> StayIndex:
    return StayIndex.of(
        create_df_from_columns(spark, **dict(zip(WINDOW_COLUMNS, zip(*stays))))
    )


@pytest.mark.parametrize("scale", ["small_slices", "small_crowds"])
def test_interval_join_matches_brute_force_for_any_stay_length(
    request, spark, no_broadcast, written, scale
):
    request.getfixturevalue(scale)
    rng = random.Random(3)
    base_time = datetime(1900, 1, 1)
    stay_lengths = [0, 3, 4, 255, 256, 257, 16_384, 16_385, 2_000_000]
    start_times = [
        base_time + timedelta(days=rng.choice([1, 300]) * rng.randint(0, 200))
        for _ in range(60)
    ]
    stays = [
        (i, i % 3, start, start + timedelta(days=rng.choice(stay_lengths)))
        for i, start in enumerate(start_times)
    ]
    times = [
        time + timedelta(microseconds=offset)
        for stay in stays
        for time in stay[2:]
        for offset in (-1, 0, 1)
    ]
    events_df = create_df_from_columns(
        spark,
        case_no=range(len(times)),
        subject_id=[i // 6 % 3 for i in range(len(times))],
        time=times,
    )
    containing_stays = [
        sorted(
            (start, hadm_id)
            for hadm_id, subject_id, start, end in stays
            if subject_id == i // 6 % 3 and start <= time <= end
        )
        for i, time in enumerate(times)
    ]
    index = build_stay_index(spark, stays)
    expected_pairs = [
        (i, hadm_id)
        for i, matches in enumerate(containing_stays)
        for _, hadm_id in matches
    ]
    assert collect_sorted_rows(
        index.every_containing(events_df, "time"), "case_no", "hadm_id"
    ) == sorted(expected_pairs, key=repr)
    first_match_df = index.first_containing(events_df, "time")
    expected_first_matches = {
        i: matches[0][1] if matches else None
        for i, matches in enumerate(containing_stays)
    }
    assert (
        dict(collect_sorted_rows(first_match_df, "case_no", "containing_hadm_id"))
        == expected_first_matches
    )
    assert any(
        "_slice" in df._jdf.queryExecution().optimizedPlan().toString()
        for df in (*written, first_match_df)
    )
    matched_stays_df = index.containing_any(events_df.filter("case_no < 40"), "time")
    assert set(collect_sorted_rows(matched_stays_df)) == {
        (hadm_id,) for i, hadm_id in expected_pairs if i < 40
    }


def test_open_ended_stays_add_no_join_candidates_for_bounded_stays(spark, monkeypatch):
    days = [make_timestamp("01-01") + timedelta(days=i) for i in range(300)]
    bounded_stays = [(i, 1, day, day + timedelta(days=3)) for i, day in enumerate(days)]
    open_ended_stays = [
        (1_000 + i, 2, make_timestamp("01-01"), datetime(9999, 12, 31))
        for i in range(3)
    ]
    events_df = create_df_from_columns(spark, subject_id=[1] * len(days), time=days)
    # Disable the time range predicate so the join returns all candidate pairs.
    monkeypatch.setattr(intervals, "_contains", lambda time: "true")
    bounded_index = build_stay_index(spark, bounded_stays)
    mixed_index = build_stay_index(spark, bounded_stays + open_ended_stays)
    assert (
        bounded_index.every_containing(events_df, "time").count()
        == mixed_index.every_containing(events_df, "time").count()
        < 3_000
    )
    assert [
        tier_df.count() <= 3 * (MAX_CELLS + 1)
        for tier, tier_df in mixed_index._listed_stays
        if tier
    ] == [True]


def test_note_fallback_uses_hadm_id_as_join_key(spark, no_broadcast, written):
    base_df = spark.range(40_000).selectExpr(
        "id AS hadm_id", "1L AS subject_id", "TIMESTAMP_NTZ '2150-01-01' AS day"
    )
    index = StayIndex.of(
        base_df.selectExpr("* EXCEPT (day)", "day AS admittime", "day AS dischtime")
    )
    linked_df = assign_notes(
        base_df.selectExpr(
            "*", "day + INTERVAL 99 DAYS AS charttime", "'made up' AS text"
        ),
        index,
    )
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in (*written, linked_df)
    )
    assert re.search(r"Join \[subject_id#\w+, hadm_id#", plans)
    assert collect_sorted_rows(linked_df.groupBy("linked_by").count()) == [
        ("key", 40_000)
    ]
