"""Tests that merging batches incrementally produces the same result as a full rebuild."""

import random
from datetime import datetime

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, count_shuffled_rows
from tests.ward import (
    CLASSES,
    make_timestamp,
    frame,
    create_df_from_columns,
    generate_edge_case_tables,
    collect_sorted_rows,
)
from wardlink.definitions import with_dependencies
from wardlink.incremental.classes import IncrementalCohortTable
from wardlink.incremental.labels import IncrementalLabelTable
from wardlink.incremental.links import IncrementalLinkCountTable
from wardlink.incremental.notes import LatestNotesTable
from wardlink.operators.cohort import cohort_diagnoses
from wardlink.sources import bucketed_table
from wardlink.sources.bucketed_table import BUCKETS_SETTING, BucketedTable
from wardlink.sources.schemas import MODALITIES
from wardlink.sources.tables import Sources


@pytest.fixture(scope="module")
def sources(spark, messy_dir):
    return Sources.from_parquet(spark, messy_dir)


@pytest.fixture
def many_buckets(spark):
    spark.conf.set(BUCKETS_SETTING, "32")
    yield
    spark.conf.unset(BUCKETS_SETTING)


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(
        spark, str(tmp_path), {"key": "bigint", "value": "bigint"}, ["key"]
    )


def test_batch_upserts_and_deletes_are_idempotent(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.apply(
        "first", create_df_from_columns(spark, key=[1, 1, 2, 3], value=[10, 10, 20, 30])
    )
    table.apply(
        "second",
        create_df_from_columns(spark, key=[2, 4], value=[21, 40]),
        removed_keys=create_df_from_columns(spark, key=[3]),
    )
    table.apply("first", create_df_from_columns(spark, key=[2], value=[99]))
    assert collect_sorted_rows(table.read(flag_latest="is_new")) == [
        (1, 10, False),
        (1, 10, False),
        (2, 21, True),
        (4, 40, True),
    ]
    table.apply("../any name", create_df_from_columns(spark, key=[5], value=[50]))
    assert table.has_applied("../any name") and all(
        table.root in file for file in table.read().inputFiles()
    )


def test_failure_before_commit_preserves_previous_snapshot(spark, table, monkeypatch):
    def fail_write(*_):
        raise OSError("power cut")

    table.apply("first", create_df_from_columns(spark, key=[1], value=[10]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(bucketed_table.storage, "write_line", fail_write)
        table.apply("second", create_df_from_columns(spark, key=[1, 2], value=[11, 20]))
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    table.apply("second", create_df_from_columns(spark, key=[1, 2], value=[11, 20]))
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 20)]


def test_read_scans_only_current_rows_after_multiple_batches(spark, table):
    rng, expected = random.Random(2), {}
    for batch_id in range(6):
        keys = rng.sample(range(30), 16)
        table.apply(
            batch_id,
            create_df_from_columns(spark, key=keys[:8], value=[batch_id] * 8),
            removed_keys=create_df_from_columns(spark, key=keys[8:]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict.fromkeys(keys[:8], batch_id)
        assert dict(collect_sorted_rows(table.read())) == expected
    files = table.read().inputFiles()
    assert spark.read.parquet(*files).count() == len(expected)
    assert "Join" not in table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert table.has_applied(5) and not table.has_applied(6)


def test_small_batch_rewrites_only_affected_buckets(
    spark, table, tmp_path, many_buckets
):
    table.apply(
        "base", spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    files_before = set(table.read().inputFiles())
    table.apply(
        "step",
        create_df_from_columns(spark, key=[0], value=[2]),
        removed_keys=create_df_from_columns(spark, key=[1]),
    )
    assert collect_sorted_rows(
        table.read(flag_latest="is_new").filter("key < 2 OR is_new")
    ) == [(0, 2, True)]
    assert table.read().count() == 99_999
    replaced_files = files_before - set(table.read().inputFiles())
    assert (
        len(replaced_files) == 2
        and set(spark.read.parquet(*table.superseded()).inputFiles()) == replaced_files
    )


def test_merge_avoids_listing_history_and_recovers_from_truncated_commit_marker(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.delattr(bucketed_table.storage, "glob")
    for batch_id in range(4):
        table.apply(
            f"step-{batch_id}", create_df_from_columns(spark, key=[0], value=[batch_id])
        )
    bucketed_table.storage.write_line(
        spark, str(tmp_path / "_commit-0.json"), '{"merge_no": 4, "cut off'
    )
    assert [table.has_applied(f"step-{batch_id}") for batch_id in range(4)] == [
        True,
        True,
        True,
        False,
    ]
    assert collect_sorted_rows(table.read()) == [(0, 2)]
    table.apply("step-3", create_df_from_columns(spark, key=[0], value=[3]))
    assert collect_sorted_rows(table.read()) == [(0, 3)]


def test_numeric_key_lookup_avoids_full_table_scan(spark, tmp_path, many_buckets):
    table = BucketedTable(
        spark, str(tmp_path), {"key": "bigint", "patient": "bigint"}, ["patient", "key"]
    )
    table.apply(
        "all",
        spark.range(1_000_000).selectExpr("id AS key", "id * 7919 % 500000 AS patient"),
    )
    matched_df = table.read_matching(
        create_df_from_columns(spark, patient=[5, 250_000, 499_999]), "patient"
    )
    assert len(matched_df.collect()) == 6
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    assert (
        table.read_matching(spark.range(1_000).toDF("patient"), "patient").count()
        == 2_000
    )


def test_string_key_lookup_avoids_full_table_scan(spark, tmp_path, many_buckets):
    table = BucketedTable(spark, str(tmp_path), {"key": "string"}, ["key"])
    edge_case_keys_df = spark.createDataFrame([("it's \\ ${é}",), ("",)], "key string")
    table.apply(
        "all",
        spark.range(1_000_000)
        .selectExpr("string(id * 7919 % 1000000) AS key")
        .union(edge_case_keys_df),
    )
    matched_df = table.read_matching(
        edge_case_keys_df.union(
            spark.sql("VALUES ('5'), ('654321'), ('absent'), (NULL)")
        ),
        "key",
    )
    assert sorted(key for (key,) in matched_df.collect()) == [
        "",
        "5",
        "654321",
        "it's \\ ${é}",
    ]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000


def test_merge_keeps_latest_note_regardless_of_batch_order(spark, tmp_path):
    def parse_storetime(text: str | None) -> datetime | None:
        try:
            return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    def get_sort_key(note: dict) -> list:
        values = (
            parse_storetime(note["storetime"]),
            note["text"],
            note["charttime"],
            note["hadm_id"],
            note["subject_id"],
        )
        return [(value is not None, value) for value in values]

    notes = generate_edge_case_tables()["notes"]
    notes_table = LatestNotesTable(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 0):
        notes_table.merge(f"part-{batch_id}", frame(spark, "notes", notes[batch_id::3]))
    latest_by_id = {
        note["note_id"]: note
        for note in sorted(notes, key=get_sort_key)
        if note["note_id"]
    }
    expected = [
        (
            note_id,
            note["subject_id"],
            note["hadm_id"],
            note["charttime"],
            parse_storetime(note["storetime"]),
            note["text"],
        )
        for note_id, note in latest_by_id.items()
    ]
    assert collect_sorted_rows(notes_table.read()) == sorted(expected, key=repr)
    assert notes_table.quarantine.read().count() == sum(
        note["note_id"] is None for note in notes
    )


def test_merge_shuffles_text_only_for_affected_notes(
    spark, tmp_path, no_broadcast, monkeypatch
):
    def create_note_versions(ids, day: int):
        # These notes are synthetic.
        note = {
            "subject_id": 1,
            "storetime": f"2150-01-0{day} 00:00:00",
            "text": f"day {day}",
        }
        return frame(spark, "notes", [note | {"note_id": f"n{i}"} for i in ids])

    notes_table = LatestNotesTable(spark, str(tmp_path))
    notes_table.merge("base", create_note_versions(range(20_000), 2))
    shuffled_row_counts = []
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: shuffled_row_counts.append(count_shuffled_rows(df, "text"))
            or get_writer(df)
        ),
    )
    notes_table.merge(
        "amended",
        create_note_versions(range(300), 1).union(
            create_note_versions([*range(250, 500), 20_000], 3)
        ),
    )
    assert sum(shuffled_row_counts) < 2_000
    upserted_ids = {*range(250, 500), 20_000}
    expected = [
        (f"n{i}", f"day {3 if i in upserted_ids else 2}") for i in range(20_001)
    ]
    assert collect_sorted_rows(notes_table.read(), "note_id", "text") == sorted(
        expected, key=repr
    )


def test_shuffle_free_merges_preserve_rows_and_keep_one_file_per_bucket(
    spark, table, no_broadcast
):
    expected = {}
    for batch_id in range(8):
        # Only affected buckets are compacted, so each batch has enough keys to affect all of them.
        keys = list(range(2_000 * batch_id, 2_000 * batch_id + 3_000))
        table.apply(
            batch_id,
            create_df_from_columns(spark, key=keys, value=[batch_id] * 3_000),
            spark.sql(f"SELECT {batch_id - 1} AS key"),
        )
        expected.pop(batch_id - 1, None)
        expected |= dict.fromkeys(keys, batch_id)
    assert sorted(collect_sorted_rows(table.read())) == sorted(expected.items())
    buckets = [file.split("/")[-2] for file in table.read().inputFiles()]
    assert len(buckets) == len(set(buckets))


def test_incremental_labels_match_full_rebuild(spark, sources, messy_dir, tmp_path):
    patients_df, admissions_df, icustays_df = sources.require(
        "patients", "admissions", "icustays"
    )
    labels_table = IncrementalLabelTable(spark, str(tmp_path))
    labels_table.merge(
        "low", admissions_df.filter("hadm_id < 700"), patients_df, icustays_df
    )
    next_ids_before = dict(
        collect_sorted_rows(labels_table.read(), "hadm_id", "next_hadm_id")
    )
    for _ in range(2):
        labels_table.merge(
            "high", admissions_df.filter("hadm_id >= 700"), patients_df, icustays_df
        )

    result_df = labels_table.read().drop("change_kind")
    rebuild_sql = f"-- uses: admission_outcomes\nSELECT {', '.join(result_df.columns)} FROM admission_outcomes"
    assert_matches_sql(result_df, with_dependencies(rebuild_sql), messy_dir)
    for hadm_id, next_id, change_kind in collect_sorted_rows(
        labels_table.read(), "hadm_id", "next_hadm_id", "change_kind"
    ):
        assert change_kind == (
            "inserted"
            if hadm_id >= 700
            else "unchanged" if next_ids_before[hadm_id] == next_id else "updated"
        )


def test_reassigning_admission_updates_labels_for_both_patients(spark, tmp_path):
    first_admission = {
        "hadm_id": 1,
        "subject_id": 1,
        "admittime": make_timestamp("01-01"),
        "dischtime": make_timestamp("01-02"),
    }
    second_admission = {
        "hadm_id": 2,
        "subject_id": 1,
        "admittime": make_timestamp("01-05"),
    }
    empty_dfs = frame(spark, "patients", []), frame(spark, "icustays", [])
    labels_table = IncrementalLabelTable(spark, str(tmp_path))
    labels_table.merge(
        "wrong",
        frame(spark, "admissions", [first_admission, second_admission]),
        *empty_dfs,
    )
    labels_table.merge(
        "corrected",
        frame(spark, "admissions", [second_admission | {"subject_id": 2}]),
        *empty_dfs,
    )
    assert collect_sorted_rows(
        labels_table.read(),
        "hadm_id",
        "subject_id",
        "readmission_30d_hosp",
        "change_kind",
    ) == [
        (1, 1, 0, "updated"),
        (2, 2, 0, "updated"),
    ]


def test_incremental_link_counts_match_full_rebuild(
    spark, sources, messy_dir, tmp_path
):
    counts_table = IncrementalLinkCountTable(spark, str(tmp_path))
    counts_table.merge("main", sources["diagnoses"].filter("seq_num = 1"), sources)
    rows_before = {row[0]: row[:-1] for row in collect_sorted_rows(counts_table.read())}
    for _ in range(2):
        counts_table.merge(
            "further", sources["diagnoses"].filter("seq_num > 1"), sources
        )

    count_exprs = ", ".join(
        f"count(*) FILTER (modality = '{modality}') AS {modality}_rows"
        for modality in MODALITIES
    )
    rebuild_sql = f"""-- uses: cohort_stays, link_events
        SELECT hadm_id, subject_id, {count_exprs}
        FROM cohort_stays LEFT JOIN link_events USING (subject_id, hadm_id) GROUP BY ALL"""
    assert_matches_sql(
        counts_table.read().drop("change_kind"),
        with_dependencies(rebuild_sql),
        messy_dir,
    )
    rows_after = collect_sorted_rows(counts_table.read())
    assert {row[-1] for row in rows_after} == {"inserted", "updated", "unchanged"}
    for *row, change_kind in rows_after:
        assert change_kind == (
            "inserted"
            if row[0] not in rows_before
            else "unchanged" if rows_before[row[0]] == (*row,) else "updated"
        )


def test_editing_class_list_reclassifies_only_affected_rows(spark, sources, tmp_path):
    diagnoses_df = sources["diagnoses"]
    cohort_table = IncrementalCohortTable(spark, str(tmp_path))
    top_priority_class = {
        "line_no": 0,
        "tier": "coarse",
        "internal_code": "N",
        "icd10_code": "G45 / I25",
    }
    edited_classes_df = frame(
        spark, "disease_classes", [top_priority_class, *CLASSES[:2]]
    )
    cohort_table.classify("original", diagnoses_df, sources["disease_classes"])
    changes_df = cohort_table.classify("edited", diagnoses_df, edited_classes_df)
    assert collect_sorted_rows(
        changes_df.select(
            "icd_code", "old_class", "new_class", "change_kind"
        ).distinct()
    ) == [
        ("435", "C", None, "removed"),
        ("G459", None, "N", "added"),
        ("I25", "A", "N", "changed"),
    ]
    assert_same_rows(
        cohort_table.read(),
        cohort_diagnoses(diagnoses_df, edited_classes_df).drop("cvd_fine_category"),
    )
