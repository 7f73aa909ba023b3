"""End-to-end build tests covering output files, resuming, missing inputs and the CLI."""

import csv
import gzip
import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.ward import generate_edge_case_tables, collect_sorted_rows, write_tables
from wardlink.__main__ import main
from wardlink.definitions import load_sql_definition
from wardlink.errors import ConfigurationError, MissingInputError
from wardlink.incremental.links import IncrementalLinkCountTable
from wardlink.plans import single_stage, stages
from wardlink.plans.build import (
    DebugLimits,
    build_cohort,
    run_build,
    run_stages,
    select_sources,
    limit_sources,
)
from wardlink.plans.build_diff import compare_builds, diff_labels
from wardlink.plans.datasets import clean_dataset
from wardlink.plans.extracts import media_manifest, patient_timeline, sample_subjects
from wardlink.plans.folder import BuildFolder
from wardlink.plans.stages import StageContext
from wardlink.quality.link_audits import quarantine_unlinked_events
from wardlink.sources.delivery import open_delivery
from wardlink.sources.schemas import FINDINGS, TABLES, get_table_columns
from wardlink.sources.tables import Sources

EXPECTED_COLUMN_COUNTS = {
    "labels": 10,
    "labels_details": 20,
    "cohort": 22,
    "note_content": 7,
    "with_note": 27,
    "cxr_reports": 6,
    "cxr_metadata": 21,
    "with_cxr": 50,
    "ecg_measurements": 34,
    "ecg_details": 39,
    "with_ecg": 87,
    "echo_details": 8,
    "with_all": 95,
    "clean_labels": 22,
    "clean_details": 95,
}


def read_published_rows(root: Path, name: str, mode: str = "full") -> list[list[str]]:
    """Read a published table with Python's CSV reader and return its sorted data rows."""
    rows = []
    for part in Path(root, f"{name}_{mode}.csv.gz").glob("part-*"):
        with gzip.open(part, "rt", newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1:]
    return sorted(rows)


def write_raw_inputs(root: Path, tables: dict[str, list[dict]]) -> None:
    """Write the tables as 18 CSV files and a directory tree of reports, without using Spark."""

    def write(path: str, rows: list[dict], columns, **column_aliases: str) -> None:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        with (gzip.open if path.endswith(".gz") else open)(
            root / path, "wt", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow([*columns, *column_aliases.values()])
            writer.writerows(
                [row.get(name) for name in (*columns, *column_aliases)] for row in rows
            )

    study_keys = ["subject_id", "study_id"]
    images = tables["cxr_images"]
    studies = tables["cxr_studies"]
    ecgs = tables["ecg_measurements"]
    unique_images = list({row["dicom_id"]: row for row in images}.values())
    unique_ecgs = list({row["study_id"]: row for row in ecgs}.values())
    for path, name in {
        "3.1/hosp/patients.csv.gz": "patients",
        "3.1/hosp/admissions.csv.gz": "admissions",
        "3.1/hosp/diagnoses_icd.csv.gz": "diagnoses",
        "3.1/hosp/d_icd_diagnoses.csv.gz": "icd_titles",
        "3.1/icu/icustays.csv.gz": "icustays",
        "echo/echo-study-list.csv": "echo_studies",
        "echo/echo-record-list.csv": "echo_records",
    }.items():
        write(path, tables[name], TABLES[name])
    classes = sorted(tables["disease_classes"], key=lambda row: row["line_no"])
    for tier in ("coarse", "fine"):
        tier_rows = [row for row in classes if row["tier"] == tier]
        write(
            f"classes/{tier}.csv",
            tier_rows,
            ["icd9_code", "icd10_code"],
            internal_code="InternalCode",
        )
    for name in ("radiology", "discharge"):
        notes = [row for row in tables["notes"] if row["note_file"] == name]
        write(
            f"note/{name}.csv.gz",
            notes,
            get_table_columns("notes", without=("note_file",)),
        )
    write(
        "cxr/metadata.csv.gz",
        images,
        get_table_columns("cxr_images", without=("image_path",)),
    )
    write(
        "cxr/chexpert.csv.gz",
        studies,
        study_keys,
        **{name: name.replace("_", " ").title() for name in FINDINGS},
    )
    write("cxr/cxr-study-list.csv.gz", studies, study_keys, report_path="path")
    write(
        "cxr/cxr-record-list.csv.gz",
        unique_images,
        [*study_keys, "dicom_id"],
        image_path="path",
    )
    write(
        "ecg/machine_measurements.csv",
        ecgs,
        get_table_columns("ecg_measurements", without=("waveform_path", "note_links")),
    )
    write("ecg/record_list.csv", unique_ecgs, study_keys, waveform_path="path")
    links = [ecg | link for ecg in unique_ecgs for link in ecg["note_links"] or ()]
    write(
        "ecg/waveform_note_links.csv",
        links,
        [*study_keys, "note_id", "note_seq", "charttime"],
    )
    for row in studies:
        if row["report_path"] and row["report_file"] is not None:
            (root / "cxr" / row["report_path"]).parent.mkdir(
                parents=True, exist_ok=True
            )
            (root / "cxr" / row["report_path"]).write_bytes(row["report_file"])


@pytest.fixture(scope="module")
def sources(spark, messy_dir):
    return Sources.from_parquet(spark, messy_dir)


@pytest.fixture(scope="module")
def unbroken(sources, tmp_path_factory):
    return build_cohort(sources, str(tmp_path_factory.mktemp("unbroken")))


def test_all_fifteen_tables_are_published(unbroken, messy_dir):
    column_counts = {
        name: {len(row) for row in read_published_rows(unbroken.folder.root, name)}
        for name in unbroken.published
    }
    assert column_counts == {
        name: {count} for name, count in EXPECTED_COLUMN_COUNTS.items()
    }
    assert_matches_sql(
        unbroken.inventory(), load_sql_definition("published_table_sizes"), messy_dir
    )


def test_published_details_round_trip_with_schema(spark, unbroken, messy_dir):
    details_df = clean_dataset(spark, messy_dir)
    assert_same_rows(
        unbroken.folder.read_published("clean_details", dict(details_df.dtypes)),
        details_df,
    )


def test_every_stage_reports_its_counts(unbroken):
    counts = unbroken.counts
    root = unbroken.folder.root
    assert list(counts) == [stage.name for stage in stages.STAGES]
    assert counts["cohort"]["cohort_rows"] == len(read_published_rows(root, "cohort"))
    assert counts["note"]["matched_admissions"] == len(
        {row[1] for row in read_published_rows(root, "note_content")}
    )
    assert counts["cxr"]["matched_studies"] == len(
        read_published_rows(root, "cxr_reports")
    )
    assert (
        counts["clean"]["retention"]
        == counts["clean"]["clean_admissions"] / counts["cohort"]["cohort_admissions"]
    )


def test_csv_build_matches_parquet_build_with_empty_strings_as_null(spark, tmp_path):
    write_raw_inputs(tmp_path / "csv", generate_edge_case_tables())
    tables_without_empty_strings = {
        name: [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]
        for name, rows in generate_edge_case_tables().items()
    }
    write_tables(tmp_path / "parquet", tables_without_empty_strings)
    for input_format in ("csv", "parquet"):
        run_build(
            spark, str(tmp_path / input_format), str(tmp_path / f"from_{input_format}")
        )
    for name in EXPECTED_COLUMN_COUNTS:
        assert read_published_rows(tmp_path / "from_csv", name) == read_published_rows(
            tmp_path / "from_parquet", name
        ), name


def test_resume_skips_completed_stages_and_reruns_the_rest(
    sources, unbroken, tmp_path, monkeypatch
):
    def fail_during_publish(context):
        context.folder.publish("cxr_metadata", context.folder["cohort"])
        raise RuntimeError("power cut")

    def list_output_files(*names: str) -> set[Path]:
        return {
            part
            for name in names
            for part in (tmp_path / f"{name}_full.csv.gz").iterdir()
        }

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(stages.CXR, "publication", fail_during_publish)
        build_cohort(sources, str(tmp_path), stop_after="cxr")
    completed_stage_files = list_output_files("labels", "cohort", "with_note")

    resumed = build_cohort(
        sources.replace(diagnoses=None, notes=None), str(tmp_path), resume=True
    )
    assert list_output_files("labels", "cohort", "with_note") == completed_stage_files
    assert resumed.counts == unbroken.counts
    for name in EXPECTED_COLUMN_COUNTS:
        assert read_published_rows(tmp_path, name) == read_published_rows(
            unbroken.folder.root, name
        ), name

    all_output_files = list_output_files(*EXPECTED_COLUMN_COUNTS)
    assert_same_rows(
        build_cohort(sources, str(tmp_path), resume=True).labels, unbroken.labels
    )
    assert list_output_files(*EXPECTED_COLUMN_COUNTS) == all_output_files


def test_rerun_ignores_and_removes_stale_outputs(sources, tmp_path, caplog):
    build_cohort(select_sources(sources, ["note", "echo"]), str(tmp_path))
    assert any(row[-1] for row in read_published_rows(tmp_path, "echo_details"))
    with caplog.at_level(logging.WARNING):
        rerun = build_cohort(select_sources(sources, ["echo"]), str(tmp_path))
    assert "stage 'note' is skipped" in caplog.text
    assert not any(row[-1] for row in read_published_rows(tmp_path, "echo_details"))
    assert read_published_rows(tmp_path, "note_content") == []
    assert rerun.labels.columns[12:] == [
        *("has_note", "has_cxr", "has_ecg", "has_echo"),
        *("echo_study_count", "echo_dicom_count"),
    ]


def test_missing_inputs_or_invalid_mode_fail_before_writing(sources, tmp_path):
    with pytest.raises(MissingInputError, match="'icustays' is missing"):
        build_cohort(sources.replace(icustays=None), str(tmp_path))
    with pytest.raises(MissingInputError, match="'echo_records' is missing"):
        build_cohort(sources.replace(echo_records=None), str(tmp_path))
    with pytest.raises(MissingInputError, match=r"'notes' lacks column\(s\) charttime"):
        build_cohort(
            sources.replace(notes=sources["notes"].drop("charttime")), str(tmp_path)
        )
    with pytest.raises(MissingInputError, match="one 'patients' list"):
        open_delivery(sources.spark, str(tmp_path))
    with pytest.raises(ConfigurationError, match="not 'quick'"):
        build_cohort(sources, str(tmp_path), "quick")
    assert list(tmp_path.iterdir()) == []


def test_stage_reports_missing_upstream_table(spark, sources):
    with pytest.raises(MissingInputError, match="'labels_details' is missing"):
        run_stages(StageContext(sources, BuildFolder(spark)), [stages.COHORT])


def test_missing_finding_columns_are_filled_with_null(sources):
    studies_df = sources.replace(cxr_studies=sources["cxr_studies"].drop("edema"))[
        "cxr_studies"
    ]
    assert studies_df.dtypes == list(TABLES["cxr_studies"].items())
    assert collect_sorted_rows(studies_df.select("edema").distinct()) == [(None,)]


def test_debug_limits_keep_full_patient_histories_and_cap_each_note_file(sources):
    tables = generate_edge_case_tables()
    limited_sources = limit_sources(
        sources, DebugLimits(patients=2, rows_per_note_file=5)
    )
    expected_hadm_ids = sorted(
        row["hadm_id"] for row in tables["admissions"] if row["subject_id"] <= 2
    )
    assert [
        hadm_id
        for (hadm_id,) in collect_sorted_rows(limited_sources["admissions"], "hadm_id")
    ] == expected_hadm_ids
    for name in ("radiology", "discharge"):
        notes = [
            row
            for row in tables["notes"]
            if row["note_file"] == name and row["note_id"]
        ]
        expected_keys = sorted((row["subject_id"], row["note_id"]) for row in notes)[:5]
        assert (
            sorted(
                collect_sorted_rows(
                    limited_sources["notes"].filter(f"note_file = '{name}'"),
                    "subject_id",
                    "note_id",
                )
            )
            == expected_keys
        )


def test_subject_sample_includes_all_source_tables(spark, messy_dir, tmp_path):
    sample_subjects(spark, messy_dir, str(tmp_path), size=3)
    extract = Sources.from_parquet(spark, str(tmp_path))
    assert extract.available(*TABLES) == list(TABLES)
    assert collect_sorted_rows(extract["notes"].select("subject_id").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_refuses_to_overwrite_externally_written_data(spark, tmp_path):
    input_dir = write_tables(tmp_path, generate_edge_case_tables())
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(ConfigurationError, match="did not write"):
        sample_subjects(spark, input_dir, output_root=input_dir, size=1)
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_timeline_is_written_in_sorted_order(spark, messy_dir, tmp_path):
    patient_timeline(spark, messy_dir, str(tmp_path))
    parts = sorted((tmp_path / "patient_timeline.parquet").glob("part-*"))
    stored_keys = [
        tuple(row)
        for part in parts
        for row in spark.read.parquet(str(part))["subject_id", "entry_no"].collect()
    ]
    assert stored_keys == sorted(stored_keys)


def test_manifest_writes_path_lists_partitioned_by_file_kind(
    spark, messy_dir, tmp_path
):
    manifest_df = media_manifest(spark, messy_dir, str(tmp_path))
    parts = (tmp_path / "media_paths").glob("file_kind=*/part-*")
    listed_paths = [
        (part.parent.name.split("=")[1], path)
        for part in parts
        for path in part.read_text().splitlines()
    ]
    assert sorted(listed_paths, key=repr) == collect_sorted_rows(
        manifest_df, "file_kind", "file_path"
    )


def test_rerun_overwrites_all_quarantine_partitions(spark, messy_dir, tmp_path):
    quarantine_unlinked_events(spark, messy_dir, str(tmp_path))
    assert (
        tmp_path / "unlinked_events.parquet" / "modality=ecg" / "reason=no_time"
    ).is_dir()
    single_note_dir = write_tables(
        tmp_path / "input", {"notes": [{"subject_id": 5, "note_file": "radiology"}]}
    )
    quarantined_df = quarantine_unlinked_events(spark, single_note_dir, str(tmp_path))
    assert collect_sorted_rows(quarantined_df) == [
        ("note", 5, None, None, "not_in_cohort")
    ]


def test_cli_debug_build_preserves_full_build_output(
    unbroken, messy_dir, tmp_path, capsys, caplog
):
    root = unbroken.folder.root
    full_cohort = read_published_rows(root, "cohort")
    assert (
        main(
            [
                messy_dir,
                root,
                "--mode",
                "debug",
                "--standard-classes",
                "--stop-after",
                "cohort",
            ]
        )
        == 0
    )
    assert "This is a trial" in caplog.text
    assert list(json.loads(capsys.readouterr().out)) == ["labels", "cohort"]
    assert {row[-2] for row in read_published_rows(root, "cohort", "debug")} == {
        "CVD_C",
        "CVD_E",
        "CVD_F",
    }
    assert read_published_rows(root, "cohort") == full_cohort
    assert main([str(tmp_path), str(tmp_path)]) == 1
    assert "one 'patients' list" in capsys.readouterr().err


def test_cli_defaults_to_full_mode_and_accepts_custom_class_lists(
    messy_dir, tmp_path, spark
):
    for tier, line in (("coarse", "MINE,,I21"), ("fine", "MINE1,,I214")):
        (tmp_path / f"my_{tier}_list.csv").write_text(
            f"InternalCode,ICD9_Code,ICD10_Code\n{line}\n"
        )
    assert (
        main(
            [
                messy_dir,
                str(tmp_path / "out"),
                "--classes",
                str(tmp_path),
                "--stop-after",
                "cohort",
            ]
        )
        == 0
    )
    assert {
        tuple(row[-2:])
        for row in read_published_rows(tmp_path / "out", "cohort", "full")
    } == {("MINE", "MINE1")}
    assert main([messy_dir, str(tmp_path / "out"), "--classes", messy_dir]) == 1


def test_sequential_stage_jobs_match_full_build(spark, unbroken, messy_dir, tmp_path):
    root = str(tmp_path)
    with pytest.raises(MissingInputError, match="run stage 'labels' first"):
        single_stage.disease_cohort(spark, messy_dir, root)
    assert list(tmp_path.iterdir()) == []

    for name in (
        "outcome_labels",
        "disease_cohort",
        "link_notes",
        "link_cxr",
        "link_ecg",
        "link_echo",
        "clean_cohort",
    ):
        getattr(single_stage, name)(spark, messy_dir, root)
    for name in EXPECTED_COLUMN_COUNTS:
        assert read_published_rows(tmp_path, name) == read_published_rows(
            unbroken.folder.root, name
        ), name
    assert compare_builds(spark, unbroken.folder.root, root).isEmpty()

    single_stage.disease_cohort(spark, messy_dir, root)
    with pytest.raises(MissingInputError, match="'clean_labels' is missing"):
        compare_builds(spark, unbroken.folder.root, root)
    assert single_stage.clean_cohort(spark, messy_dir, root).isEmpty()


def test_diff_labels_reports_added_removed_and_changed_rows(unbroken):
    template_df = (
        unbroken.labels.orderBy(*unbroken.labels.columns)
        .limit(1)
        .withColumn("icd_code", F.lit(None).cast("string"))
    )

    def make_labels(*seq_nums: int):
        return template_df.withColumn("seq_num", F.explode(F.lit(list(seq_nums))))

    old_df = (
        make_labels(1, 2, 3, 4)
        .withColumn("long_title", F.lit("Before"))
        .drop("echo_dicom_count")
    )
    title_expr = F.expr("if(seq_num = 4, NULL, 'Before')")
    new_df = make_labels(2, 3, 3, 4, 5).withColumns(
        {"long_title": title_expr, "echo_dicom_count": F.expr("0L")}
    )
    columns = (
        "seq_num",
        "change_kind",
        "changed_columns",
        "old_rows",
        "new_rows",
        "old_long_title",
        "new_long_title",
    )
    assert collect_sorted_rows(diff_labels(old_df, new_df), *columns) == [
        (1, "removed", [], 1, 0, "Before", None),
        (3, "changed", [], 1, 2, "Before", "Before"),
        (4, "changed", ["long_title"], 1, 1, "Before", None),
        (5, "added", [], 0, 1, None, "Before"),
    ]


def test_csv_sources_remain_usable_after_first_merge(spark, sources, tmp_path):
    write_raw_inputs(tmp_path / "csv", generate_edge_case_tables())
    csv_sources = open_delivery(spark, str(tmp_path / "csv"))
    link_counts = IncrementalLinkCountTable(spark, str(tmp_path / "counts"))
    link_counts.merge("main", sources["diagnoses"].filter("seq_num = 1"), csv_sources)
    link_counts.merge(
        "further", sources["diagnoses"].filter("seq_num > 1"), csv_sources
    )
    assert ("inserted",) in collect_sorted_rows(link_counts.read(), "change_kind")
