"""Tests for single-stage runs: full and debug modes, label file input and reruns. All data is synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    find_executed_plan_nodes,
)
from tests.test_build import (
    EXPECTED_COLUMN_COUNTS,
    read_published_rows,
    write_raw_inputs,
)
from tests.ward import (
    make_timestamp,
    create_df_from_columns,
    generate_edge_case_tables,
    collect_sorted_rows,
)
from wardlink.__main__ import main
from wardlink.definitions import load_sql_definition
from wardlink.errors import ConfigurationError, MissingInputError
from wardlink.operators.rollup import attach_rollups
from wardlink.plans import single_stage
from wardlink.plans.build import Build, DebugLimits, build_cohort, select_sources
from wardlink.plans.build_diff import compare_builds, diff_labels
from wardlink.plans.codebook import describe_columns, describe_lists, write_codebook
from wardlink.plans.single_stage import run_stage
from wardlink.plans.stages import CLEAN, COHORT, LABELS, NOTE, STAGES
from wardlink.sources.label_file import LABEL_FILE_COLUMNS
from wardlink.sources.tables import Sources

LIMITS = DebugLimits(patients=3, rows_per_note_file=60, reports=4)


def read_file_contents(root: Path, pattern: str = "*") -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for entry in root.glob(pattern)
        for path in entry.rglob("*")
        if path.is_file()
    }


def write_label_file(path: Path, row: dict, without: str = "") -> str:
    columns = [
        "Unnamed: 0",
        *(name for name in reversed(LABEL_FILE_COLUMNS) if name != without),
    ]
    path.write_bytes(
        gzip.compress(
            f"{','.join(columns)}\r\n{','.join(row.get(name, '') for name in columns)}".encode()
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def sources(spark, messy_dir):
    return Sources.from_parquet(spark, messy_dir)


@pytest.fixture(scope="module")
def both_modes(sources, tmp_path_factory):
    """Run a full build, then each stage in debug mode with only its declared inputs; return the output root."""
    root = tmp_path_factory.mktemp("modes")
    build_cohort(sources, str(root))
    full_build_files = read_file_contents(root, "*_full*")
    for stage in STAGES:
        stage_sources = Sources.from_frames(
            sources.spark, **{name: sources[name] for name in stage.reads}
        )
        run_stage(stage_sources, str(root), stage, "debug", limits=LIMITS)
    assert read_file_contents(root, "*_full*") == full_build_files
    return root


def test_debug_stage_outputs_match_debug_build(sources, both_modes, tmp_path):
    debug_build = build_cohort(sources, str(tmp_path), "debug", limits=LIMITS)
    for name in EXPECTED_COLUMN_COUNTS:
        assert read_published_rows(both_modes, name, "debug") == read_published_rows(
            tmp_path, name, "debug"
        ), name
        assert (
            0
            < len(read_published_rows(both_modes, name, "debug"))
            < len(read_published_rows(both_modes, name))
        ), name
    assert (
        Build.open(sources.spark, str(both_modes), "debug").counts == debug_build.counts
    )


def test_diff_and_codebook_support_both_modes_without_modifying_builds(
    spark, both_modes, messy_dir
):
    root = str(both_modes)
    files_before = read_file_contents(both_modes)
    diff_df = compare_builds(spark, root, root, old_mode="debug")
    assert_same_rows(
        diff_df,
        diff_labels(
            Build.open(spark, root, "debug").labels, Build.open(spark, root).labels
        ),
    )
    assert collect_sorted_rows(diff_df.select("change_kind").distinct()) == [
        ("added",),
        ("changed",),
    ]
    assert_matches_sql(
        write_codebook(spark, root), load_sql_definition("dataset_codebook"), messy_dir
    )
    debug_row_count = len(read_published_rows(both_modes, "clean_details", "debug"))
    assert (
        collect_sorted_rows(write_codebook(spark, root, mode="debug"), "row_count")
        == [(debug_row_count,)] * 95
    )
    assert read_file_contents(both_modes) == files_before


def test_describe_columns_returns_expected_statistics(spark):
    df = create_df_from_columns(
        spark,
        copies=[2, 1, 1],
        n=[10, 9, None],
        word=["", "", None],
        times=[[make_timestamp("01-02"), None], [], [make_timestamp("01-01")]],
    )
    assert collect_sorted_rows(describe_columns(df, weight="copies")) == [
        ("n", 4, 1, 3, 2, 9, 10, None, None, None),
        (
            "times",
            4,
            1,
            3,
            2,
            None,
            None,
            make_timestamp("01-01"),
            make_timestamp("01-02"),
            2,
        ),
        ("word", 4, 1, 3, 1, None, None, None, None, None),
    ]


@pytest.mark.parametrize("kept", ["true", "hadm_id > 2", "false"])
def test_describe_lists_does_not_shuffle_array_columns(spark, no_broadcast, kept):
    stays = create_df_from_columns(
        spark, hadm_id=[1, 2, 3, 4], copies=[2, 3, 5, 7]
    ).filter(kept)
    rollups = [
        create_df_from_columns(
            spark, hadm_id=[1, 2, 3], matched_n=[[4, None, 4], [None], []]
        ).filter(kept),
        create_df_from_columns(
            spark,
            hadm_id=[2],
            matched_times=[[make_timestamp("01-02"), make_timestamp("01-01")]],
        ).filter(kept),
    ]
    codebook = describe_lists(stays, rollups)
    codebook.collect()
    assert not any(
        "array<" in node.schema().catalogString()
        for node in find_executed_plan_nodes(codebook, "Exchange")
    )
    assert_same_rows(
        codebook,
        describe_columns(
            attach_rollups(stays, rollups).drop("hadm_id"), weight="copies"
        ),
    )


def test_rerunning_stage_invalidates_downstream_tables(spark, sources, tmp_path):
    build_cohort(select_sources(sources, ["note", "echo"]), str(tmp_path))
    run_stage(
        sources.replace(diagnoses=sources["diagnoses"].filter("seq_num = 1")),
        str(tmp_path),
        LABELS,
    )
    assert [
        name for name in EXPECTED_COLUMN_COUNTS if read_published_rows(tmp_path, name)
    ] == list(LABELS.publishes)
    saved_paths = (tmp_path / "stages_full").glob("*.parquet")
    assert [
        path.stem for path in saved_paths if not spark.read.parquet(str(path)).isEmpty()
    ] == list(LABELS.saves)
    with pytest.raises(MissingInputError, match="run stage 'cohort' first"):
        run_stage(sources, str(tmp_path), CLEAN)


def test_external_label_file_values_are_preserved(spark, messy_dir, tmp_path):
    row = {
        "subject_id": "1",
        "hadm_id": "9007199254740993",
        "icd_code": "4101 ",
        "icd_version": "9.0",
    }
    row |= {
        "long_title": "NA",
        "dod": "2150-03-08",
        "admittime": "2150-03-08 02:30:00.25",
        "next_stay_id": "7.0",
    }
    for title in ("NA", "007"):
        write_label_file(
            tmp_path / "labels_details_debug.csv.gz", row | {"long_title": title}
        )
        cohort = single_stage.disease_cohort(spark, messy_dir, str(tmp_path), "debug")
        expected = (
            1,
            9007199254740993,
            "4101 ",
            9,
            title,
            make_timestamp("03-08"),
            make_timestamp("03-08 02:30:00.25"),
            7,
            "A1",
        )
        assert collect_sorted_rows(cohort, *row, "cvd_fine_category") == [expected]
    assert cohort.dtypes[:20] == single_stage.outcome_labels(spark, messy_dir).dtypes


def test_invalid_stage_inputs_raise_without_writing_output(sources, tmp_path):
    root = str(tmp_path)
    valid_file = write_label_file(tmp_path / "labels_details_debug.csv.gz", {})
    missing_column_file = write_label_file(
        tmp_path / "partial.csv.gz", {}, without="dischtime"
    )
    with pytest.raises(
        MissingInputError, match=r"labels_details_full\.csv\.gz is missing"
    ):
        run_stage(sources, root, COHORT)
    with pytest.raises(MissingInputError, match=r"lacks column\(s\) dischtime"):
        run_stage(sources, root, COHORT, label_file=missing_column_file)
    with pytest.raises(MissingInputError, match="'disease_classes' is missing"):
        run_stage(sources.replace(disease_classes=None), root, COHORT, "debug")
    with pytest.raises(ConfigurationError, match="Only the cohort stage"):
        run_stage(sources, root, NOTE, label_file=valid_file)
    assert sorted(map(str, tmp_path.iterdir())) == [valid_file, missing_column_file]


def test_cli_runs_stages_from_label_file_without_core_tables(
    both_modes, tmp_path, capsys
):
    write_raw_inputs(tmp_path / "all", generate_edge_case_tables())
    (tmp_path / "some").mkdir()
    for subdir in ("classes", "cxr"):
        (tmp_path / "some" / subdir).symlink_to(tmp_path / "all" / subdir)
    path_args = [str(tmp_path / "some"), str(tmp_path / "out")]
    assert (
        main(
            [
                *path_args,
                "--stage",
                "cohort",
                "--labels",
                str(both_modes / "labels_details_full.csv.gz"),
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert main([*path_args, "--stage", "cxr"]) == 0
    assert json.loads(capsys.readouterr().out)["cxr"]["failed_reads"] == 0
    for name in ("cohort", "cxr_reports", "cxr_metadata"):
        assert read_published_rows(tmp_path / "out", name) == read_published_rows(
            both_modes, name
        ), name
    assert main([*path_args, "--stage", "echo"]) == 1
