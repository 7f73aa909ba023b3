"""Match echo studies to cohort stays."""

from pyspark.sql import DataFrame

from wardlink.functions.times import parse_strict_timestamp
from wardlink.operators.events import EVENT_TIME
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import with_note_text
from wardlink.operators.rollup import Rollup, distinct, collect_non_null
from wardlink.operators.skew import spread_join

ECHO_ROLLUP = Rollup(
    modality="echo",
    order=("echo_time", "study_id", "dicom_filepath"),
    lists={
        "study_ids": distinct("study_id"),
        "study_times": distinct("echo_time"),
        "note_ids": distinct("note_id"),
        "note_charttimes": distinct("note_charttime"),
        "dicom_paths": collect_non_null("dicom_filepath"),
    },
    counts={"echo_study_count": "study_ids", "echo_dicom_count": "dicom_paths"},
)


def match_echos(studies: DataFrame, index: StayIndex) -> DataFrame:
    """Return one row per study and containing stay, with parsed timestamps and the stay's `hadm_id`."""
    timestamped = studies.selectExpr(
        "subject_id",
        "study_id",
        f"{EVENT_TIME['echo']} AS echo_time",
        "note_id",
        f"{parse_strict_timestamp('note_charttime')} AS note_charttime",
    )
    return index.every_containing(timestamped, "echo_time")


def join_image_files(studies: DataFrame, records: DataFrame) -> DataFrame:
    """Join studies to their files on `study_id`, ignoring the file's patient. Studies without files keep one row."""
    return spread_join(
        records.select("study_id", "dicom_filepath"), studies, ["study_id"], "right"
    )


def echo_details(
    matched_echos: DataFrame, records: DataFrame, linked_notes: DataFrame
) -> DataFrame:
    """Build the output table of image files, each with its study's note text."""
    # Join the text before the files so it is shuffled once per study rather than once per file.
    echos_with_text = with_note_text(matched_echos, linked_notes, "echo_note_text")
    return join_image_files(echos_with_text, records).selectExpr(
        "subject_id",
        "hadm_id",
        "study_id",
        "echo_time",
        "note_id",
        "note_charttime",
        "dicom_filepath AS echo_dicom_path_relative",
        "echo_note_text",
    )
