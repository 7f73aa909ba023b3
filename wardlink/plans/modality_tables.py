"""Per-modality detail and rollup tables for linked events, computed without running the build."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.cohort import index_cohort
from wardlink.operators.cxr import (
    CXR_ROLLUP,
    cxr_metadata,
    cxr_reports,
    match_images,
    match_labelled_images,
    study_visits,
    load_reports_for_visits,
)
from wardlink.operators.ecg import (
    ECG_ROLLUP,
    ecg_details,
    ecg_readings,
    match_ecgs,
    expand_note_links,
)
from wardlink.operators.echo import (
    ECHO_ROLLUP,
    echo_details,
    match_echos,
    join_image_files,
)
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import (
    CONTENT_COLUMNS,
    NOTE_ROLLUP,
    assign_notes,
    link_referenced_notes,
)
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import MODALITY_TABLES
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import Sources

ROLLUPS = {
    rollup.modality: rollup
    for rollup in (NOTE_ROLLUP, CXR_ROLLUP, ECG_ROLLUP, ECHO_ROLLUP)
}


def get_linked_rows(sources: Sources, index: StayIndex, modality: str) -> DataFrame:
    """Return a modality's linked and enriched rows, at the input grain of its rollup."""
    events, *detail_tables = sources.require(*MODALITY_TABLES[modality])
    if modality == "note":
        return assign_notes(events.drop("text"), index)
    if modality == "cxr":
        return match_labelled_images(events, *detail_tables, index)
    if modality == "ecg":
        return expand_note_links(match_ecgs(events, index))
    return join_image_files(match_echos(events, index), *detail_tables)


def build_stay_rollup(sources: Sources, index: StayIndex, modality: str) -> DataFrame:
    """Aggregate a modality's linked rows into lists, counts and a flag per linked stay."""
    return ROLLUPS[modality].with_lists(get_linked_rows(sources, index, modality))


def matched_note_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every note linked to a cohort stay, with that stay's id."""
    sources, index = _open(spark, data_dir)
    return assign_notes(sources["notes"], index).select(*CONTENT_COLUMNS)


def matched_cxr_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report of each X-ray study taken during a cohort stay."""
    sources, index = _open(spark, data_dir)
    images, studies = sources.require("cxr_images", "cxr_studies")
    visits = materialize(study_visits(match_images(images, index)))
    return cxr_reports(
        visits, load_reports_for_visits(visits, studies, sources.report_root)
    )


def matched_cxr_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every X-ray image taken during a cohort stay, with its path and its study's findings."""
    return cxr_metadata(get_linked_rows(*_open(spark, data_dir), "cxr"))


def matched_ecg_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine measurements of every ECG taken during a cohort stay, one row per note link."""
    sources, index = _open(spark, data_dir)
    return ecg_readings(match_ecgs(sources["ecg_measurements"], index))


def matched_ecg_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ECG taken during a cohort stay, with its waveform path and linked note text."""
    sources, index = _open(spark, data_dir)
    ecgs, notes = sources.require("ecg_measurements", "notes")
    matched = materialize(match_ecgs(ecgs, index))
    return ecg_details(
        matched, link_referenced_notes(notes, expand_note_links(matched), index)
    )


def matched_echo_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every image file of the echo studies taken during a cohort stay, with the study's note."""
    sources, index = _open(spark, data_dir)
    studies, records, notes = sources.require("echo_studies", "echo_records", "notes")
    matched = materialize(match_echos(studies, index))
    return echo_details(matched, records, link_referenced_notes(notes, matched, index))


def rollup_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the note lists and count for stays with notes, one row per stay rather than per diagnosis."""
    return build_stay_rollup(*_open(spark, data_dir), "note")


def rollup_cxr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the X-ray lists and counts for stays with images, one row per stay rather than per diagnosis."""
    return build_stay_rollup(*_open(spark, data_dir), "cxr")


def rollup_ecg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ECG lists and count for stays with ECGs, one row per stay rather than per diagnosis."""
    return build_stay_rollup(*_open(spark, data_dir), "ecg")


def rollup_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the echo lists and counts for stays with studies, one row per stay rather than per diagnosis."""
    return build_stay_rollup(*_open(spark, data_dir), "echo")


def _open(spark: SparkSession, data_dir: str) -> tuple[Sources, StayIndex]:
    sources = open_sources(spark, data_dir)
    return sources, index_cohort(sources)
