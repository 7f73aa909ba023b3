"""Linkage audits: dropped events, reassigned notes and unresolved note references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.cohort import index_cohort
from wardlink.operators.ecg import match_ecgs, expand_note_links
from wardlink.operators.echo import match_echos
from wardlink.operators.events import STUDY_MODALITIES, union_events, to_events
from wardlink.operators.intervals import USABLE_WINDOW
from wardlink.operators.notes import with_assignment
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import write_table


def quarantine_unlinked_events(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all events not linked to a cohort stay, partitioned by modality and reason."""
    sources = open_sources(spark, data_dir)
    index = index_cohort(sources)
    unlinked_notes = to_events(
        with_assignment(sources["notes"].drop("text"), index).filter(
            "linked_by IS NULL"
        ),
        "note",
    )
    unlinked_studies = (
        index.first_containing(union_events(sources, STUDY_MODALITIES), "event_time")
        .filter("containing_hadm_id IS NULL")
        .select(*unlinked_notes.columns)
    )
    stay_counts = index.stays.groupBy("subject_id").agg(
        F.expr(f"count_if({USABLE_WINDOW}) AS usable_stays")
    )
    reason = """CASE WHEN usable_stays IS NULL THEN 'not_in_cohort'
                     WHEN event_time IS NULL THEN 'no_time'
                     WHEN usable_stays = 0 THEN 'no_usable_stay'
                     ELSE 'outside_stays' END"""
    unlinked_events = unlinked_notes.unionByName(unlinked_studies)
    with_stay_counts = spread_join(
        unlinked_events, stay_counts, ["subject_id"], "left", like=union_events(sources)
    )
    quarantined = with_stay_counts.selectExpr(
        *unlinked_events.columns, f"{reason} AS reason"
    )
    return write_table(
        quarantined, output_root, "unlinked_events", partition_by=["modality", "reason"]
    )


def note_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per note file, how often linking confirms, fills, overwrites or falls back to a note's `hadm_id`."""
    sources = open_sources(spark, data_dir)
    assignment = """CASE WHEN linked_by IS NULL THEN 'dropped'
                         WHEN linked_by = 'key' THEN 'fallback'
                         WHEN hadm_id IS NULL THEN 'filled'
                         WHEN hadm_id = assigned_hadm_id THEN 'confirmed'
                         ELSE 'overwritten' END"""
    return (
        with_assignment(sources["notes"].drop("text"), index_cohort(sources))
        .groupBy("note_file", F.expr(f"{assignment} AS assignment"))
        .agg(
            F.expr("count(*) AS note_rows"),
            F.expr("count(DISTINCT subject_id) AS patient_count"),
        )
        .selectExpr(
            "*", "note_rows / sum(note_rows) OVER (PARTITION BY note_file) AS share"
        )
    )


def note_link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the note references of linked ECGs and echos by resolution status.

    The status shows whether the note is in the same stay or another one, or why its text is unavailable.
    """
    sources = open_sources(spark, data_dir)
    notes, ecgs, echos = sources.require("notes", "ecg_measurements", "echo_studies")
    index = index_cohort(sources)
    reference_columns = ("hadm_id", "study_id", "note_id")
    references = materialize(
        expand_note_links(match_ecgs(ecgs, index))
        .selectExpr("'ecg' AS modality", *reference_columns)
        .unionByName(
            match_echos(echos, index).selectExpr(
                "'echo' AS modality", *reference_columns
            )
        )
    )
    assignments = materialize(
        with_assignment(notes.drop("text").filter("note_id IS NOT NULL"), index)
        .selectExpr("note_id", "assigned_hadm_id AS hadm_id")
        .distinct()
    )
    link_flags = assignments.groupBy("note_id").agg(
        F.expr("count(hadm_id) > 0 AS is_linked")
    )
    same_stay_flags = assignments.selectExpr("*", "true AS in_same_stay")
    flagged_references = spread_join(
        references, same_stay_flags, ["note_id", "hadm_id"], "left"
    )
    status = """CASE WHEN note_id IS NULL THEN 'no_id'
                     WHEN is_linked IS NULL THEN 'unknown_note'
                     WHEN NOT is_linked THEN 'unlinked_note'
                     WHEN in_same_stay THEN 'same_stay'
                     ELSE 'other_stay' END"""
    return (
        spread_join(
            flagged_references, link_flags, ["note_id"], "left", like=references
        )
        .groupBy("modality", F.expr(f"{status} AS link_status"))
        .agg(
            F.expr("count(*) AS reference_count"),
            F.expr("count(DISTINCT study_id) AS study_count"),
        )
    )
