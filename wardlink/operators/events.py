"""Normalize the four modalities to timestamped events and link them to cohort stays."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.times import parse_strict_timestamp, study_time
from wardlink.operators.intervals import StayIndex, count_contained_events
from wardlink.operators.notes import assign_notes
from wardlink.sources.schemas import MODALITIES, MODALITY_TABLES, STAY_KEY
from wardlink.sources.tables import Sources

# Modalities that link by timestamp only. Each event links to every stay that contains it.
STUDY_MODALITIES = ("cxr", "ecg", "echo")

EVENT_ID = {
    "note": "note_id",
    "cxr": "dicom_id",
    "ecg": "CAST(study_id AS string)",
    "echo": "CAST(study_id AS string)",
}
EVENT_TIME = {
    "note": "charttime",
    "cxr": study_time("study_date", "study_time"),
    "ecg": parse_strict_timestamp("ecg_time"),
    "echo": parse_strict_timestamp("study_datetime"),
}

_LINK_COLUMNS = ("modality", "subject_id", "hadm_id", "event_id", "event_time")


def to_events(
    df: DataFrame, modality: str, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Project one modality's rows onto the common event schema, plus `extra_exprs`."""
    return df.selectExpr(
        f"'{modality}' AS modality",
        "subject_id",
        f"{EVENT_ID[modality]} AS event_id",
        f"{EVENT_TIME[modality]} AS event_time",
        *extra_exprs,
    )


def union_events(
    sources: Sources,
    modalities: Sequence[str] = MODALITIES,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Union the events of several modalities. Rows with an invalid timestamp are kept with a null `event_time`."""
    tables = sources.require(*(MODALITY_TABLES[modality][0] for modality in modalities))
    events = [
        to_events(table, modality, extra_exprs)
        for table, modality in zip(tables, modalities)
    ]
    return reduce(DataFrame.unionByName, events)


def note_links(sources: Sources, index: StayIndex) -> DataFrame:
    """Return the notes that link to a stay, without their text."""
    return assign_notes(sources["notes"].drop("text"), index)


def all_links(sources: Sources, index: StayIndex) -> DataFrame:
    """Return one row per event and linked stay, with `linked_by` set to 'time' or 'key'."""
    studies = index.every_containing(
        union_events(sources, STUDY_MODALITIES), "event_time"
    )
    notes = to_events(note_links(sources, index), "note", ["hadm_id", "linked_by"])
    return notes.selectExpr(*_LINK_COLUMNS, "linked_by").unionByName(
        studies.selectExpr(*_LINK_COLUMNS, "'time' AS linked_by")
    )


def early_links(sources: Sources, index: StayIndex, hours: int) -> DataFrame:
    """Return the time-based links that fall within the first `hours` of their stay."""
    early_end = F.expr(
        f"if(dischtime IS NULL, NULL, least(dischtime, admittime + INTERVAL {hours} HOURS))"
    )
    early_index = StayIndex(index.stays.withColumn("dischtime", early_end))
    studies = early_index.every_containing(
        union_events(sources, STUDY_MODALITIES), "event_time"
    )
    # Note assignment depends on the full stay intervals, so apply the cutoff after matching.
    notes = index.first_containing(
        to_events(sources["notes"], "note"), "event_time"
    ).withColumnsRenamed(
        {"containing_hadm_id": "hadm_id", "containing_admittime": "admittime"}
    )
    return (
        notes.filter(is_early("event_time", hours))
        .selectExpr(*_LINK_COLUMNS)
        .unionByName(studies)
    )


def is_early(time_column: str, hours: int) -> str:
    """Return a SQL predicate for whether a timestamp already within a stay falls in its first `hours`."""
    return f"{time_column} <= admittime + INTERVAL {hours} HOURS"


def linked_stays(sources: Sources, index: StayIndex) -> DataFrame:
    """Return the distinct `hadm_id` values of stays with at least one link."""
    stays_with_study = index.containing_any(
        union_events(sources, STUDY_MODALITIES), "event_time"
    )
    return (
        note_links(sources, index).select("hadm_id").union(stays_with_study).distinct()
    )


def with_link_counts(sources: Sources, index: StayIndex) -> DataFrame:
    """Add link counts (`<modality>_rows`) and the earliest time-based link (`first_<modality>`) to each stay.

    The counts match `all_links` but are computed without enumerating the study links.
    """
    predicates = {modality: f"modality = '{modality}'" for modality in STUDY_MODALITIES}
    study_counts = count_contained_events(
        index.stays, union_events(sources, STUDY_MODALITIES), predicates
    )
    note_counts = (
        note_links(sources, index)
        .groupBy(STAY_KEY)
        .agg(
            F.expr("count(*) AS note_rows"),
            F.expr("count_if(linked_by = 'time') AS timed_note_rows"),
            F.expr("min(charttime) FILTER (WHERE linked_by = 'time') AS first_note"),
        )
    )
    count_columns = [f"{modality}_rows" for modality in MODALITIES]
    return (
        index.stays.join(note_counts, STAY_KEY, "left")
        .join(study_counts, STAY_KEY, "left")
        .fillna(0, [*count_columns, "timed_note_rows"])
        .selectExpr("*", f"{' + '.join(count_columns)} > 0 AS is_clean")
    )
