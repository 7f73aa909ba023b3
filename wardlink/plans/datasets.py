"""Variants of the final dataset for downstream consumers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.clean import MODALITY_COLUMNS, clean_details, filter_linked
from wardlink.operators.cohort import (
    WINDOW_COLUMNS,
    index_cohort,
    labelled_cohort_stays,
    linkable_stays,
)
from wardlink.operators.events import to_events, note_links
from wardlink.operators.intervals import StayIndex, count_contained_events
from wardlink.operators.outcomes import LABEL_COLUMNS
from wardlink.operators.rollup import attach_rollups
from wardlink.operators.skew import spread_join
from wardlink.plans.modality_tables import ROLLUPS, build_stay_rollup
from wardlink.plans.stages import build_labelled_cohort
from wardlink.sources import storage
from wardlink.sources.csv_files import read_csv, write_csv
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import STUDY_KEY, TABLES
from wardlink.sources.scratch import materialize, create_scratch_folder
from wardlink.sources.tables import Sources

_CLASS_SUMMARY_COLUMNS = ("main_class", "coarse_classes", "fine_classes")
_SHARED_LIST_COLUMNS = (
    "matched_note_ids",
    "matched_note_times",
    "matched_ecg_study_ids",
    "matched_ecg_filterings",
    "matched_ecg_report_0",
)


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final details table with its 63 list columns as typed arrays, without publishing any stage."""
    sources = open_sources(spark, data_dir)
    sources.require(*TABLES)
    cohort = materialize(build_labelled_cohort(sources))
    index = StayIndex.of(linkable_stays(cohort))
    rollups = [build_stay_rollup(sources, index, modality) for modality in ROLLUPS]
    return clean_details(attach_rollups(cohort, rollups))


def admission_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of final labels per stay, so aggregates and models do not weight stays by diagnosis count."""
    sources = open_sources(spark, data_dir)
    attribute_columns = (*_CLASS_SUMMARY_COLUMNS, *LABEL_COLUMNS)
    index = StayIndex.of(
        labelled_cohort_stays(sources).select(*WINDOW_COLUMNS, *attribute_columns)
    )
    counts = [
        ROLLUPS["note"].counts_only(note_links(sources, index)),
        _compute_study_counts(sources, index),
    ]
    linked_stays = filter_linked(attach_rollups(index.stays, counts))
    return linked_stays.selectExpr(
        "hadm_id", "subject_id", *attribute_columns, *MODALITY_COLUMNS
    )


def write_list_columns(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Export each cohort stay's main note and ECG list columns to CSV and return them as read back."""
    sources = open_sources(spark, data_dir)
    index = index_cohort(sources)
    rollups = [
        build_stay_rollup(sources, index, modality) for modality in ("note", "ecg")
    ]
    stay_lists = attach_rollups(index.stays, rollups).select(
        "hadm_id", *_SHARED_LIST_COLUMNS
    )
    path = write_csv(
        stay_lists, output_root or create_scratch_folder(spark), f"stay_lists_{mode}"
    )
    return read_csv(spark, storage.literal(path), dict(stay_lists.dtypes))


def _compute_study_counts(sources: Sources, index: StayIndex) -> DataFrame:
    """Compute the per-stay flags and counts of the X-ray, ECG and echo rollups using running totals.

    Note links and files are counted as weights instead of being exploded into rows. An X-ray study counts once per
    stay, however many of its timestamps fall within it, so only the few studies with multiple timestamps need an
    interval join to the stays.
    """
    images, ecgs, echos, records = sources.require(
        "cxr_images", "ecg_measurements", "echo_studies", "echo_records"
    )
    visits = to_events(images, "cxr", ["study_id", "dicom_id"]).filter(
        "event_time IS NOT NULL"
    )
    visits = visits.groupBy("modality", *STUDY_KEY, "event_time").agg(
        F.count("dicom_id").alias("weight")
    )
    single_visit_flags = visits.groupBy(STUDY_KEY).agg(
        F.expr("count(*) = 1 AS is_whole_study")
    )
    visits = spread_join(visits, single_visit_flags, STUDY_KEY, like=images)
    file_counts = records.groupBy("study_id").agg(
        F.count("dicom_filepath").alias("weight")
    )
    weighted_events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            visits,
            to_events(
                ecgs,
                "ecg",
                ["nvl2(cart_id, greatest(size(note_links), 1), 0) AS weight"],
            ),
            to_events(echos.join(file_counts, "study_id", "left"), "echo", ["weight"]),
        ],
    )
    count_columns = {
        "cxr": "cxr_image_count",
        "ecg": "ecg_count",
        "echo": "echo_dicom_count",
    }
    exprs = {key: f"modality = '{key}'" for key in count_columns}
    exprs |= {
        name: f"if({exprs[key]}, weight, 0)" for key, name in count_columns.items()
    } | {"whole": "is_whole_study"}
    visit_links = index.every_containing(
        visits.filter("NOT is_whole_study"), "event_time"
    )
    return (
        count_contained_events(index.stays, weighted_events, exprs)
        .join(
            visit_links.groupBy("hadm_id").agg(
                F.count_distinct("study_id").alias("scattered")
            ),
            "hadm_id",
            "left",
        )
        .selectExpr(
            "hadm_id",
            *(f"int({key}_rows > 0) AS has_{key}" for key in count_columns),
            *(f"{name}_rows AS {name}" for name in count_columns.values()),
            "whole_rows + coalesce(scattered, 0) AS cxr_study_count",
            "echo_rows AS echo_study_count",
        )
    )
