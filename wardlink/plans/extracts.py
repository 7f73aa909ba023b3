"""Data extracts for users and systems outside the build."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.concurrency import map_concurrently
from wardlink.functions.times import hours_between
from wardlink.operators.cohort import index_cohort
from wardlink.operators.cxr import match_labelled_images
from wardlink.operators.ecg import match_ecgs
from wardlink.operators.echo import match_echos, join_image_files
from wardlink.operators.events import union_events
from wardlink.operators.ordered import (
    ordered_groups_with_tiebreaker,
    previous,
    sum_before,
)
from wardlink.operators.sampling import PatientSample
from wardlink.sources import storage
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import TABLES
from wardlink.sources.scratch import create_scratch_folder
from wardlink.sources.tables import Sources, write_table


def patient_timeline(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each patient's admissions, discharges, ICU admissions, notes and studies, numbered chronologically.

    The table is sorted by patient and entry number, so each patient's timeline can be read contiguously.
    """
    entries = _build_timeline_entries(open_sources(spark, data_dir))
    timeline = (
        ordered_groups_with_tiebreaker(
            entries, ["subject_id"], ["entry_time", "entry_kind", "entry_id"]
        )
        .scan(earlier=sum_before("1"), previous_time=previous("entry_time"))
        .rows.selectExpr(
            "subject_id",
            "earlier + 1 AS entry_no",
            "entry_kind",
            "entry_id",
            "entry_time",
            f"{hours_between('previous_time', 'entry_time')} AS hours_since_previous",
        )
        .orderBy("subject_id", "entry_no")
    )
    return write_table(timeline, output_root, "patient_timeline")


def _build_timeline_entries(sources: Sources) -> DataFrame:
    admissions, icustays = sources.require("admissions", "icustays")
    stays = admissions.selectExpr(
        "subject_id",
        "CAST(hadm_id AS string) AS entry_id",
        "stack(2, 'admit', admittime, 'discharge', dischtime) AS (entry_kind, entry_time)",
    )
    icu = icustays.selectExpr(
        "subject_id",
        "CAST(stay_id AS string) AS entry_id",
        "'icu' AS entry_kind",
        "intime AS entry_time",
    )
    events = union_events(sources).selectExpr(
        "subject_id",
        "event_id AS entry_id",
        "modality AS entry_kind",
        "event_time AS entry_time",
    )
    return stays.unionByName(icu).unionByName(events)


def media_manifest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a deduplicated manifest of the image, report and waveform files that the cohort references.

    Also writes the paths as plain text, partitioned by file kind, for use by a download tool.
    """
    sources = open_sources(spark, data_dir)
    images, studies, ecgs, echos, records = sources.require(
        "cxr_images", "cxr_studies", "ecg_measurements", "echo_studies", "echo_records"
    )
    index = index_cohort(sources)
    file_references = [
        match_labelled_images(images, studies, index).selectExpr(
            "hadm_id",
            "stack(2, 'cxr_image', image_path, 'cxr_report', report_path) AS (file_kind, file_path)",
        ),
        match_ecgs(ecgs, index).selectExpr(
            "hadm_id", "'ecg_waveform' AS file_kind", "waveform_path AS file_path"
        ),
        join_image_files(match_echos(echos, index), records).selectExpr(
            "hadm_id", "'echo_dicom' AS file_kind", "dicom_filepath AS file_path"
        ),
    ]
    manifest = (
        reduce(DataFrame.unionByName, file_references)
        .filter("file_path <> ''")
        .groupBy("file_kind", "file_path")
        .agg(
            F.expr("count(DISTINCT hadm_id) AS stay_count"),
            F.expr("min(hadm_id) AS first_hadm_id"),
        )
    )
    output_root = output_root or create_scratch_folder(spark)
    saved_manifest = write_table(manifest, output_root, "media_manifest")
    writer = saved_manifest.select("file_kind", "file_path").write.option(
        "partitionOverwriteMode", "static"
    )
    folder = storage.claim_output(spark, storage.join(output_root, "media_paths"))
    writer.mode("overwrite").partitionBy("file_kind").text(folder)
    return saved_manifest


def sample_subjects(
    spark: SparkSession, data_dir: str, output_root: str | None = None, size: int = 100
) -> DataFrame:
    """Write all twelve tables for the `size` admitted patients with the lowest ids, and return per-table counts.

    Patient histories remain complete, so the extract is valid build input and produces the same labels.
    """
    sources = open_sources(spark, data_dir)
    sources.require(*TABLES)
    sample = PatientSample(sources["admissions"], size)
    output_root = output_root or create_scratch_folder(spark)

    def extract_table(name: str) -> DataFrame:
        table = sources[name]
        has_subject_id = "subject_id" in table.columns
        sampled_table = write_table(
            sample.restrict(table) if has_subject_id else table, output_root, name
        )
        subject_id_expr = "subject_id" if has_subject_id else "NULL"
        projections = (
            (table, "1 AS is_source", "0 AS is_kept", "NULL AS subject_id"),
            (
                sampled_table,
                "0 AS is_source",
                "1 AS is_kept",
                f"{subject_id_expr} AS subject_id",
            ),
            (
                spark.range(1, numPartitions=1),
                "0 AS is_source",
                "0 AS is_kept",
                "NULL AS subject_id",
            ),
        )
        metadata_exprs = (
            f"'{name}' AS table_name",
            f"{has_subject_id} AS has_patients",
        )
        return reduce(
            DataFrame.unionByName,
            (df.selectExpr(*metadata_exprs, *exprs) for df, *exprs in projections),
        )

    return (
        reduce(DataFrame.unionByName, map_concurrently(spark, extract_table, TABLES))
        .groupBy("table_name")
        .agg(
            F.expr("sum(is_source) AS source_rows"),
            F.expr("sum(is_kept) AS kept_rows"),
            F.expr(
                "if(any(has_patients), count(DISTINCT subject_id), NULL) AS kept_patients"
            ),
            F.expr("max(subject_id) AS max_subject_id"),
        )
    )
