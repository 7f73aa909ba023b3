"""Cohort attrition and retention metrics for the final dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.census import summarize_table_counts
from wardlink.operators.clean import compute_retention
from wardlink.operators.cohort import WINDOW_COLUMNS, index_cohort
from wardlink.operators.events import EVENT_TIME, linked_stays, with_link_counts
from wardlink.operators.intervals import StayIndex, count_contained_events
from wardlink.operators.skew import spread_join
from wardlink.operators.taxonomy import Taxonomy
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import MODALITIES, STAY_KEY
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import Sources


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, admissions and patients after each pipeline stage for a study flow diagram."""
    sources = open_sources(spark, data_dir)
    diagnosis_counts, cohort, clean = _count_diagnoses_by_stage(sources)
    stages = {
        "admissions": sources["admissions"].selectExpr("*", "1 AS size"),
        "diagnoses": diagnosis_counts.selectExpr("*", "diagnosis_rows AS size"),
        "cohort": cohort.selectExpr("*", "cohort_rows AS size"),
        "clean": clean.selectExpr("*", "cohort_rows AS size"),
    }
    stage_no = (
        F.array_position(F.lit(list(stages)), F.col("stage"))
        .cast("int")
        .alias("stage_no")
    )
    return summarize_table_counts(stages, "stage", rows_each="size").select(
        stage_no, "*"
    )


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of cohort admissions retained for having at least one linked modality."""
    _, cohort, clean = _count_diagnoses_by_stage(open_sources(spark, data_dir))
    return compute_retention(cohort, clean)


def modality_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links and linked admissions per modality, plus the associated X-ray reports and echo files."""
    sources = open_sources(spark, data_dir)
    images, echos, echo_records = sources.require(
        "cxr_images", "echo_studies", "echo_records"
    )
    index = index_cohort(sources)
    stack_args = ", ".join(
        f"'{name}', coalesce(sum({name}_rows), 0), count_if({name}_rows > 0)"
        for name in MODALITIES
    )
    totals = with_link_counts(sources, index).selectExpr(
        f"stack({len(MODALITIES)}, {stack_args}) AS (modality, matched_rows, admission_count)"
    )
    cxr_events = images.selectExpr(
        "subject_id", "study_id", f"{EVENT_TIME['cxr']} AS event_time"
    ).distinct()
    report_counts = count_contained_events(
        index.stays, cxr_events, {"report": "true"}
    ).selectExpr("'cxr' AS modality", "coalesce(sum(report_rows), 0) AS detail_count")
    echo_events = echos.selectExpr(
        "subject_id", "study_id", f"{EVENT_TIME['echo']} AS echo_time"
    )
    linked_echos = index.first_containing(echo_events, "echo_time").filter(
        "containing_hadm_id IS NOT NULL"
    )
    file_counts = spread_join(
        echo_records, linked_echos.select("study_id"), ["study_id"]
    ).selectExpr("'echo' AS modality", "count(DISTINCT dicom_filepath) AS detail_count")
    return totals.join(report_counts.unionByName(file_counts), "modality", "left")


def _count_diagnoses_by_stage(
    sources: Sources,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-stay diagnosis counts for all diagnosed stays, cohort stays and linked cohort stays."""
    admissions, diagnoses, classes = sources.require(
        "admissions", "diagnoses", "disease_classes"
    )
    diagnosis_counts = materialize(
        Taxonomy(classes)
        .classify(diagnoses)
        .groupBy(STAY_KEY)
        .agg(
            F.expr("count(*) AS diagnosis_rows"),
            F.expr("count(cvd_coarse_category) AS cohort_rows"),
        )
    )
    cohort = diagnosis_counts.filter("cohort_rows > 0")
    index = StayIndex.of(admissions.join(cohort, STAY_KEY).select(*WINDOW_COLUMNS))
    return (
        diagnosis_counts,
        cohort,
        cohort.join(linked_stays(sources, index), "hadm_id", "left_semi"),
    )
