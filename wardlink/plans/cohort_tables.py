"""Intermediate cohort tables, each computed directly from the sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.cohort import WINDOW_COLUMNS, cohort_stays, index_cohort
from wardlink.operators.events import union_events, all_links
from wardlink.operators.outcomes import (
    ANCHOR_COLUMNS,
    LABEL_COLUMNS,
    first_icu_stays,
    label_admissions,
    with_readmission,
)
from wardlink.operators.taxonomy import CLASS_COLUMNS, Taxonomy, parse_range_rules
from wardlink.sources.inputs import open_sources


def admission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every admission with its mortality and readmission labels and the timestamps they derive from."""
    tables = open_sources(spark, data_dir).require("patients", "admissions", "icustays")
    return label_admissions(*tables).selectExpr(
        "hadm_id", "subject_id", *LABEL_COLUMNS, *ANCHOR_COLUMNS
    )


def first_icu_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ICU stay of each admission."""
    return first_icu_stays(open_sources(spark, data_dir)["icustays"])


def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each admission with the patient's next one and the exact gap in days, for custom readmission horizons."""
    admissions = with_readmission(open_sources(spark, data_dir)["admissions"])
    return admissions.select(
        "hadm_id", "subject_id", "next_hadm_id", "next_admittime", "readmission_gap"
    )


def expand_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the disease class lists to one rule per code range, to review how hand-written entries are parsed."""
    return parse_range_rules(open_sources(spark, data_dir)["disease_classes"])


def classify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ICD code in use with its coarse and fine classes and its diagnosis count."""
    diagnoses, classes = open_sources(spark, data_dir).require(
        "diagnoses", "disease_classes"
    )
    codes = (
        diagnoses.filter("icd_code IS NOT NULL AND icd_version IS NOT NULL")
        .groupBy("icd_code", "icd_version")
        .agg(F.expr("count(*) AS diagnosis_rows"))
    )
    classified = Taxonomy(classes).classify(codes)
    return classified.select(
        "icd_code", "icd_version", *CLASS_COLUMNS.values(), "diagnosis_rows"
    )


def cohort_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort stays with their time windows and disease classes."""
    stays = cohort_stays(open_sources(spark, data_dir))
    return stays.select(*WINDOW_COLUMNS, "cohort_rows", "coarse_classes", "main_class")


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every note, X-ray image, ECG and echo study with its patient id and parsed timestamp."""
    return union_events(open_sources(spark, data_dir))


def link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links between events and cohort stays."""
    sources = open_sources(spark, data_dir)
    return all_links(sources, index_cohort(sources))
