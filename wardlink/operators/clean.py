"""The final dataset: cohort rows whose stay has at least one linked modality."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.outcomes import DIAGNOSIS_COLUMNS, LABEL_COLUMNS
from wardlink.operators.rollup import LIST_PREFIX
from wardlink.operators.taxonomy import CLASS_COLUMNS
from wardlink.sources.schemas import MODALITIES

FLAG_COLUMNS = tuple(f"has_{modality}" for modality in MODALITIES)

# The column order of the two final tables.
MODALITY_COLUMNS = (
    "has_note",
    "note_count",
    "has_cxr",
    "cxr_study_count",
    "cxr_image_count",
    "has_ecg",
    "ecg_count",
    "has_echo",
    "echo_study_count",
    "echo_dicom_count",
)
_LABELS_TABLE_COLUMNS = (
    *DIAGNOSIS_COLUMNS,
    "long_title",
    *CLASS_COLUMNS.values(),
    *LABEL_COLUMNS,
    *MODALITY_COLUMNS,
)
_TIME_ANCHORS = (
    "admittime",
    "dischtime",
    "dod",
    "final_death_date",
    "days_disch_to_death",
    "next_hadm_id",
    "next_admittime",
    "days_to_next_admission",
    "curr_stay_id",
    "next_stay_id",
)


def filter_linked(df: DataFrame) -> DataFrame:
    """Keep rows with at least one modality flag set. Missing or null flags default to 0."""
    flags = {
        flag: F.expr(f"coalesce({flag}, 0)" if flag in df.columns else "0")
        for flag in FLAG_COLUMNS
    }
    return df.withColumns(flags).filter(f"greatest({', '.join(FLAG_COLUMNS)}) = 1")


def clean_labels(linked_cohort: DataFrame) -> DataFrame:
    """Build the training table: IDs, classes, labels, flags and any available counts."""
    return _select_present(filter_linked(linked_cohort), _LABELS_TABLE_COLUMNS)


def clean_details(linked_cohort: DataFrame) -> DataFrame:
    """Build the details table: the training table's columns, then the time anchors and all list columns."""
    list_cols = [name for name in linked_cohort.columns if name.startswith(LIST_PREFIX)]
    return _select_present(
        filter_linked(linked_cohort),
        (*_LABELS_TABLE_COLUMNS, *_TIME_ANCHORS, *list_cols),
    )


def compute_retention(cohort_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return one row with the distinct admission counts of the cohort and its clean subset, and the retention rate."""
    admissions = (
        cohort_df.selectExpr("hadm_id", "false AS is_clean")
        .unionByName(clean_df.selectExpr("hadm_id", "true AS is_clean"))
        .groupBy("hadm_id")
        .agg(F.expr("bool_or(is_clean) AS is_clean"))
    )
    return admissions.selectExpr(
        "count(*) AS cohort_admissions",
        "count_if(is_clean) AS clean_admissions",
        "try_divide(count_if(is_clean), count(*)) AS retention",
    )


def _select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    existing_cols = set(df.columns)
    return df.selectExpr(*(name for name in columns if name in existing_cols))
