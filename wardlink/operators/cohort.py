"""Cohort selection: diagnoses that have a coarse class, and the stays they belong to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.intervals import HAS_BOTH_TIMES, StayIndex
from wardlink.operators.outcomes import (
    label_admissions,
    with_mortality,
    with_readmission,
)
from wardlink.operators.skew import spread_join
from wardlink.operators.taxonomy import Taxonomy
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.tables import Sources

WINDOW_COLUMNS = ("hadm_id", "subject_id", "admittime", "dischtime")


def cohort_diagnoses(diagnoses: DataFrame, classes: DataFrame) -> DataFrame:
    """Add coarse and fine classes and keep diagnoses with a coarse class. A fine class alone does not qualify."""
    return (
        Taxonomy(classes).classify(diagnoses).filter("cvd_coarse_category IS NOT NULL")
    )


def classes_per_stay(cohort_df: DataFrame) -> DataFrame:
    """Aggregate the cohort row count, distinct classes and main class per patient and admission.

    Array sizes are bounded by the number of classes, regardless of how many diagnoses an admission has.
    """
    return cohort_df.groupBy(STAY_KEY).agg(
        F.expr("count(*) AS cohort_rows"),
        F.expr("sort_array(collect_set(cvd_coarse_category)) AS coarse_classes"),
        F.expr("sort_array(collect_set(cvd_fine_category)) AS fine_classes"),
        F.expr(
            "min(struct(seq_num, cvd_coarse_category)).cvd_coarse_category AS main_class"
        ),
    )


def linkable_stays(labelled_cohort: DataFrame) -> DataFrame:
    """Return the distinct cohort stays that have both admission and discharge times, as linking requires."""
    return labelled_cohort.filter(HAS_BOTH_TIMES).select(*WINDOW_COLUMNS).distinct()


def cohort_stays(sources: Sources, admissions: DataFrame | None = None) -> DataFrame:
    """Return admissions that match a cohort diagnosis on patient and admission ID, with their classes.

    Pass `admissions` to use a DataFrame that already has labels or other history columns. These must
    be computed before stays outside the cohort are filtered out.
    """
    raw_admissions, diagnoses, classes = sources.require(
        "admissions", "diagnoses", "disease_classes"
    )
    stay_classes = classes_per_stay(cohort_diagnoses(diagnoses, classes))
    return (raw_admissions if admissions is None else admissions).join(
        stay_classes, STAY_KEY
    )


def labelled_cohort_stays(sources: Sources, with_icu: bool = True) -> DataFrame:
    """Return cohort stays with their outcome labels. ICU stays are read only if `with_icu` is true."""
    if with_icu:
        labelled_df = label_admissions(
            *sources.require("patients", "admissions", "icustays")
        )
    else:
        patients, admissions = sources.require("patients", "admissions")
        labelled_df = with_mortality(with_readmission(admissions), patients)
    return cohort_stays(sources, labelled_df)


def with_demographics(stays: DataFrame, sources: Sources) -> DataFrame:
    """Add `gender` and `anchor_age`, which are null for patients missing from the patients table."""
    demographics = sources["patients"].select("subject_id", "gender", "anchor_age")
    return spread_join(
        stays, demographics, ["subject_id"], "left", like=sources["admissions"]
    )


def index_cohort(sources: Sources, extra_cols: Sequence[str] = ()) -> StayIndex:
    """Index the cohort's stay windows for event matching, retaining any `extra_cols`."""
    return StayIndex.of(cohort_stays(sources).selectExpr(*WINDOW_COLUMNS, *extra_cols))
