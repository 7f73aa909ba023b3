"""Baseline risk models for the cohort's outcome labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.measures import HEART_RATE, QRS_WIDTH, QTC_INTERVAL
from wardlink.models.cross_fitting import FOLD_EXPR, cross_fit_logistic, report_auc
from wardlink.models.features import (
    ADMISSION_NUMERIC_FEATURES,
    ADMISSION_CATEGORICAL_FEATURES,
    CLASS_CATEGORICAL_FEATURES,
    STAY_LENGTH,
    vectorize,
    with_patient_history,
    with_first_icu_entry,
)
from wardlink.operators.cohort import cohort_stays
from wardlink.operators.cxr import match_labelled_images
from wardlink.operators.ecg import match_ecgs
from wardlink.operators.echo import match_echos
from wardlink.operators.events import STUDY_MODALITIES, is_early, with_link_counts
from wardlink.operators.intervals import StayIndex
from wardlink.operators.outcomes import SURVIVED_STAY, with_mortality, with_readmission
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import FINDINGS, STAY_KEY
from wardlink.sources.scratch import materialize
from wardlink.sources.tables import Sources

EARLY_HOURS = 24

_PRIOR_PRECISION = 30.0


def mortality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold risk of death within 30 days of live discharge for each clean stay."""
    sources = open_sources(spark, data_dir)
    labelled_df = with_mortality(*sources.require("admissions", "patients"))
    return _predict_risk_at_discharge(sources, labelled_df, "mortality_30d")


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold risk of readmission within 30 days of live discharge for each clean stay."""
    sources = open_sources(spark, data_dir)
    return _predict_risk_at_discharge(
        sources, with_readmission(sources["admissions"]), "readmission_30d_hosp"
    )


def early_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold in-hospital mortality risk from the four modalities in a stay's first day."""
    sources = open_sources(spark, data_dir)
    index = StayIndex.of(cohort_stays(sources))
    stays = index.stays.filter(f"NOT {is_early('dischtime', EARLY_HOURS)}")
    numeric = [*ADMISSION_NUMERIC_FEATURES, is_early("icu_entry", EARLY_HOURS)]
    enriched_df = with_first_icu_entry(
        with_patient_history(stays, sources), sources["icustays"]
    )
    for modality_features in _build_first_day_features(sources, index, stays):
        enriched_df = enriched_df.join(modality_features, "hadm_id", "left")
        numeric += modality_features.columns[1:]
    passthrough = [
        "hadm_id",
        "subject_id",
        FOLD_EXPR,
        "if(hospital_expire_flag = 1, 1, 0) AS died",
    ]
    return _cross_fit_risk(
        vectorize(enriched_df, passthrough, numeric, ADMISSION_CATEGORICAL_FEATURES),
        "died",
    )


def _predict_risk_at_discharge(
    sources: Sources, labelled_df: DataFrame, label: str
) -> DataFrame:
    linked_df = with_link_counts(
        sources, StayIndex.of(cohort_stays(sources, labelled_df))
    )
    stays = with_patient_history(
        linked_df.filter(f"is_clean AND {SURVIVED_STAY}"), sources
    )
    diagnosis_counts = (
        sources["diagnoses"].groupBy(STAY_KEY).agg(F.expr("count(*) AS diagnosis_rows"))
    )
    enriched_df = with_first_icu_entry(
        stays.join(diagnosis_counts, STAY_KEY), sources["icustays"]
    )
    numeric = [
        *ADMISSION_NUMERIC_FEATURES,
        STAY_LENGTH,
        "icu_entry <= dischtime",
        "log1p(diagnosis_rows)",
        "log1p(cohort_rows)",
        # Count only notes matched by time: a note linked by ID may have been written after discharge.
        "log1p(timed_note_rows)",
        *(f"log1p({modality}_rows)" for modality in STUDY_MODALITIES),
    ]
    passthrough = ["hadm_id", "subject_id", FOLD_EXPR, label]
    return _cross_fit_risk(
        vectorize(
            enriched_df,
            passthrough,
            numeric,
            ADMISSION_CATEGORICAL_FEATURES + CLASS_CATEGORICAL_FEATURES,
        ),
        label,
    )


def _build_first_day_features(
    sources: Sources, index: StayIndex, stays: DataFrame
) -> list[DataFrame]:
    """Return one DataFrame per modality, with `hadm_id` followed by unit-scale first-day features."""
    notes, images, studies, ecgs, echos = sources.require(
        "notes", "cxr_images", "cxr_studies", "ecg_measurements", "echo_studies"
    )
    day_end_expr = f"admittime + INTERVAL {EARLY_HOURS} HOURS AS dischtime"
    first_day_index = StayIndex.of(
        stays.selectExpr(*STAY_KEY, "admittime", day_end_expr)
    )
    # Note assignment depends on the full stay windows, so filter to the first day only after matching.
    early_notes = (
        index.first_containing(notes.filter("note_file <> 'discharge'"), "charttime")
        .selectExpr(
            "containing_hadm_id AS hadm_id",
            "containing_admittime AS admittime",
            "charttime",
        )
        .filter(is_early("charttime", EARLY_HOURS))
    )

    def aggregate_features(
        links: DataFrame, modality: str, **feature_exprs: str
    ) -> DataFrame:
        feature_exprs[f"{modality}_volume"] = "log1p(count(*))"
        aggregates = (
            F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()
        )
        return links.groupBy("hadm_id").agg(*aggregates)

    return [
        aggregate_features(early_notes, "note"),
        aggregate_features(
            match_labelled_images(images, studies, first_day_index),
            "cxr",
            **{finding: f"max({finding} = 1)" for finding in FINDINGS},
        ),
        aggregate_features(
            match_ecgs(ecgs, first_day_index),
            "ecg",
            heart_rate=f"(avg({HEART_RATE}) - 80) / 20",
            qrs_width=f"(avg({QRS_WIDTH}) - 100) / 20",
            qtc_interval=f"(avg({QTC_INTERVAL}) - 430) / 40",
        ),
        aggregate_features(match_echos(echos, first_day_index), "echo"),
    ]


def _cross_fit_risk(features_df: DataFrame, label: str) -> DataFrame:
    scored_df = cross_fit_logistic(materialize(features_df), label, _PRIOR_PRECISION)
    risks = scored_df.selectExpr(
        "hadm_id", "subject_id", "fold", label, "probability AS risk"
    )
    return report_auc(f"Risk of {label}", risks, "fold", label, "risk")
