"""Chest X-ray findings for cohort stays and nearest-ECG matching for imaging studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import hours_between, minutes_between
from wardlink.operators.cohort import index_cohort
from wardlink.operators.cxr import match_images, match_labelled_images
from wardlink.operators.events import STUDY_MODALITIES, union_events
from wardlink.operators.ordered import (
    max_before,
    min_after,
    ordered_groups_with_tiebreaker,
)
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import FINDINGS, STAY_KEY, STUDY_KEY

# A stay gets the highest-priority state among its images: label 1, then -1, then 0.
_STATE_PRIORITY = {"positive": 3, "uncertain": 2, "negative": 1, "unmentioned": 0}


def cxr_finding_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay counts by state and prevalence per coarse class and finding, among stays with an X-ray."""
    sources = open_sources(spark, data_dir)
    images, studies = sources.require("cxr_images", "cxr_studies")
    index = index_cohort(sources, ["coarse_classes"])
    max_priority_aggs = (
        F.expr(
            f"max(CASE {name} WHEN 1 THEN 3 WHEN -1 THEN 2 WHEN 0 THEN 1 ELSE 0 END) AS {name}"
        )
        for name in FINDINGS
    )
    return (
        match_labelled_images(images, studies, index)
        .groupBy("hadm_id")
        .agg(*max_priority_aggs)
        .join(index.stays, "hadm_id")
        .selectExpr("explode(coarse_classes) AS cvd_coarse_category", *FINDINGS)
        .unpivot("cvd_coarse_category", list(FINDINGS), "finding", "strength")
        .groupBy("cvd_coarse_category", "finding")
        .agg(
            *(
                F.expr(f"count_if(strength = {n}) AS {state}_stays")
                for state, n in _STATE_PRIORITY.items()
            ),
            F.expr(
                f"count_if(strength = {_STATE_PRIORITY['positive']}) / count(*) AS prevalence"
            ),
        )
    )


def cxr_finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positive findings between the first and last X-ray study of each stay with multiple studies."""
    sources = open_sources(spark, data_dir)
    images, studies = sources.require("cxr_images", "cxr_studies")
    study_times = (
        match_images(images, index_cohort(sources))
        .groupBy(*STAY_KEY, "study_id")
        .agg(F.min("cxr_time").alias("cxr_time"))
    )
    positives = ", ".join(
        f"if({name} = 1, '{name}', NULL)"
        for name in sorted(FINDINGS)
        if name != "no_finding"
    )
    study_struct = (
        f"struct(cxr_time, study_id, array_compact(array({positives})) AS shown)"
    )
    return (
        study_times.join(studies, STUDY_KEY, "left")
        .selectExpr("hadm_id", f"{study_struct} AS study")
        .groupBy("hadm_id")
        .agg(F.min("study").alias("earliest"), F.max("study").alias("latest"))
        .filter("earliest.study_id <> latest.study_id")
        .selectExpr(
            "hadm_id",
            "earliest.study_id AS first_study_id",
            "latest.study_id AS last_study_id",
            f"{hours_between('earliest.cxr_time', 'latest.cxr_time')} AS hours_between",
            "sort_array(array_except(latest.shown, earliest.shown)) AS appeared",
            "sort_array(array_except(earliest.shown, latest.shown)) AS cleared",
            "sort_array(array_intersect(earliest.shown, latest.shown)) AS persisted",
        )
    )


def nearest_ecg_to_imaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each X-ray and echo study to the ECG nearest in time within the same stay.

    Studies and ECGs share one timeline per stay, so only the preceding and following ECG are compared.
    """
    sources = open_sources(spark, data_dir)
    events = union_events(sources, STUDY_MODALITIES, ["study_id"])
    studies = (
        index_cohort(sources)
        .every_containing(events, "event_time")
        .groupBy("hadm_id", "modality", "study_id")
        .agg(F.min("event_time").alias("moment"))
    )
    # Break timestamp ties by lowest study_id in both directions, so max_before needs its bitwise complement.
    ecg_template = (
        "if(modality = 'ecg', struct(moment, {} AS preference, study_id), NULL)"
    )
    prefer_earlier = "later IS NULL OR moment - earlier.moment <= later.moment - moment"
    timeline = studies.selectExpr("*", "modality <> 'ecg' AS is_imaging")
    return (
        ordered_groups_with_tiebreaker(timeline, ["hadm_id"], ["moment", "is_imaging"])
        .scan(
            earlier=max_before(ecg_template.format("~study_id")),
            later=min_after(ecg_template.format("study_id")),
        )
        .derive(nearest=f"if({prefer_earlier}, earlier, later)")
        .rows.filter("is_imaging")
        .selectExpr(
            "modality",
            "hadm_id",
            "study_id",
            "moment AS imaging_time",
            "nearest.study_id AS ecg_study_id",
            "nearest.moment AS ecg_time",
            f"{minutes_between('moment', 'nearest.moment')} AS offset_minutes",
        )
    )
