"""Modality coverage of stays, time to first event, and sensitivity to the stay window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import hours_between
from wardlink.operators.clean import FLAG_COLUMNS
from wardlink.operators.cohort import (
    WINDOW_COLUMNS,
    cohort_stays,
    index_cohort,
    labelled_cohort_stays,
)
from wardlink.operators.events import union_events, early_links, with_link_counts
from wardlink.operators.intervals import USABLE_WINDOW, StayIndex
from wardlink.operators.ordered import (
    max_before,
    ordered_groups_with_tiebreaker,
    sum_before,
)
from wardlink.operators.quantiles import compute_exact_stats
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import MODALITIES
from wardlink.sources.scratch import materialize

_EARLY_COUNTS = {
    "note": "early_notes",
    "cxr": "early_images",
    "ecg": "early_ecgs",
    "echo": "early_echos",
}


def modality_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay counts, patient counts and 30-day outcome rates for all 16 modality combinations."""
    sources = open_sources(spark, data_dir)
    stays = labelled_cohort_stays(sources, with_icu=False)
    index = StayIndex.of(
        stays.select(*WINDOW_COLUMNS, "mortality_30d", "readmission_30d_hosp")
    )
    flagged_stays = with_link_counts(sources, index).selectExpr(
        *(f"if({name}_rows > 0, 1, 0) AS has_{name}" for name in MODALITIES),
        "subject_id",
        "mortality_30d",
        "readmission_30d_hosp",
    )
    combinations = spark.range(2 ** len(FLAG_COLUMNS), numPartitions=1).selectExpr(
        *(
            f"CAST(bit_get(id, {bit}) AS int) AS {flag}"
            for bit, flag in enumerate(FLAG_COLUMNS)
        )
    )
    return (
        flagged_stays.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*FLAG_COLUMNS)
        .agg(
            F.expr("count(subject_id) AS stay_count"),
            F.expr("count(DISTINCT subject_id) AS patient_count"),
            F.expr("avg(mortality_30d) AS mortality_30d_rate"),
            F.expr("avg(readmission_30d_hosp) AS readmission_30d_rate"),
        )
    )


def modality_coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stays covered and median hours to first event per coarse class and modality."""
    sources = open_sources(spark, data_dir)
    stack_args = ", ".join(
        f"'{name}', {name}_rows > 0, {hours_between('admittime', f'first_{name}')}"
        for name in MODALITIES
    )
    stays = materialize(
        with_link_counts(sources, index_cohort(sources, ["coarse_classes"])).selectExpr(
            "coarse_classes",
            f"stack({len(MODALITIES)}, {stack_args}) AS (modality, is_covered, hours)",
        )
    ).selectExpr("*", "explode(coarse_classes) AS cvd_coarse_category")
    group_cols = ["cvd_coarse_category", "modality"]
    medians = compute_exact_stats(
        stays, group_cols, "hours", {"median_hours_to_first": 0.5}
    )
    return (
        stays.groupBy(group_cols)
        .agg(
            F.expr("count(*) AS stay_count"),
            F.expr("count_if(is_covered) AS covered_stays"),
            F.expr("count_if(is_covered) / count(*) AS coverage"),
        )
        .join(medians.select(*group_cols, "median_hours_to_first"), group_cols, "left")
    )


def early_window_counts(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Count distinct notes, images, ECGs and echos in the first `hours` of each cohort stay."""
    sources = open_sources(spark, data_dir)
    index = index_cohort(sources)
    counts = (
        early_links(sources, index, hours)
        .filter("event_id IS NOT NULL")
        .select("hadm_id", "modality", "event_id")
        .distinct()
        .groupBy("hadm_id")
        .agg(
            *(
                F.expr(f"count_if(modality = '{key}') AS {name}")
                for key, name in _EARLY_COUNTS.items()
            )
        )
    )
    modality_count = " + ".join(
        f"if({name} > 0, 1, 0)" for name in _EARLY_COUNTS.values()
    )
    return index.stays.join(counts, "hadm_id", "left").selectExpr(
        "hadm_id",
        "subject_id",
        *(f"coalesce({name}, 0) AS {name}" for name in _EARLY_COUNTS.values()),
        f"{modality_count} AS early_modalities",
    )


def window_margin_sensitivity(
    spark: SparkSession, data_dir: str, margins: Sequence[int] = (0, 6, 24, 72)
) -> DataFrame:
    """Count matched events, ambiguous matches and covered stays for each window margin, in hours.

    Padded stay windows overlap heavily, so this uses a sweep line instead of joining events to stays.
    One pass over each patient's timeline tracks the open window count per margin and the latest
    event time per modality, which determines whether a closing window contained an event.
    """
    sources = open_sources(spark, data_dir)
    events = (
        union_events(sources)
        .filter("event_time IS NOT NULL")
        .selectExpr("* EXCEPT (event_id)", "0 AS side")
    )
    window_bounds = (
        cohort_stays(sources)
        .filter(USABLE_WINDOW)
        .withColumn("margin_hours", F.explode(F.lit(list(margins))))
        .selectExpr("*", "make_dt_interval(0, margin_hours) AS margin")
        .selectExpr(
            "subject_id",
            "margin_hours",
            "admittime - margin AS opened",
            "stack(2, -1, admittime - margin, 1, dischtime + margin) AS (side, event_time)",
        )
    )
    timeline = events.unionByName(window_bounds, allowMissingColumns=True)
    scanned = ordered_groups_with_tiebreaker(
        timeline, ["subject_id"], ["event_time", "side"]
    ).scan(
        **{
            f"open_{hours}": sum_before(f"if(margin_hours = {hours}, -side, 0)")
            for hours in margins
        },
        **{
            f"last_{name}": max_before(f"if(modality = '{name}', event_time, NULL)")
            for name in MODALITIES
        },
    )

    def build_metrics_struct(modality: str, hours: int) -> str:
        matched = f"count_if(modality = '{modality}' AND open_{hours} > 0)"
        ambiguous = f"count_if(modality = '{modality}' AND open_{hours} > 1)"
        covered = f"count_if(side = 1 AND margin_hours = {hours} AND last_{modality} >= opened)"
        return f"struct('{modality}', {hours}, {matched}, {ambiguous}, {covered})"

    metric_structs = ", ".join(
        build_metrics_struct(name, hours) for name in MODALITIES for hours in margins
    )
    return scanned.rows.selectExpr(f"array({metric_structs}) AS cells").selectExpr(
        "inline(cells) AS (modality, margin_hours, matched_events, ambiguous_events, covered_stays)"
    )
