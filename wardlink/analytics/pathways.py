"""Patient pathways: prior admissions, readmission transitions and chains, and care episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import days_between, within_horizon
from wardlink.operators.cohort import cohort_stays
from wardlink.operators.history import compute_prior_utilization
from wardlink.operators.intervals import USABLE_WINDOW, sessionize_intervals
from wardlink.operators.ordered import (
    group_sum,
    max_before,
    min_after,
    ordered_groups,
    previous,
    sum_before,
)
from wardlink.operators.outcomes import HORIZON_DAYS, with_readmission
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize


def prior_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior admissions and time since discharge for each cohort stay, as of its admission time."""
    sources = open_sources(spark, data_dir)
    history = compute_prior_utilization(*sources.require("admissions", "icustays"))
    return cohort_stays(sources, history).select(*history.columns)


def readmission_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 30-day readmissions by the main class of the stay and of the next admission."""
    sources = open_sources(spark, data_dir)
    stays = cohort_stays(sources, with_readmission(sources["admissions"]))
    stays = materialize(
        stays.select(
            *STAY_KEY,
            "main_class",
            "next_hadm_id",
            "readmission_gap",
            "readmission_30d_hosp",
        )
    )
    next_stays = stays.selectExpr("hadm_id AS next_hadm_id", "main_class AS next_class")
    return (
        stays.filter("readmission_30d_hosp = 1")
        .join(next_stays, "next_hadm_id", "left")
        .groupBy(
            F.expr("main_class AS from_class"),
            F.expr("coalesce(next_class, 'none') AS to_class"),
        )
        .agg(
            F.expr("count(*) AS readmissions"),
            F.expr("avg(readmission_gap) AS mean_gap_days"),
        )
        .selectExpr(
            "from_class",
            "to_class",
            "readmissions",
            "readmissions / sum(readmissions) OVER (PARTITION BY from_class) AS share",
            "mean_gap_days",
        )
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's position in its chain of consecutive 30-day readmissions."""
    admissions = open_sources(spark, data_dir)["admissions"]
    is_readmission = within_horizon(
        days_between("previous_discharge", "admittime"), HORIZON_DAYS
    )
    return (
        ordered_groups(admissions, ["subject_id"], ["admittime", "hadm_id"])
        .scan(
            previous_discharge=previous("dischtime"),
            place=sum_before("1"),
            total=group_sum("1"),
        )
        .derive(start=f"if({is_readmission} = 0, struct(place, hadm_id), NULL)")
        .scan(last_start=max_before("start"), next_start=min_after("start.place"))
        .derive(leader="coalesce(start, last_start)")
        .rows.selectExpr(
            "hadm_id",
            "subject_id",
            "leader.hadm_id AS index_hadm_id",
            "place - leader.place + 1 AS chain_position",
            "coalesce(next_start, total) - leader.place AS chain_length",
        )
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a patient's overlapping or contiguous stays into episodes, in which a study can link to multiple stays."""
    stays = open_sources(spark, data_dir)["admissions"].filter(USABLE_WINDOW)
    return (
        sessionize_intervals(stays, "admittime", "dischtime", "hadm_id")
        .groupBy("subject_id", "run_no")
        .agg(
            F.expr("min(admittime) AS episode_start"),
            F.expr("max(dischtime) AS episode_end"),
            F.expr("count(*) AS stay_count"),
            F.expr(
                "sort_array(collect_list(struct(admittime, hadm_id))).hadm_id AS hadm_ids"
            ),
        )
        .selectExpr("hadm_ids[0] AS first_hadm_id", "* EXCEPT (run_no)")
    )
