"""Outcomes and length of stay by disease class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.functions.times import days_between, within_horizon
from wardlink.operators.cohort import cohort_stays, labelled_cohort_stays
from wardlink.operators.intervals import USABLE_WINDOW
from wardlink.operators.outcomes import FOLLOW_UP_DAYS, SURVIVED_STAY, with_icu_flag
from wardlink.operators.quantiles import compute_exact_stats
from wardlink.sources.inputs import open_sources


def outcome_rates_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays, deaths and readmissions per coarse and fine class. A stay counts once in each of its classes."""
    composite_count = "count_if(mortality_30d = 1 OR readmission_30d_hosp = 1)"
    return (
        labelled_cohort_stays(open_sources(spark, data_dir))
        .selectExpr(
            "*",
            "stack(2, 'coarse', coarse_classes, 'fine', fine_classes) AS (tier, classes)",
        )
        .selectExpr("*", "explode(classes) AS class_code")
        .groupBy("tier", "class_code")
        .agg(
            F.expr("count(*) AS stay_count"),
            F.expr("count(DISTINCT subject_id) AS patient_count"),
            F.expr("count_if(mortality_in_hospital = 1) AS deaths_in_hospital"),
            F.expr("count_if(mortality_30d = 1) AS deaths_30d"),
            F.expr("count_if(readmission_30d_hosp = 1) AS readmissions_30d"),
            F.expr("count_if(readmission_30d_icu = 1) AS icu_readmissions_30d"),
            F.expr(f"{composite_count} AS either_30d"),
            F.expr(f"{composite_count} / count(*) AS either_30d_rate"),
        )
    )


def outcome_horizons(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Count deaths and readmissions per main class for each label horizon, in days."""
    readmitted = within_horizon("readmission_gap", "horizon_days")
    return (
        labelled_cohort_stays(open_sources(spark, data_dir))
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("main_class", "horizon_days")
        .agg(
            F.expr("count(*) AS stay_count"),
            F.expr(f"sum({within_horizon('death_gap', 'horizon_days')}) AS deaths"),
            F.expr(f"sum({readmitted}) AS readmissions"),
            F.expr(
                f"count_if({readmitted} = 1 AND next_stay_id IS NOT NULL) AS icu_readmissions"
            ),
        )
    )


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, mean and maximum length of stay in days, per coarse class and ICU use."""
    sources = open_sources(spark, data_dir)
    stay_lengths = with_icu_flag(
        cohort_stays(sources).filter(USABLE_WINDOW), sources["icustays"]
    ).selectExpr(
        "explode(coarse_classes) AS cvd_coarse_category",
        "had_icu",
        f"{days_between('admittime', 'dischtime')} AS days",
    )
    group_cols = ["cvd_coarse_category", "had_icu"]
    quartiles = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75}
    return compute_exact_stats(stay_lengths, group_cols, "days", quartiles).selectExpr(
        *group_cols,
        "value_count AS stay_count",
        "mean_value AS mean_days",
        *quartiles,
        "max_value AS max_days",
    )


def readmission_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier estimates of readmission-free survival over one year, per main class.

    Stays are censored at death or the end of follow-up. Each window partition has at most 365 rows.
    """
    daily_counts = (
        labelled_cohort_stays(open_sources(spark, data_dir), with_icu=False)
        .filter(f"dischtime IS NOT NULL AND {SURVIVED_STAY}")
        .filter("coalesce(least(death_gap, readmission_gap) > 0, true)")
        .selectExpr(
            "main_class",
            "ceil(readmission_gap) AS readmission_day",
            f"CAST(least(ceil(death_gap), ceil(readmission_gap), {FOLLOW_UP_DAYS}) AS int) AS day_no",
        )
        .groupBy("main_class", "day_no")
        .agg(
            F.expr("count(*) AS ended"),
            F.expr("count_if(readmission_day = day_no) AS readmissions"),
        )
    )
    class_window = Window.partitionBy("main_class")
    survival = F.product(F.expr("1 - readmissions / at_risk")).over(
        class_window.orderBy("day_no")
    )
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("ended").over(class_window.orderBy(F.desc("day_no")))
        )
        .filter("readmissions > 0")
        .select(
            "main_class",
            "day_no",
            "at_risk",
            "readmissions",
            survival.alias("survival"),
        )
    )
