"""Patient outcomes in the year after their first cohort stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import SECONDS_PER_DAY
from wardlink.operators.cohort import cohort_stays
from wardlink.operators.intervals import USABLE_WINDOW
from wardlink.operators.ordered import max_before, ordered_groups
from wardlink.operators.outcomes import FOLLOW_UP_DAYS
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize


def patient_followup(
    spark: SparkSession, data_dir: str, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute each patient's mortality, all-cause readmissions and days in and out of hospital during follow-up.

    Follow-up starts at discharge from the first cohort stay and runs for `days` or until death. It has zero length
    if the patient died during that stay. Admissions with missing or out-of-order timestamps are excluded, and time
    covered by overlapping admissions is counted once.
    """
    sources = open_sources(spark, data_dir)
    patients, admissions = sources.require("patients", "admissions")
    periods = materialize(
        _build_followup_periods(cohort_stays(sources), patients, admissions, days)
    )

    # Count only the time not covered by an earlier admission, so durations can be summed without double counting.
    valid_stays = admissions.filter(USABLE_WINDOW).select(
        "subject_id", "hadm_id", "admittime", "dischtime"
    )
    scanned = ordered_groups(
        valid_stays, ["subject_id"], ["admittime", "hadm_id"]
    ).scan(taken=max_before("dischtime"))
    clipped_duration = (
        "least(dischtime, followup_end) - greatest(admittime, taken, followup_start)"
    )
    utilization = (
        spread_join(scanned.rows, periods, ["subject_id"], like=admissions)
        .groupBy("subject_id")
        .agg(
            F.expr(
                "count_if(admittime > followup_start AND admittime <= followup_end) AS readmissions"
            ),
            F.expr(
                f"sum(greatest({clipped_duration}, INTERVAL 0 SECONDS)) AS in_hospital"
            ),
        )
    )
    return periods.join(utilization, "subject_id").selectExpr(
        *periods.columns,
        "readmissions",
        f"{_interval_to_days('in_hospital')} AS hospital_days",
        f"{_interval_to_days('followup_end - followup_start - in_hospital')} AS days_alive_out",
    )


def _build_followup_periods(
    stays: DataFrame, patients: DataFrame, admissions: DataFrame, days: int
) -> DataFrame:
    first_stay = F.expr(
        "min(struct(admittime, hadm_id, main_class, dischtime, hospital_expire_flag <=> 1 AS was_fatal))"
    )
    deaths = admissions.groupBy("subject_id").agg(F.min("deathtime").alias("deathtime"))
    end_expr = f"if(was_fatal, dischtime, greatest(dischtime, least(dischtime + INTERVAL {days} DAYS, death_time)))"
    return (
        stays.filter(USABLE_WINDOW)
        .groupBy("subject_id")
        .agg(first_stay.alias("stay"))
        .join(deaths, "subject_id")
        .join(patients, "subject_id", "left")
        .selectExpr("subject_id", "stay.*", "coalesce(deathtime, dod) AS death_time")
        .selectExpr(
            "subject_id",
            "hadm_id AS index_hadm_id",
            "main_class",
            "dischtime AS followup_start",
            f"{end_expr} AS followup_end",
            "death_time",
            f"if(was_fatal OR death_time <= {end_expr}, 1, 0) AS died",
        )
    )


def _interval_to_days(interval: str) -> str:
    return f"CAST(CAST({interval} AS decimal(18, 6)) AS double) / {SECONDS_PER_DAY}"
