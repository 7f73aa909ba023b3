"""Point-in-time hospital utilization features for each admission."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.times import days_between
from wardlink.operators.ordered import (
    max_before,
    ordered_groups_with_tiebreaker,
    sum_before,
)

LOOKBACK_DAYS = 365


def compute_prior_utilization(
    admissions: DataFrame, icustays: DataFrame, icu_from_entry: bool = False
) -> DataFrame:
    """Compute prior admission counts (all-time and past year) and days since last discharge per admission.

    A prior admission may still be ongoing and only reach the ICU later. To avoid leakage in prediction, set
    `icu_from_entry`: the admission then counts in `prior_icu_365d` only after a timestamped ICU entry.

    To avoid a self-join, each admission emits five events on the patient's timeline: read the running totals,
    increment the admission counts, increment the ICU count, expire from the lookback window, and record the
    discharge. `turn` orders events with the same timestamp relative to the read.
    """
    expiry = f"admittime + INTERVAL {LOOKBACK_DAYS} DAYS"
    events_expr = f"""stack(5,
        admittime, 0, 0, 0, 0, NULL,
        admittime, 1, 1, 1, 0, NULL,
        icu_from, 1, 0, 0, 1, NULL,
        {expiry}, 1, 0, -1, nvl2(icu_from, -1, 0), NULL,
        greatest(admittime, dischtime), if(dischtime > admittime, -1, 2), 0, 0, 0, dischtime
    ) AS (moment, turn, ever, recent, recent_icu, discharged)"""
    icu_entries = icustays.groupBy("hadm_id").agg(
        F.min("intime").alias("entry"), F.lit(True).alias("had_icu")
    )
    icu_entry_expr = f"if(entry <= {expiry}, greatest(admittime, entry), NULL)"
    timeline = (
        admissions.filter("admittime IS NOT NULL")
        .join(icu_entries, "hadm_id", "left")
        .withColumn(
            "icu_from",
            F.expr(
                icu_entry_expr if icu_from_entry else "if(had_icu, admittime, NULL)"
            ),
        )
        .selectExpr("subject_id", "hadm_id", events_expr)
        .filter("moment IS NOT NULL")
    )
    totals_at_admission = (
        ordered_groups_with_tiebreaker(timeline, ["subject_id"], ["moment", "turn"])
        .scan(
            prior_count=sum_before("ever"),
            prior_365d=sum_before("recent"),
            prior_icu_365d=sum_before("recent_icu"),
            last_discharge=max_before("discharged"),
        )
        .rows.filter("turn = 0")
    )
    count_columns = ["prior_count", "prior_365d", "prior_icu_365d"]
    missing_admittime = admissions.filter("admittime IS NULL").select(
        "hadm_id", "subject_id"
    )
    days_since_expr = (
        f"{days_between('last_discharge', 'moment')} AS days_since_discharge"
    )
    return (
        totals_at_admission.selectExpr(
            "hadm_id", "subject_id", *count_columns, days_since_expr
        )
        .unionByName(missing_admittime, allowMissingColumns=True)
        .fillna(0, count_columns)
    )
