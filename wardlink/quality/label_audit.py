"""Audit of edge cases where the label rules may disagree with a manual chart review."""

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.times import days_between, within_horizon
from wardlink.operators.ordered import min_after, ordered_groups
from wardlink.operators.outcomes import HORIZON_DAYS, SURVIVED_STAY, label_admissions
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import STAY_KEY

_EDGE_CASES = {
    # The registry's date of death is read as midnight, so it is never after a same-day discharge.
    "death_on_discharge_day": f"""{SURVIVED_STAY} AND deathtime IS NULL AND mortality_30d = 0
                                  AND CAST(dod AS date) = CAST(dischtime AS date)""",
    "both_death_labels": "mortality_in_hospital = 1 AND mortality_30d = 1",
    "readmitted_after_death": "readmission_30d_hosp = 1 AND mortality_in_hospital = 1",
    # The next admission overlaps the stay and masks a later readmission within the horizon.
    "readmission_hidden": f"""readmission_30d_hosp = 0
        AND {within_horizon(days_between('dischtime', 'first_return'), HORIZON_DAYS)} = 1""",
    # The days column shows 30 although the actual interval is slightly longer.
    "just_past_horizon": f"readmission_30d_hosp = 0 AND days_to_next_admission = {HORIZON_DAYS}",
    "death_just_past_horizon": f"mortality_30d = 0 AND days_disch_to_death = {HORIZON_DAYS}",
}


def label_edge_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per admission and matching label edge case, for sensitivity analyses."""
    sources = open_sources(spark, data_dir)
    labelled_admissions = label_admissions(
        *sources.require("patients", "admissions", "icustays")
    )
    case_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in _EDGE_CASES.items()
    )
    return labelled_admissions.join(
        _find_first_readmissions(sources["admissions"]), STAY_KEY, "left"
    ).selectExpr(
        "hadm_id",
        "subject_id",
        f"explode(array_compact(array({case_exprs}))) AS edge_case",
    )


def _find_first_readmissions(admissions: DataFrame) -> DataFrame:
    """Find the patient's first admission time after each discharge, skipping stays that end before they start."""
    boundaries = admissions.selectExpr(
        *STAY_KEY,
        "stack(2, false, admittime, true, if(dischtime < admittime, NULL, dischtime)) AS (is_end, moment)",
    ).filter("moment IS NOT NULL")
    return (
        ordered_groups(boundaries, ["subject_id"], ["moment", "is_end", "hadm_id"])
        .scan(first_return=min_after("if(is_end, NULL, moment)"))
        .rows.filter("is_end")
        .select(*STAY_KEY, "first_return")
    )
