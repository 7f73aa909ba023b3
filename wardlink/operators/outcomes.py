"""Mortality and readmission labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.times import days_between, round_to_days, within_horizon
from wardlink.operators.ordered import following, ordered_groups
from wardlink.operators.skew import spread_join
from wardlink.sources.schemas import CODE_KEY, STAY_KEY

# Post-discharge windows for outcome labels and survival analyses, respectively.
HORIZON_DAYS = 30
FOLLOW_UP_DAYS = 365

# A null flag is treated as discharged alive.
SURVIVED_STAY = "hospital_expire_flag IS DISTINCT FROM 1"

DIAGNOSIS_COLUMNS = ("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version")
LABEL_COLUMNS = (
    "mortality_in_hospital",
    "mortality_30d",
    "readmission_30d_hosp",
    "readmission_30d_icu",
)
ANCHOR_COLUMNS = (
    "admittime",
    "dischtime",
    "dod",
    "final_death_date",
    "days_disch_to_death",
    "curr_stay_id",
    "next_hadm_id",
    "next_admittime",
    "days_to_next_admission",
    "next_stay_id",
)


def first_icu_stays(icustays: DataFrame) -> DataFrame:
    """Return each admission's earliest `stay_id`, ordered by `intime` (nulls last), then lowest ID."""
    first_stay_expr = F.expr(
        "min_by(stay_id, struct(intime IS NULL, intime, stay_id)) AS stay_id"
    )
    return icustays.groupBy("hadm_id").agg(first_stay_expr)


def with_icu_flag(stays: DataFrame, icustays: DataFrame) -> DataFrame:
    """Add `had_icu`: 1 if the admission has any ICU stay, else 0."""
    icu_flags_df = icustays.selectExpr("hadm_id", "1 AS had_icu").distinct()
    return stays.join(icu_flags_df, "hadm_id", "left").fillna({"had_icu": 0})


def with_readmission(
    admissions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the patient's next admission, the `readmission_gap` in days and the readmission label.

    Readmission is all-cause, so pass each patient's full history and filter afterwards. Only the next
    admission is considered: if it overlaps the current one, the label is 0 regardless of later admissions.
    """
    history = ordered_groups(admissions, ["subject_id"], ["admittime", "hadm_id"]).scan(
        next_hadm_id=following("hadm_id"), next_admittime=following("admittime")
    )
    return history.derive(
        readmission_gap=days_between("dischtime", "next_admittime")
    ).rows.selectExpr(
        "*",
        f"{round_to_days('readmission_gap')} AS days_to_next_admission",
        f"{within_horizon('readmission_gap', horizon_days)} AS readmission_30d_hosp",
    )


def with_mortality(
    admissions: DataFrame, patients: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the time of death, the `death_gap` from discharge in days and both mortality labels.

    Registry dates of death are timestamped at midnight, so a death later on the day of discharge
    has a negative gap and is labelled 0.
    """
    death_time = "coalesce(deathtime, dod)"
    return (
        spread_join(
            admissions, patients.select("subject_id", "dod"), ["subject_id"], "left"
        )
        .selectExpr(
            "*",
            f"{death_time} AS final_death_date",
            f"{days_between('dischtime', death_time)} AS death_gap",
        )
        .selectExpr(
            "*",
            "hospital_expire_flag AS mortality_in_hospital",
            f"{round_to_days('death_gap')} AS days_disch_to_death",
            f"{within_horizon('death_gap', horizon_days)} AS mortality_30d",
        )
    )


def label_admissions(
    patients: DataFrame,
    admissions: DataFrame,
    icustays: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add the four outcome labels, their time anchors and the two unrounded gaps to each admission."""
    first_stays_df = first_icu_stays(icustays)
    current_stay_df = first_stays_df.selectExpr("hadm_id", "stay_id AS curr_stay_id")
    next_stay_df = first_stays_df.selectExpr(
        "hadm_id AS looked_up_hadm_id", "stay_id AS next_stay_id"
    )
    labelled_df = with_mortality(
        with_readmission(admissions, horizon_days), patients, horizon_days
    )
    # `next_hadm_id` is null for every patient's last admission. To avoid skew on the null join key,
    # join those rows on their own `hadm_id` and discard the match.
    join_condition = F.expr("coalesce(next_hadm_id, hadm_id) = looked_up_hadm_id")
    return (
        labelled_df.join(current_stay_df, "hadm_id", "left")
        .join(next_stay_df, join_condition, "left")
        .withColumn(
            "next_stay_id", F.expr("if(next_hadm_id IS NULL, NULL, next_stay_id)")
        )
        .selectExpr(
            "* EXCEPT (looked_up_hadm_id)",
            "if(next_stay_id IS NULL, 0, readmission_30d_hosp) AS readmission_30d_icu",
        )
    )


def label_diagnoses(
    diagnoses: DataFrame, titles: DataFrame, labelled_admissions: DataFrame
) -> DataFrame:
    """Left join each diagnosis to its title and admission labels, leaving nulls where unmatched.

    Any extra columns in `diagnoses`, such as class columns, are appended at the end.
    """
    outcomes_df = labelled_admissions.selectExpr(
        "subject_id", "hadm_id", *LABEL_COLUMNS, *ANCHOR_COLUMNS
    )
    extra_cols = [name for name in diagnoses.columns if name not in DIAGNOSIS_COLUMNS]
    labelled_df = spread_join(diagnoses, outcomes_df, STAY_KEY, "left")
    enriched_df = spread_join(labelled_df, titles, CODE_KEY, "left", like=diagnoses)
    return enriched_df.selectExpr(
        *DIAGNOSIS_COLUMNS, "long_title", *LABEL_COLUMNS, *ANCHOR_COLUMNS, *extra_cols
    )
