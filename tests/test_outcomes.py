"""Test outcome labels at their horizon boundaries against hand-computed expected values."""

import pytest

from tests.ward import make_timestamp, frame, collect_sorted_rows
from wardlink.operators.outcomes import (
    first_icu_stays,
    label_admissions,
    label_diagnoses,
)

STAY = {
    "admittime": make_timestamp("01-01 08:00"),
    "dischtime": make_timestamp("01-10 12:00"),
    "hospital_expire_flag": 0,
}

# (subsequent admission times, expected label, expected days to next admission)
READMISSION_CASES = [
    ([], 0, None),
    (["01-10 12:00:00"], 0, 0),
    (["01-10 12:00:01"], 1, 0),
    (["01-13 00:00"], 1, 2),
    (["01-14 00:00"], 1, 4),
    (["02-09 12:00:00"], 1, 30),
    (["02-09 12:00:00.000001"], 0, 30),
    (["01-09 12:00", "01-15"], 0, -1),
]

# (registry date of death, hospital time of death, expected label, expected days from discharge to death)
MORTALITY_CASES = [
    (None, None, 0, None),
    ("01-10", None, 0, 0),
    ("02-09", None, 1, 30),
    ("02-10", None, 0, 30),
    ("01-10", "01-10 13:00", 1, 0),
]


def build_labelled_admissions(spark, admissions, patients=(), icustays=(), **options):
    tables = {"patients": patients, "admissions": admissions, "icustays": icustays}
    return label_admissions(
        *(frame(spark, name, list(rows)) for name, rows in tables.items()), **options
    )


def test_readmission_requires_next_admission_within_horizon(spark):
    admissions = []
    for subject_id, (later_admit_times, _, _) in enumerate(READMISSION_CASES):
        admissions.append({"subject_id": subject_id, "hadm_id": subject_id, **STAY})
        admissions += [
            {
                "subject_id": subject_id,
                "hadm_id": 100 * n + subject_id,
                "admittime": make_timestamp(admit_time),
            }
            for n, admit_time in enumerate(later_admit_times, start=1)
        ]
    first_stays_df = build_labelled_admissions(spark, admissions).filter(
        "hadm_id < 100"
    )
    assert collect_sorted_rows(
        first_stays_df, "subject_id", "readmission_30d_hosp", "days_to_next_admission"
    ) == [
        (subject_id, label, days)
        for subject_id, (_, label, days) in enumerate(READMISSION_CASES)
    ]


def test_mortality_is_measured_from_discharge_and_prefers_hospital_deathtime(spark):
    patients = [
        {"subject_id": n, "dod": dod and make_timestamp(dod)}
        for n, (dod, *_) in enumerate(MORTALITY_CASES)
    ]
    admissions = [
        {
            "subject_id": n,
            "hadm_id": n,
            "deathtime": death_time and make_timestamp(death_time),
            **STAY,
        }
        for n, (_, death_time, *_) in enumerate(MORTALITY_CASES)
    ]
    assert collect_sorted_rows(
        build_labelled_admissions(spark, admissions, patients),
        "subject_id",
        "mortality_30d",
        "days_disch_to_death",
    ) == [
        (subject_id, label, days)
        for subject_id, (*_, label, days) in enumerate(MORTALITY_CASES)
    ]


@pytest.mark.parametrize(("horizon_days", "label"), [(30, 1), (7, 0)])
def test_icu_readmission_ignores_icu_intime(spark, horizon_days, label):
    admissions = [
        {"subject_id": 1, "hadm_id": 1, **STAY},
        {"subject_id": 1, "hadm_id": 2, "admittime": make_timestamp("01-20")},
    ]
    icustays = [
        {"subject_id": 1, "hadm_id": 2, "stay_id": 5, "intime": make_timestamp("03-01")}
    ]
    result_df = build_labelled_admissions(
        spark, admissions, icustays=icustays, horizon_days=horizon_days
    )
    assert collect_sorted_rows(
        result_df, "hadm_id", "readmission_30d_icu", "curr_stay_id", "next_stay_id"
    ) == [
        (1, label, None, 5),
        (2, 0, 5, None),
    ]


def test_first_icu_stay_sorts_null_intime_last(spark):
    stays = [(7, None), (9, make_timestamp("01-02")), (8, make_timestamp("01-02"))]
    icustays_df = frame(
        spark,
        "icustays",
        [{"hadm_id": 1, "stay_id": n, "intime": intime} for n, intime in stays],
    )
    assert collect_sorted_rows(first_icu_stays(icustays_df)) == [(1, 8)]


def test_diagnoses_without_matching_admission_or_title_are_preserved(spark):
    diagnoses = [
        {"subject_id": 1, "hadm_id": 1, "icd_code": "I214", "icd_version": 10},
        {"subject_id": 2, "hadm_id": 1, "icd_code": "i21.4", "icd_version": 10},
    ]
    titles_df = frame(
        spark,
        "icd_titles",
        [{"icd_code": "I214", "icd_version": 10, "long_title": "Infarct"}],
    )
    admissions_df = build_labelled_admissions(
        spark, [{"subject_id": 1, "hadm_id": 1, **STAY}]
    )
    result_df = label_diagnoses(
        frame(spark, "diagnoses", diagnoses), titles_df, admissions_df
    )
    assert collect_sorted_rows(
        result_df, "subject_id", "long_title", "mortality_30d"
    ) == [(1, "Infarct", 0), (2, None, None)]
