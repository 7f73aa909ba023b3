"""Check reports and audits against hand-calculated results on a small dataset. All data is synthetic.

Stay 11 begins exactly 30 days after stay 10 ends, 12 as 11 ends, and 13 begins 30 days and a second after 12.
Patient 2 dies exactly 30 days after stay 20. Stay 30 has no discharge time or patient record.
Admission 99 does not exist.
The cohort stays are 10 (classes A and B), 11 and 13 (A), and 20 and 30 (B); 10, 11 and 20 have linked events.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product

import pytest

from tests.ward import make_timestamp, collect_sorted_rows, write_tables
from wardlink.analytics import (
    attrition,
    characteristics,
    classes,
    comorbidity,
    coverage,
    ecg,
    followup,
    imaging,
    outcome_scan,
    outcomes,
    pathways,
    progression,
    stay_days,
)
from wardlink.concurrency import submit
from wardlink.operators.outcomes import LABEL_COLUMNS
from wardlink.quality import label_audit, link_audits, rule_audit, validation
from wardlink.sources.schemas import FINDINGS


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in values]


def links(*note_ids: str) -> list[dict]:
    return [{"note_id": note_id} for note_id in note_ids]


EXAMPLE_TABLES = {
    "patients": rows(
        "subject_id gender anchor_age dod",
        (1, "F", 60),
        (2, "M", 80, make_timestamp("02-04")),
    ),
    "admissions": rows(
        "hadm_id subject_id admittime dischtime hospital_expire_flag",
        (10, 1, make_timestamp("01-01"), make_timestamp("01-03"), 0),
        (11, 1, make_timestamp("02-02"), make_timestamp("02-06"), 0),
        (12, 1, make_timestamp("02-06"), make_timestamp("02-07"), 0),
        (13, 1, make_timestamp("03-09 00:00:01"), make_timestamp("03-10 00:00:01"), 0),
        (20, 2, make_timestamp("01-01"), make_timestamp("01-05"), 0),
        (30, 3, make_timestamp("01-01"), None, 1),
    ),
    "icustays": rows("stay_id subject_id hadm_id", (1, 1, 11), (2, 2, 77)),
    "diagnoses": rows(
        "subject_id hadm_id seq_num icd_code",
        *((1, 10, 1, "I214"), (1, 10, 2, "I50"), (1, 10, 2, "I50"), (1, 10, 3, "E119")),
        *(
            (1, 11, 1, "i21.4"),
            (1, 11, 2, "G45"),
            (1, 12, 1, "E119"),
            (1, 12, 2, " I21"),
            (1, 13, 1, "I25"),
        ),
        *((2, 20, 1, "I50"), (2, 20, 2, "E119"), (3, 30, 1, "I50"), (4, 99, 1, "I214")),
        icd_version=10,
    ),
    "icd_titles": rows(
        "icd_code long_title", ("I214", "Attack"), ("E119", "Sugar"), icd_version=10
    ),
    "disease_classes": rows(
        "line_no tier internal_code icd10_code",
        *((1, "coarse", "A", "I20-I25"), (2, "coarse", "B", "I25-I52 / I99")),
        *(
            (3, "fine", "A1", "I21"),
            (4, "fine", "B1", "I50"),
            (5, "fine", "A2", "I214"),
            (6, "fine", "X", "G45"),
        ),
    ),
    "notes": rows(
        "note_id note_file subject_id hadm_id charttime",
        *[("n1", "radiology", 1, 10, make_timestamp("01-01 06:00"))] * 2,
        ("n2", "radiology", 1, None, make_timestamp("01-02 00:00:01")),
        ("n3", "discharge", 1, 10, make_timestamp("02-03")),
        ("n4", "discharge", 2, 20, make_timestamp("01-05 06:00")),
        ("n5", "discharge", 1, 12, make_timestamp("02-06 12:00")),
    ),
    "cxr_images": rows(
        "dicom_id study_id study_date study_time",
        *(("d1", 1, "21500101", "120000"), ("d2", 1, "21500101", "130000")),
        *(("d3", 2, "21500103", "0"), ("d4", 3, "21500204", "0")),
        subject_id=1,
    ),
    "cxr_studies": rows(
        "study_id edema fracture pneumonia atelectasis cardiomegaly",
        (1, 1, 1, -1),
        (2, 1, 0, 0, 1, 0),
        subject_id=1,
    ),
    "ecg_measurements": rows(
        "study_id ecg_time rr_interval p_onset qrs_onset qrs_end t_end note_links report_0 report_7",
        *[
            (
                5,
                "2150-01-01 11:00:00",
                1000,
                40,
                200,
                300,
                600,
                links("n1", "n3"),
                "Even beat",
                " ",
            )
        ]
        * 2,
        (
            6,
            "2150-01-01 13:00:00",
            250,
            30000,
            200,
            280,
            450,
            links("n5", "nx"),
            "Fast",
            " EVEN\tbeat ",
        ),
        (7, "2150-02-08 00:00:00"),
        subject_id=1,
    ),
    "echo_studies": rows(
        "study_id subject_id study_datetime", (8, 1, "2150-02-02 00:00:00")
    ),
    "echo_records": rows(
        "study_id subject_id dicom_filepath",
        (8, 1, "a"),
        (8, 1, "a"),
        (8, 2, "b"),
        (9, 1, "c"),
    ),
}

_EXPECTED_FLAG_COUNTS = {
    (1, 1, 1, 0): (1, 1, 0, 1),
    (1, 1, 0, 1): (1, 1, 0, 0),
    (1, 0, 0, 0): (1, 1, 1, 0),
    (0,) * 4: (2, 2, 0, 0),
}
# (positive, uncertain, negative, unmentioned) counts per finding for stay 10; stay 11 mentions no findings.
_EXPECTED_FINDING_COUNTS = dict.fromkeys(FINDINGS, (0, 0, 0, 1)) | dict.fromkeys(
    ("edema", "fracture", "atelectasis"), (1, 0, 0, 0)
)
_EXPECTED_FINDING_COUNTS |= {"pneumonia": (0, 1, 0, 0), "cardiomegaly": (0, 0, 1, 0)}
_ONE_THIRD_VS_ZERO_STATS = (3, 1 / 3, 2, 0, (2 / 3) ** 0.5)

EXPECTED_RESULTS = {
    attrition.cohort_funnel: [
        *((1, "admissions", 6, 6, 3), (2, "diagnoses", 13, 7, 4)),
        *((3, "cohort", 8, 6, 4), (4, "clean", 5, 3, 2)),
    ],
    attrition.retention_rate: [(6, 3, 0.5)],
    attrition.modality_match_stats: [
        ("note", 5, 3, None),
        ("cxr", 4, 2, 4),
        ("ecg", 3, 1, None),
        ("echo", 1, 1, 2),
    ],
    validation.validate_sources: [
        *(
            ("admissions", check, 6, 1)
            for check in ("bad_window", "no_patient", "flag_conflict")
        ),
        ("admissions", "after_death", 6, 0),
        ("icustays", "no_admission", 2, 1),
        *(
            ("diagnoses", check, 13, violations)
            for check, violations in (
                ("no_admission", 1),
                ("no_title", 8),
                ("repeated_key", 1),
            )
        ),
        ("notes", "repeated_key", 6, 1),
        ("cxr_images", "no_study", 4, 1),
        ("echo_records", "no_study", 4, 2),
    ],
    outcomes.outcome_rates_by_class: [
        ("coarse", "A", 3, 1, 0, 0, 1, 1, 1, 1 / 3),
        ("coarse", "B", 3, 3, 1, 1, 1, 1, 2, 2 / 3),
        ("fine", "A1", 2, 1, 0, 0, 1, 1, 1, 1 / 2),
        ("fine", "B1", 3, 3, 1, 1, 1, 1, 2, 2 / 3),
    ],
    outcomes.outcome_horizons: [
        *(("A", 7, 3, 0, 0, 0), ("B", 7, 2, 0, 0, 0)),
        *(
            row
            for days in (30, 90, 365)
            for row in (("A", days, 3, 0, 1, 1), ("B", days, 2, 1, 0, 0))
        ),
    ],
    outcomes.length_of_stay_by_class: [
        ("A", 0, 2, 1.5, 1.25, 1.5, 1.75, 2),
        ("A", 1, 1, 4, 4, 4, 4, 4),
        ("B", 0, 2, 3, 2.5, 3, 3.5, 4),
    ],
    outcomes.readmission_survival: [("A", 30, 2, 1, 0.5)],
    pathways.prior_admissions: [
        *((hadm_id, hadm_id // 10, 0, 0, 0, None) for hadm_id in (10, 20, 30)),
        (11, 1, 1, 1, 0, 30),
        (13, 1, 3, 3, 1, 30 + 1 / 86_400),
    ],
    # Patient 1 gets both classes at the same time, so only patients 2 (four days) and 3 (zero days) are at risk.
    progression.disease_progression: [
        (*pair, 2, 0, 4 / 365.25, 0, None)
        for pair in (("coarse", "B", "A"), ("fine", "B1", "A1"))
    ],
    pathways.readmission_transitions: [("A", "A", 1, 1, 30)],
    pathways.readmission_chains: [
        *((10, 1, 10, 1, 2), (11, 1, 10, 2, 2)),
        *((hadm_id, hadm_id // 10, hadm_id, 1, 1) for hadm_id in (12, 13, 20, 30)),
    ],
    pathways.care_episodes: [
        (10, 1, make_timestamp("01-01"), make_timestamp("01-03"), 1, [10]),
        (11, 1, make_timestamp("02-02"), make_timestamp("02-07"), 2, [11, 12]),
        (
            13,
            1,
            make_timestamp("03-09 00:00:01"),
            make_timestamp("03-10 00:00:01"),
            1,
            [13],
        ),
        (20, 2, make_timestamp("01-01"), make_timestamp("01-05"), 1, [20]),
    ],
    comorbidity.class_cooccurrence: [("A1", "B1", 1, 2, 3, 5 / 6)],
    classes.top_codes_per_class: [
        ("A", 1, 10, "I214", "Attack", 3),
        ("A", 2, 10, "I25", None, 1),
        ("B", 1, 10, "I50", None, 3),
    ],
    rule_audit.taxonomy_rule_audit: [
        (1, 10, 1, "coarse", "A", 4, 4, 0, "active"),
        (2, 10, 1, "coarse", "B", 5, 4, 0, "partly_hidden"),
        (2, 10, 2, "coarse", "B", 0, 0, 0, "unused"),
        (3, 10, 1, "fine", "A1", 3, 3, 0, "active"),
        (4, 10, 1, "fine", "B1", 4, 4, 0, "active"),
        (5, 10, 1, "fine", "A2", 3, 0, 0, "hidden"),
        (6, 10, 1, "fine", "X", 1, 1, 1, "active"),
    ],
    rule_audit.near_miss_codes: [(" I21", 10, "I21", 10, 1, 1, "A")],
    coverage.modality_overlap: [
        (*flags, *_EXPECTED_FLAG_COUNTS.get(flags, (0, 0, None, None)))
        for flags in product((0, 1), repeat=4)
    ],
    coverage.modality_coverage_by_class: [
        *(("A", "note", 3, 2, 2 / 3, 15), ("A", "cxr", 3, 2, 2 / 3, 30)),
        *(("A", "ecg", 3, 1, 1 / 3, 11), ("A", "echo", 3, 1, 1 / 3, 0)),
        *(("B", "note", 3, 2, 2 / 3, 6), ("B", "cxr", 3, 1, 1 / 3, 12)),
        *(("B", "ecg", 3, 1, 1 / 3, 11), ("B", "echo", 3, 0, 0, None)),
    ],
    coverage.early_window_counts: [
        *((10, 1, 1, 2, 2, 0, 3), (11, 1, 1, 0, 0, 1, 2)),
        *((hadm_id, hadm_id // 10, 0, 0, 0, 0, 0) for hadm_id in (13, 20, 30)),
    ],
    coverage.window_margin_sensitivity: [
        *(
            ("note", 0, 4, 0, 2),
            ("note", 6, 5, 0, 3),
            ("note", 24, 6, 0, 3),
            ("note", 72, 6, 0, 3),
        ),
        *(
            ("ecg", 0, 3, 0, 1),
            ("ecg", 6, 3, 0, 1),
            ("ecg", 24, 3, 0, 1),
            ("ecg", 72, 4, 0, 2),
        ),
        *(
            row
            for hours in (0, 6, 24, 72)
            for row in (("cxr", hours, 4, 0, 2), ("echo", hours, 1, 0, 1))
        ),
    ],
    link_audits.note_assignment_audit: [
        *(
            ("radiology", "confirmed", 2, 1, 2 / 3),
            ("radiology", "filled", 1, 1, 1 / 3),
        ),
        *(
            ("discharge", assignment, 1, 1, 1 / 3)
            for assignment in ("overwritten", "fallback", "dropped")
        ),
    ],
    link_audits.note_link_resolution: [
        *(("ecg", "same_stay", 2, 1), ("ecg", "other_stay", 2, 1)),
        *(
            ("ecg", "unlinked_note", 1, 1),
            ("ecg", "unknown_note", 1, 1),
            ("echo", "no_id", 1, 1),
        ),
    ],
    ecg.ecg_interval_summary: [(10, 2, 150, 60, 240, 160, 90, 500)],
    ecg.ecg_statement_frequency: [
        ("A", "even beat", 2, 1, 1),
        ("A", "fast", 1, 1, 0.5),
    ],
    imaging.cxr_finding_prevalence: [
        *(
            ("A", finding, *counts[:3], counts[3] + 1, counts[0] / 2)
            for finding, counts in _EXPECTED_FINDING_COUNTS.items()
        ),
        *(
            ("B", finding, *counts, counts[0])
            for finding, counts in _EXPECTED_FINDING_COUNTS.items()
        ),
    ],
    imaging.cxr_finding_changes: [
        (10, 1, 2, 36, ["atelectasis"], ["fracture"], ["edema"])
    ],
    imaging.nearest_ecg_to_imaging: [
        (
            "cxr",
            10,
            1,
            make_timestamp("01-01 12:00"),
            5,
            make_timestamp("01-01 11:00"),
            -60,
        ),
        (
            "cxr",
            10,
            2,
            make_timestamp("01-03"),
            6,
            make_timestamp("01-01 13:00"),
            -35 * 60,
        ),
        ("cxr", 11, 3, make_timestamp("02-04"), None, None, None),
        ("echo", 11, 8, make_timestamp("02-02"), None, None, None),
    ],
    label_audit.label_edge_cases: [(12, 1, "just_past_horizon")],
    characteristics.cohort_characteristics: [
        *(
            ("age", 3, 200 / 3, 1, 60, None),
            ("is_female", 3, 2 / 3, 1, 1, None),
            ("stay_days", 3, 10 / 3, 1, 1, None),
        ),
        ("cohort_diagnoses", 3, 5 / 3, 2, 1, (2 / 3) ** 0.5),
        ("mortality_in_hospital", 3, 0, 2, 0.5, -1),
        *(
            (characteristic, *_ONE_THIRD_VS_ZERO_STATS)
            for characteristic in ("had_icu", *LABEL_COLUMNS[1:])
        ),
    ],
    followup.patient_followup: [
        (1, 10, "A", make_timestamp("01-03"), datetime(2151, 1, 3), None, 0, 3, 6, 359),
        (
            2,
            20,
            "B",
            make_timestamp("01-05"),
            make_timestamp("02-04"),
            make_timestamp("02-04"),
            1,
            0,
            0,
            30,
        ),
    ],
    stay_days.stay_day_panel: [
        (10, 0, 1, 1, 2, 2, 0, 240, 0, ["edema", "fracture"], 0),
        (10, 1, 1, 1, 0, 0, 0, 240, 0, ["edema", "fracture"], 0),
        (10, 2, 1, 0, 1, 0, 0, 240, 0, ["atelectasis", "edema"], 2),
        *((11, 0, 1, 0, 0, 0, 1, *[None] * 4), (11, 1, 1, 1, 0, 0, 0, *[None] * 4)),
        *((11, day, 1, 0, int(day == 2), 0, 0, None, None, [], 2) for day in (2, 3, 4)),
        *(
            (hadm_id, day, hadm_id // 10, 0, 0, 0, 0, *[None] * 4)
            for hadm_id, days in ((13, 2), (20, 5))
            for day in range(days)
        ),
    ],
    outcome_scan.comorbidity_outcome_scan: [
        (10, "E11", "mortality_in_hospital", 2, 0, 0.4, 1, 1),
        *((10, "E11", label, 2, 1, 0.4, 0.4, 0.8) for label in LABEL_COLUMNS[1:]),
        *((10, "G45", label, 1, 0, 0.2, 1, 1) for label in LABEL_COLUMNS),
    ],
}


def normalize_rows(table: list[tuple]) -> list[tuple]:
    """Return the rows sorted, with numbers converted to floats and rounded to nine decimal places."""
    numeric_types = (int, float)
    return sorted(
        (
            tuple(round(v + 0.0, 9) if isinstance(v, numeric_types) else v for v in row)
            for row in table
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("ward"), EXAMPLE_TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: submit(
                spark, pool, lambda job: collect_sorted_rows(job(spark, data_dir)), job
            )
            for job in EXPECTED_RESULTS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_expected_results(results, job):
    assert normalize_rows(results[job].result()) == normalize_rows(
        EXPECTED_RESULTS[job]
    )


def test_label_audit_detects_edge_cases(spark, tmp_path):
    admissions = rows(
        "hadm_id subject_id admittime dischtime hospital_expire_flag deathtime",
        (1, 1, make_timestamp("01-01"), make_timestamp("01-02 09:00"), 0),
        (
            2,
            2,
            make_timestamp("01-01"),
            make_timestamp("01-02"),
            1,
            make_timestamp("01-02 01:00"),
        ),
        (3, 2, make_timestamp("01-09"), make_timestamp("01-10"), 0),
        *(
            (4, 3, make_timestamp("01-01"), make_timestamp("01-05"), 0),
            (5, 3, make_timestamp("01-04"), make_timestamp("01-06"), 0),
            (6, 3, make_timestamp("01-09"), None, 0),
        ),
        (
            7,
            4,
            make_timestamp("01-01"),
            make_timestamp("01-01"),
            0,
            make_timestamp("01-31 00:00:01"),
        ),
        (
            8,
            5,
            make_timestamp("01-01"),
            make_timestamp("01-01"),
            0,
            make_timestamp("01-31"),
        ),
    )
    data_dir = write_tables(
        tmp_path,
        {
            "admissions": admissions,
            "patients": [{"subject_id": 1, "dod": make_timestamp("01-02")}],
        },
    )
    assert collect_sorted_rows(
        label_audit.label_edge_cases(spark, data_dir), "hadm_id", "edge_case"
    ) == [
        (1, "death_on_discharge_day"),
        (2, "both_death_labels"),
        (2, "readmitted_after_death"),
        (4, "readmission_hidden"),
        (7, "death_just_past_horizon"),
    ]
