"""Test that the ML jobs recover a known signal from small synthetic tables and retain edge-case rows."""

import random

import pytest

from tests.ward import CLASSES, make_timestamp, collect_sorted_rows, write_tables
from wardlink.models.phenotypes import ecg_phenotype_clusters
from wardlink.models.risk import (
    early_mortality_model,
    mortality_risk_model,
    readmission_risk_model,
)
from wardlink.models.text import note_class_model, report_finding_model

PATIENT_IDS = range(-4, 116)
EDGE_CASE_PATIENT_ID = 500


def is_frail(patient: int) -> bool:
    return patient % 3 == 0


def generate_signal_tables(**frail_admission_overrides) -> dict[str, list[dict]]:
    """Generate tables where frail patients have a higher age and heart rate, and a distinct class and note text.

    One edge-case patient has an empty note and no patient or ECG record.
    """
    tables = {
        name: []
        for name in ("patients", "admissions", "diagnoses", "notes", "ecg_measurements")
    }
    for subject_id in (*PATIENT_IDS, EDGE_CASE_PATIENT_ID):
        frail = is_frail(subject_id)
        stay = {"subject_id": subject_id, "hadm_id": subject_id}
        window = {
            "admittime": make_timestamp("01-01"),
            "dischtime": make_timestamp("01-05"),
        }
        tables["admissions"].append(
            stay | window | (frail_admission_overrides if frail else {})
        )
        tables["diagnoses"] += [
            {
                **stay,
                "seq_num": 1,
                "icd_code": "428" if frail else "410",
                "icd_version": 9,
            }
        ] * 2
        if subject_id == EDGE_CASE_PATIENT_ID:
            tables["notes"].append({**stay, "note_file": "discharge", "text": ""})
            continue
        tables["patients"].append(
            {"subject_id": subject_id, "anchor_age": 88 if frail else 45}
        )
        signal_phrase = "weak pump" if frail else "blocked vessel"
        text = "Seen today. " * 3000 + (
            signal_phrase.upper() if subject_id % 2 else signal_phrase
        )
        tables["notes"].append({**stay, "note_file": "discharge", "text": text})
        ecg = {
            "study_id": subject_id,
            "ecg_time": "2150-01-01 06:00:00",
            "rr_interval": 400 if frail else 900,
        }
        tables["ecg_measurements"].append({"subject_id": subject_id, **ecg})
    return tables | {"disease_classes": CLASSES}


def assert_frail_rank_highest(predictions_df, label_col: str) -> None:
    rows = collect_sorted_rows(predictions_df, "subject_id", label_col, "risk")
    assert {subject_id: outcome for subject_id, outcome, _ in rows} == {
        n: is_frail(n) for n in (*PATIENT_IDS, EDGE_CASE_PATIENT_ID)
    }
    assert min(risk for _, outcome, risk in rows if outcome) > max(
        risk for _, outcome, risk in rows if not outcome
    )


def test_mortality_model_ranks_frail_patients_highest(spark, tmp_path):
    tables = generate_signal_tables()
    for patient in tables["patients"]:
        patient["dod"] = (
            make_timestamp("01-20") if is_frail(patient["subject_id"]) else None
        )
    assert_frail_rank_highest(
        mortality_risk_model(spark, write_tables(tmp_path, tables)), "mortality_30d"
    )


def test_readmission_model_ranks_frail_patients_highest(spark, tmp_path):
    tables = generate_signal_tables()
    tables["admissions"] += [
        {
            "subject_id": subject_id,
            "hadm_id": 1000 + subject_id,
            "admittime": make_timestamp("01-20"),
        }
        for subject_id in filter(is_frail, PATIENT_IDS)
    ]
    assert_frail_rank_highest(
        readmission_risk_model(spark, write_tables(tmp_path, tables)),
        "readmission_30d_hosp",
    )


def test_early_mortality_model_learns_from_ecg_alone(spark, tmp_path):
    tables = generate_signal_tables(hospital_expire_flag=1) | {"patients": []}
    assert_frail_rank_highest(
        early_mortality_model(spark, write_tables(tmp_path, tables)), "died"
    )


def test_note_class_model_uses_end_of_long_note_and_ignores_case(spark, tmp_path):
    predictions_df = note_class_model(
        spark, write_tables(tmp_path, generate_signal_tables())
    )
    expected = {
        subject_id: "B" if is_frail(subject_id) else "A"
        for subject_id in (*PATIENT_IDS, EDGE_CASE_PATIENT_ID)
    }
    assert (
        dict(collect_sorted_rows(predictions_df, "subject_id", "predicted_class"))
        == expected
    )


def test_report_finding_model_handles_negation(spark, tmp_path):
    positive_report = b"Mild EDEMA.\r\nNo fracture."
    negated_report = b"No edema. Mild fracture."
    reports = [
        (positive_report, 1) if is_frail(subject_id) else (negated_report, 0)
        for subject_id in PATIENT_IDS
    ]
    reports += [
        (positive_report, None),
        (negated_report, None),
        (b"\xff", 1),
        (b"", 1),
        (None, 1),
    ]
    studies = [
        {"study_id": n, "subject_id": n, "report_file": content, "edema": label}
        for n, (content, label) in enumerate(reports)
    ]
    predictions_df = report_finding_model(
        spark, write_tables(tmp_path, {"cxr_studies": studies})
    ).filter("finding = 'edema'")
    expected = [
        (n, label, content == positive_report)
        for n, (content, label) in enumerate(reports[:-3])
    ]
    assert collect_sorted_rows(
        predictions_df.selectExpr("study_id", "is_present", "probability > 0.5")
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("kinds", [2, 4])
def test_clustering_recovers_distinct_ecg_phenotypes(spark, tmp_path, kinds):
    rng = random.Random(6)
    phenotypes = [(500, 280), (500, 360), (1200, 280), (1200, 360)]

    def make_ecg(study_id: int) -> dict:
        rr_interval, qrs_end = phenotypes[study_id % kinds]
        jitter = rng.randint(-20, 20) if kinds == 4 else 0
        measures = {
            "rr_interval": rr_interval + jitter,
            "qrs_onset": 200,
            "qrs_end": qrs_end,
            "t_end": 600,
            "qrs_axis": 30,
        }
        return {"subject_id": 1, "study_id": study_id, **measures}

    invalid_ecgs = [
        make_ecg(90) | {"rr_interval": 30000},
        make_ecg(91) | {"qrs_axis": None},
        make_ecg(92) | {"qrs_onset": 0},
    ]
    data_dir = write_tables(
        tmp_path, {"ecg_measurements": [*map(make_ecg, range(80))] * 2 + invalid_ecgs}
    )
    clusters = collect_sorted_rows(
        ecg_phenotype_clusters(spark, data_dir), "study_id", "cluster_no"
    )
    assert sorted(clusters) == [(study_id, study_id % kinds) for study_id in range(80)]
