"""Test fitted models against their estimating equations and predictions against held-out labels."""

import logging
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tests.ward import (
    make_timestamp,
    frame,
    create_df_from_columns,
    generate_edge_case_tables,
    collect_sorted_rows,
    write_tables,
)
from wardlink.concurrency import map_concurrently
from wardlink.definitions import with_dependencies
from wardlink.models.class_effects import adjusted_odds_ratios, mortality_hazard_ratios
from wardlink.models.cross_fitting import area_under_roc, cross_fit_logistic
from wardlink.models.features import vectorize, with_patient_history
from wardlink.models.matching import compare_matched, echo_matched_comparison
from wardlink.models.newton import maximize
from wardlink.models.phenotypes import ecg_phenotype_clusters
from wardlink.models.risk import (
    early_mortality_model,
    mortality_risk_model,
    readmission_risk_model,
)
from wardlink.models.text import note_class_model, report_finding_model
from wardlink.models.weighting import FACTORS, rake, reweight_clean_stays
from wardlink.sources.tables import Sources

STAYS_SQL = with_dependencies("""
-- uses: cohort_stays, admission_gaps, link_events
SELECT
    stay.*, anchor_age, death_gap, readmission_gap,
    if(hadm_id IN (SELECT hadm_id FROM icustays), 1, 0) AS had_icu,
    hadm_id IN (SELECT hadm_id FROM link_events) AS is_clean,
    stay.hospital_expire_flag IS DISTINCT FROM 1 AS survived
FROM cohort_stays AS stay JOIN admission_gaps USING (subject_id, hadm_id) LEFT JOIN patients USING (subject_id)
""")


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["given", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_root / "sf0.01")


def load_stays(data_dir: str) -> pd.DataFrame:
    return run_sql(STAYS_SQL, data_dir).to_pandas()


def build_design_matrix(stays: pd.DataFrame) -> pd.DataFrame:
    class_indicators = {
        f"class:{code}": [code in stay_classes for stay_classes in stays.coarse_classes]
        for code in set(stays.coarse_classes.explode())
    }
    return pd.DataFrame(
        {"age_decades": stays.anchor_age / 10, "icu": stays.had_icu, **class_indicators}
    ).astype(float)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels == 1].to_numpy()
    negative = scores[labels == 0].to_numpy()
    return np.mean(
        [
            ((score > negative).sum() + (score == negative).sum() / 2) / len(negative)
            for score in positive
        ]
    )


def test_penalized_gradient_is_zero_at_fitted_odds_ratios(spark, folder):
    stays = load_stays(folder).query("survived and anchor_age.notna()")
    features = build_design_matrix(stays)
    outcome = ((stays.readmission_gap > 0) & (stays.readmission_gap <= 30)).astype(
        float
    )
    result = adjusted_odds_ratios(spark, folder).toPandas().set_index("term")
    coefficients = np.log(result.odds_ratio)
    intercept = 0.0
    for _ in range(500):
        risk = 1 / (1 + np.exp(-intercept - features @ coefficients))
        intercept += 4 * (outcome - risk).mean()
    assert (features.T @ (outcome - risk) - coefficients).abs().max() < 1e-7
    assert set(result.stay_count) == {len(stays)}


def test_penalized_gradient_is_zero_at_fitted_hazard_ratios(spark, folder):
    stays = load_stays(folder).query(
        "survived and anchor_age.notna() and dischtime.notna() and not death_gap <= 0"
    )
    features = build_design_matrix(stays)
    died = stays.death_gap <= 365
    followup_days = np.ceil(stays.death_gap).where(died, 365)
    result = mortality_hazard_ratios(spark, folder).toPandas().set_index("term")
    coefficients = np.log(result.hazard_ratio)
    hazard = np.exp(features @ coefficients)
    gradient = -coefficients
    for stay_idx in stays.index[died]:
        at_risk = followup_days >= followup_days[stay_idx]
        gradient = (
            gradient
            + features.loc[stay_idx]
            - hazard[at_risk] @ features[at_risk] / hazard[at_risk].sum()
        )
    assert gradient.abs().max() < 1e-7
    assert set(zip(result.stay_count, result.death_count)) == {(len(stays), died.sum())}


def test_newton_backtracks_on_overshoot():
    def objective(point):
        distance = math.hypot(1, point[0] - 5)
        return -distance, (5 - point) / distance, np.array([[distance**-3]])

    assert maximize(objective, np.zeros(1)) == pytest.approx([5])


def test_raking_matches_row_level_reference(spark, folder):
    stays = run_sql(STAYS_SQL, folder).to_pylist()
    clean_stays = [stay | {"weight": 1.0} for stay in stays if stay["is_clean"]]
    for factor in FACTORS * 20:
        target_totals = Counter(stay[factor] for stay in stays)
        weighted_totals = Counter()
        for stay in clean_stays:
            weighted_totals[stay[factor]] += stay["weight"]
        for stay in clean_stays:
            stay["weight"] *= (
                target_totals[stay[factor]] / weighted_totals[stay[factor]]
            )
    weights = dict(
        collect_sorted_rows(
            reweight_clean_stays(spark, folder), "hadm_id", "stay_weight"
        )
    )
    assert weights == pytest.approx(
        {stay["hadm_id"]: stay["weight"] for stay in clean_stays}
    )


def test_raking_treats_null_as_level_and_skips_unsampled_levels(spark):
    population_df = create_df_from_columns(
        spark,
        kind=["a", "a", "b", None, None, "unsampled", "b"],
        size=[1, 2, 1, 2, 1, 1, 1],
        is_sampled=[True, True, True, True, False, False, False],
    )
    # Raking on kind gives weights 1, 1, 2 and 2. Size 1 then totals 3 (target 5) and size 2 totals 3 (target 2).
    raked_df = rake(population_df, "is_sampled", ["kind", "size"], sweeps=1)
    weights = {
        (kind, size): weight for kind, size, _, weight in collect_sorted_rows(raked_df)
    }
    assert weights == pytest.approx(
        {("a", 1): 5 / 3, ("a", 2): 2 / 3, ("b", 1): 10 / 3, (None, 2): 4 / 3}
    )


def test_warns_when_fit_does_not_converge(spark, messy_dir, caplog):
    df = spark.range(200).selectExpr(
        "int(id % 2) AS fold", "int(id % 7 + id / 50 > 5) AS label", "id / 50 AS x"
    )
    with caplog.at_level(logging.WARNING):
        cross_fit_logistic(
            vectorize(df, ["fold", "label"], ["x"], ["array('tag')"]),
            "label",
            1.0,
            max_iterations=1,
        )
        ecg_phenotype_clusters(spark, messy_dir, max_iterations=1)
    assert (
        "for fold 0 has not converged" in caplog.text
        and "clusters have not converged" in caplog.text
    )


def test_patient_history_excludes_future_icu_stays_of_prior_admissions(spark):
    admissions = [
        {
            "hadm_id": 1,
            "subject_id": 1,
            "admittime": make_timestamp("01-01"),
            "dischtime": make_timestamp("01-30"),
        },
        {
            "hadm_id": 2,
            "subject_id": 1,
            "admittime": make_timestamp("01-02"),
            "dischtime": make_timestamp("01-05"),
        },
        {
            "hadm_id": 3,
            "subject_id": 1,
            "admittime": make_timestamp("02-01"),
            "dischtime": make_timestamp("02-02"),
        },
        {
            "hadm_id": 4,
            "subject_id": 1,
            "admittime": make_timestamp("01-02").replace(year=2151),
        },
    ]

    def collect_history(*icu_intimes) -> list[tuple]:
        icustays = [{"hadm_id": 1, "intime": intime} for intime in icu_intimes]
        tables = {"admissions": admissions, "patients": [], "icustays": icustays}
        sources = Sources.from_frames(
            spark, **{name: frame(spark, name, rows) for name, rows in tables.items()}
        )
        return collect_sorted_rows(with_patient_history(sources["admissions"], sources))

    baseline = collect_history()
    assert [
        old == new
        for old, new in zip(baseline, collect_history(make_timestamp("01-20")))
    ] == [True, True, False, True]
    assert collect_history(None) == baseline


def test_area_under_roc_counts_ties_as_half(spark, small_slices):
    rng = np.random.default_rng(1)
    predictions = pd.DataFrame(
        {"part": rng.integers(2, size=300), "label": rng.integers(2, size=300)}
    )
    predictions["score"] = predictions.label * 5 + rng.integers(30, size=300)
    result_df = area_under_roc(
        create_df_from_columns(spark, **predictions.to_dict("list")),
        ["part"],
        "label",
        "score",
    )
    expected = {
        part: auc(group.label, group.score)
        for part, group in predictions.groupby("part")
    }
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("model", "label", "is_scored", "least_auc"),
    [
        (mortality_risk_model, "mortality_30d", "is_clean and survived", 0.68),
        (readmission_risk_model, "readmission_30d_hosp", "is_clean and survived", 0.62),
        (
            early_mortality_model,
            "died",
            "(dischtime - admittime).dt.total_seconds() > 86400",
            0.65,
        ),
    ],
)
def test_risk_models_meet_min_auc_on_held_out_stays(
    spark, large_dir, caplog, model, label, is_scored, least_auc
):
    with caplog.at_level(logging.INFO, "wardlink"):
        predictions = model(spark, large_dir).toPandas()
    assert sorted(predictions.hadm_id) == sorted(
        load_stays(large_dir).query(is_scored).hadm_id
    )
    assert (predictions.fold == predictions.subject_id % 2).all()
    assert predictions.risk.between(0, 1).all()
    assert auc(predictions[label], predictions.risk) >= least_auc
    assert predictions.risk.mean() == pytest.approx(predictions[label].mean(), rel=0.2)
    assert caplog.text.count("area under the ROC curve") == 2


def test_early_mortality_model_ignores_in_fold_labels_and_data_after_first_day(
    spark, messy_dir, tmp_path
):
    tables = generate_edge_case_tables()
    for stay in tables["admissions"]:
        if stay["subject_id"] % 2 == 0:
            stay.update(hospital_expire_flag=1, deathtime=make_timestamp("06-01"))
    for stay in tables["admissions"]:
        ids = {"subject_id": stay["subject_id"], "hadm_id": stay["hadm_id"]}
        tables["notes"].append(
            {**ids, "note_file": "discharge", "charttime": stay["admittime"]}
        )
        tables["notes"].append(
            {**ids, "note_file": "radiology", "charttime": make_timestamp("12-01")}
        )
    baseline_df, modified_df = (
        early_mortality_model(spark, data_dir)
        for data_dir in (messy_dir, write_tables(tmp_path, tables))
    )
    baseline_risks = dict(
        collect_sorted_rows(baseline_df.where("fold = 0"), "hadm_id", "risk")
    )
    assert dict(
        collect_sorted_rows(modified_df.where("fold = 0"), "hadm_id", "risk")
    ) == pytest.approx(baseline_risks, abs=1e-6)
    assert collect_sorted_rows(
        modified_df.where("fold = 1").select("risk").distinct()
    ) == [(1.0,)]


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.35), ("sf0.1", 0.55)]
)
def test_note_class_model_meets_min_accuracy(spark, data_root, scale, least_accuracy):
    predictions = note_class_model(spark, str(data_root / scale)).toPandas()
    assert predictions.hadm_id.is_unique
    assert (
        predictions.predicted_class == predictions.main_class
    ).mean() >= least_accuracy


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.75), ("sf0.1", 0.88)])
def test_report_finding_model_meets_min_auc(spark, data_root, scale, least_auc):
    predictions = report_finding_model(spark, str(data_root / scale)).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert predictions.is_present.isna().any()
    aucs = [
        auc(group.is_present, group.probability)
        for _, group in predictions.groupby("finding")
    ]
    assert len(aucs) == 3
    assert min(aucs) >= least_auc


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_ecg_clusters_converge_with_low_inertia(spark, data_root, scale):
    ecgs = (
        ecg_phenotype_clusters(spark, str(data_root / scale))
        .toPandas()
        .sort_values("study_id")
    )
    points = ecgs.drop(columns=["study_id", "cluster_no"])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(ecgs.cluster_no).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(ecgs.cluster_no.unique()) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == ecgs.cluster_no).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(ecgs)), ecgs.cluster_no].sum()
        <= 0.5 * points.size
    )


def test_matching_selects_nearest_controls_within_stratum_and_caliper(spark):
    rows = [
        ("a", 0.0, 1, 10.0),
        ("a", 0.0, 1, 20.0),
        ("a", 0.1, 0, 1.0),
        ("a", 0.1, 0, 3.0),
        ("a", -0.2, 0, 50.0),
        ("a", 9.0, 1, 99.0),
        ("b", 0.1, 1, 30.0),
        ("b", 0.0, 0, 8.0),
        ("c", 0.1, 1, 77.0),
    ]
    scored_df = create_df_from_columns(
        spark, **dict(zip(("stratum", "score", "treated", "cost"), zip(*rows)))
    )
    result_df = compare_matched(scored_df, {"cost": "outcome"})
    assert collect_sorted_rows(
        result_df, "treated_stays", "matched_stays", "treated_mean", "control_mean"
    ) == [(5, 3, 20.0, 4.0)]


def test_echo_matching_balances_covariates(spark, large_dir):
    result = echo_matched_comparison(spark, large_dir).toPandas()
    covariates = result[result.role == "covariate"]
    assert (result.matched_stays > 0.95 * result.treated_stays).all()
    assert covariates.standardized_before.abs().max() > 0.3
    assert covariates.standardized_after.abs().max() < 0.1


MODELS = (
    adjusted_odds_ratios,
    mortality_hazard_ratios,
    reweight_clean_stays,
    mortality_risk_model,
    readmission_risk_model,
    early_mortality_model,
    note_class_model,
    report_finding_model,
    ecg_phenotype_clusters,
    echo_matched_comparison,
)


def run_all_models(spark, data_dir: str) -> dict:
    return dict(
        zip(
            MODELS,
            map_concurrently(
                spark, lambda model: collect_sorted_rows(model(spark, data_dir)), MODELS
            ),
        )
    )


def test_models_on_empty_tables(spark, tmp_path):
    default_hazard_ratios = {
        mortality_hazard_ratios: [("age_decades", 1.0, 0, 0), ("icu", 1.0, 0, 0)]
    }
    assert (
        run_all_models(spark, write_tables(tmp_path, {}))
        == dict.fromkeys(MODELS, []) | default_hazard_ratios
    )


def test_models_fall_back_to_defaults_with_insufficient_training_data(spark, tmp_path):
    stay = {"subject_id": 1, "hadm_id": 1}
    study = {"subject_id": 1, "study_id": 1}
    measures = dict.fromkeys(
        ("rr_interval", "qrs_onset", "qrs_end", "t_end", "qrs_axis"), 100
    )
    tables = {
        "patients": [{"subject_id": 1, "anchor_age": 50}],
        "admissions": [
            {
                **stay,
                "admittime": make_timestamp("01-01"),
                "dischtime": make_timestamp("01-05"),
            }
        ],
        "diagnoses": [{**stay, "seq_num": 1, "icd_code": "410", "icd_version": 9}],
        "disease_classes": generate_edge_case_tables()["disease_classes"],
        "notes": [{**stay, "note_file": "discharge", "text": ""}],
        "cxr_studies": [{**study, "report_file": b"?"}],
        "ecg_measurements": [{**study, **measures}],
    }
    results = run_all_models(spark, write_tables(tmp_path, tables))
    assert results[adjusted_odds_ratios] == []
    assert results[mortality_hazard_ratios] == [
        (term, 1.0, 1, 0) for term in ("age_decades", "class:A", "icu")
    ]
    assert results[reweight_clean_stays] == [(1, "A", None, 0, 1.0)]
    for model in (mortality_risk_model, readmission_risk_model, early_mortality_model):
        assert results[model] == [(1, 1, 1, 0, 0.5)]
    assert results[note_class_model] == [(1, 1, 1, "A", None)]
    assert {row[2:] for row in results[report_finding_model]} == {(1, None, 0.5)}
    assert results[ecg_phenotype_clusters] == [(1, 100, 0, 0, 100, 0)]
    assert {row[2:4] for row in results[echo_matched_comparison]} == {(0, 0)}


def test_notes_without_tokens_get_training_fold_majority_class(spark, tmp_path):
    tables = generate_edge_case_tables()
    for note in tables["notes"]:
        note["text"] = "..."
    predictions = note_class_model(spark, write_tables(tmp_path, tables)).toPandas()
    for fold, group in predictions.groupby("fold"):
        assert set(group.predicted_class) == set(
            predictions[predictions.fold != fold].main_class.mode()
        )
