"""Test that each job expressible in SQL matches its SQL definition on standard, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.ward import write_tables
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
from wardlink.definitions import load_sql_definition
from wardlink.operators.skew import HOT_ROWS_SETTING
from wardlink.plans import (
    build,
    codebook,
    cohort_tables,
    datasets,
    extracts,
    modality_tables,
    single_stage,
)
from wardlink.quality import label_audit, link_audits, rule_audit, validation
from wardlink.sources.scratch import materialize

JOBS = [
    build.multimodal_cohort,
    build.multimodal_cohort_sample,
    build.clean_dataset_partial,
    single_stage.outcome_labels,
    single_stage.disease_cohort,
    single_stage.link_notes,
    single_stage.link_cxr,
    single_stage.link_ecg,
    single_stage.link_echo,
    single_stage.clean_cohort,
    cohort_tables.admission_outcomes,
    cohort_tables.first_icu_stay,
    cohort_tables.next_admission,
    cohort_tables.expand_range_rules,
    cohort_tables.classify_codes,
    cohort_tables.cohort_windows,
    cohort_tables.event_times,
    cohort_tables.link_events,
    modality_tables.matched_note_content,
    modality_tables.matched_cxr_reports,
    modality_tables.matched_cxr_metadata,
    modality_tables.matched_ecg_measurements,
    modality_tables.matched_ecg_details,
    modality_tables.matched_echo_details,
    modality_tables.rollup_notes,
    modality_tables.rollup_cxr,
    modality_tables.rollup_ecg,
    modality_tables.rollup_echo,
    codebook.dataset_codebook,
    datasets.clean_dataset,
    datasets.admission_dataset,
    datasets.write_list_columns,
    extracts.patient_timeline,
    extracts.media_manifest,
    extracts.sample_subjects,
    attrition.cohort_funnel,
    attrition.retention_rate,
    attrition.modality_match_stats,
    characteristics.cohort_characteristics,
    outcomes.outcome_rates_by_class,
    outcomes.outcome_horizons,
    outcomes.length_of_stay_by_class,
    outcomes.readmission_survival,
    pathways.prior_admissions,
    pathways.readmission_transitions,
    pathways.readmission_chains,
    pathways.care_episodes,
    coverage.modality_overlap,
    coverage.modality_coverage_by_class,
    coverage.early_window_counts,
    coverage.window_margin_sensitivity,
    ecg.ecg_interval_summary,
    ecg.ecg_statement_frequency,
    imaging.cxr_finding_prevalence,
    imaging.cxr_finding_changes,
    imaging.nearest_ecg_to_imaging,
    classes.top_codes_per_class,
    comorbidity.class_cooccurrence,
    comorbidity.comorbidity_groups,
    comorbidity.comorbidity_centrality,
    outcome_scan.comorbidity_outcome_scan,
    followup.patient_followup,
    progression.disease_progression,
    stay_days.stay_day_panel,
    validation.validate_sources,
    link_audits.quarantine_unlinked_events,
    link_audits.note_assignment_audit,
    link_audits.note_link_resolution,
    rule_audit.taxonomy_rule_audit,
    rule_audit.near_miss_codes,
    label_audit.label_edge_cases,
]

# Force the large-scale code paths when running jobs on the edge-case tables.
_LARGE_SCALE_CONFIG = {
    HOT_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian product, nested loop join or Python UDF, and return `df`."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan
    return df


@pytest.fixture(scope="module", autouse=True)
def guarded_writes(spark):
    """Patch `DataFrame.write` to check the plan of every intermediate or published table a job writes."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: get_writer(assert_scalable_plan(df)))
        )
        yield


def test_plan_check_applies_to_materialized_tables(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module", params=["given", "messy", "empty"])
def runs(request, spark, data_root, messy_dir, tmp_path_factory):
    """Run the selected jobs concurrently on one dataset, yielding its directory and a future for each job."""
    data_dirs = {"given": str(data_root / "sf0.01"), "messy": messy_dir}
    data_dir = data_dirs.get(request.param) or write_tables(
        tmp_path_factory.mktemp("empty"), {}
    )
    conf_overrides = _LARGE_SCALE_CONFIG if request.param == "messy" else {}
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    test_params = (
        item.callspec.params for item in module_tests if "job" in item.fixturenames
    )
    selected_jobs = [
        params["job"] for params in test_params if params["runs"] == request.param
    ]

    def run_job(job):
        return assert_scalable_plan(job(spark, data_dir)).toArrow()

    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    with ThreadPoolExecutor(4) as pool:
        futures: dict[object, Future] = {
            job: submit(spark, pool, run_job, job) for job in selected_jobs
        }
        yield data_dir, futures
        pool.shutdown(cancel_futures=True)
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(runs, job):
    data_dir, futures = runs
    assert_same_table(
        futures[job].result(), run_sql(load_sql_definition(job.__name__), data_dir)
    )
