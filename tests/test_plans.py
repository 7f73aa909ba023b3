"""Test column pruning, predicate pushdown and shuffles in physical plans."""

import re

import pytest

from wardlink.analytics.attrition import cohort_funnel
from wardlink.analytics.pathways import readmission_chains
from wardlink.operators.cohort import cohort_diagnoses
from wardlink.operators.sampling import PatientSample
from wardlink.plans.cohort_tables import link_events
from wardlink.plans.datasets import admission_dataset
from wardlink.plans.modality_tables import (
    matched_ecg_details,
    matched_echo_details,
    matched_note_content,
)
from wardlink.sources.tables import Sources


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, messy_dir, plan_of, written):
    """Return a function that lists the plans of a job's materialized tables, followed by the plan of its result."""

    def explain(job) -> list[str]:
        result_df = job(spark, messy_dir)
        return [*map(plan_of, written), plan_of(result_df)]

    return explain


def count_text_shuffles(plan: str) -> int:
    return sum(
        "text#" in columns for columns in re.findall(r"\) Exchange\nInput .*", plan)
    )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_diagnosis_classification_does_not_shuffle(
    spark, messy_dir, plan_of, no_broadcast
):
    tables = Sources.from_parquet(spark, messy_dir).require(
        "diagnoses", "disease_classes"
    )
    assert "hashpartitioning" not in plan_of(cohort_diagnoses(*tables))


def test_link_events_prunes_content_columns_with_salted_keys(
    spark, messy_dir, plan_of, no_broadcast, small_slices
):
    plan = plan_of(link_events(spark, messy_dir))
    assert "_salt" in plan
    assert not get_scanned_columns(plan) & {
        "text",
        "report_0",
        "image_path",
        "note_links",
    }


def test_note_text_is_shuffled_once(
    spark, messy_dir, plan_of, no_broadcast, small_slices
):
    assert count_text_shuffles(plan_of(matched_note_content(spark, messy_dir))) == 1


@pytest.mark.parametrize("job", [matched_ecg_details, matched_echo_details])
def test_referenced_notes_are_filtered_by_id_and_assigned_without_text(
    all_plans_of, no_broadcast, job
):
    *upstream_plans, assignment_plan, bloom_plan, result_plan = all_plans_of(job)
    assert "LeftSemi" in assignment_plan and "_claimed" in assignment_plan
    assert not any(
        "text" in get_scanned_columns(plan)
        for plan in (*upstream_plans, assignment_plan, bloom_plan)
    )
    assert "_claimed" not in result_plan and result_plan.count("text:string") == 1


def test_cohort_funnel_does_not_materialize_events(all_plans_of):
    *materialized_plans, _ = all_plans_of(cohort_funnel)
    assert not any(
        get_scanned_columns(plan) & {"ecg_time", "study_date", "charttime"}
        for plan in materialized_plans
    )


def test_admission_dataset_counts_without_collecting_lists(spark, messy_dir, plan_of):
    plan = plan_of(admission_dataset(spark, messy_dir))
    assert "collect_" not in plan and "inline" not in plan and "RightOuter" not in plan
    assert "text" not in get_scanned_columns(plan)


def test_successive_scans_share_one_shuffle(spark, messy_dir, plan_of):
    assert plan_of(readmission_chains(spark, messy_dir)).count("hashpartitioning") == 1


def test_patient_sample_filter_is_pushed_down(spark, messy_dir, plan_of):
    sources = Sources.from_parquet(spark, messy_dir)
    sample = PatientSample(sources["admissions"], size=3)
    assert "LessThanOrEqual(subject_id,3)" in plan_of(sample.restrict(sources["notes"]))
