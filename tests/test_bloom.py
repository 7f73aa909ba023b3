"""Test that Bloom filters drop unreferenced text before it is shuffled. All notes are synthetic."""

import pytest

from tests.comparison import find_executed_plan_nodes, count_shuffled_rows
from tests.ward import CLASSES, make_timestamp, collect_sorted_rows, write_tables
from wardlink.operators.bloom import MAX_BYTES_SETTING, BloomFilter, prefilter_by_keys
from wardlink.plans import modality_tables
from wardlink.plans.folder import BuildFolder
from wardlink.plans.stages import (
    COHORT,
    ECG,
    ECHO,
    NOTE,
    StageContext,
    build_labelled_cohort,
)
from wardlink.sources.tables import Sources

NOTES, LINKED, NAMED = 20_000, 10_000, 40


@pytest.fixture(scope="module")
def ward_dir(tmp_path_factory):
    """Write tables for one patient: half of the notes link to the stay, and studies reference a few of those."""
    stay = {"subject_id": 1, "hadm_id": 1}
    study_time = "2150-01-02 00:00:00"
    studies = [
        {"subject_id": 1, "study_id": i, "note_id": f"n{i * 250}"} for i in range(NAMED)
    ]
    notes = [
        {
            "subject_id": 1,
            "hadm_id": 1 if i < LINKED else i,
            "note_id": f"n{i}",
            "text": f"t{i}",
        }
        for i in range(NOTES)
    ]
    tables = {
        "admissions": [
            {
                **stay,
                "admittime": make_timestamp("01-01"),
                "dischtime": make_timestamp("01-09"),
            }
        ],
        "diagnoses": [{**stay, "seq_num": 1, "icd_code": "I21", "icd_version": 10}],
        "disease_classes": CLASSES,
        "notes": notes,
        "ecg_measurements": [
            {**study, "ecg_time": study_time, "note_links": [study]}
            for study in studies
        ],
        "echo_studies": [{**study, "study_datetime": study_time} for study in studies],
    }
    return write_tables(tmp_path_factory.mktemp("ward"), tables)


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, no_broadcast
):
    df = spark.range(400_000).selectExpr(
        "if(id % 1000 = 1, NULL, 'n' || id) AS key", "id % 7 AS part", "id"
    )
    filtered_df = prefilter_by_keys(
        df, df.filter("id % 4 = 0 OR key IS NULL").select("key", "part")
    )
    retained_ids = [row.id for row in filtered_df.collect()]
    assert (
        sum(row_id % 4 == 0 for row_id in retained_ids) == 100_000
        and len(retained_ids) < 101_000
    )
    assert not find_executed_plan_nodes(filtered_df, "Exchange")
    assert prefilter_by_keys(df, df.filter("false").select("key")).isEmpty()


def test_bloom_filter_respects_max_bytes(spark):
    keys_df = spark.range(50_000)
    spark.conf.set(MAX_BYTES_SETTING, "1024")
    try:
        saturated_filter = BloomFilter.of(keys_df)
    finally:
        spark.conf.unset(MAX_BYTES_SETTING)
    assert collect_sorted_rows(
        saturated_filter.pages.selectExpr("8 * sum(size(_words))")
    ) == [(1024,)]
    assert saturated_filter.sift(keys_df).count() == 50_000


@pytest.mark.parametrize("after_note_stage", [True, False])
@pytest.mark.parametrize("stage", [ECG, ECHO], ids=lambda stage: stage.name)
def test_stage_shuffles_only_referenced_text(
    spark, ward_dir, no_broadcast, stage, after_note_stage
):
    context = StageContext(Sources.from_parquet(spark, ward_dir), BuildFolder(spark))
    COHORT.save_cohort(context, build_labelled_cohort(context.sources))
    for required_stage in [NOTE] * after_note_stage + [stage]:
        required_stage.save(context)
    details_df = stage.publication(context).tables[f"{stage.name}_details"]
    assert NAMED <= count_shuffled_rows(details_df, "text") <= 4 * NAMED
    assert dict(
        collect_sorted_rows(details_df, "study_id", f"{stage.name}_note_text")
    ) == {n: f"t{n * 250}" for n in range(NAMED)}


@pytest.mark.parametrize(
    "job", [modality_tables.matched_ecg_details, modality_tables.matched_echo_details]
)
def test_standalone_detail_job_shuffles_only_referenced_text(
    spark, ward_dir, no_broadcast, job
):
    assert NAMED <= count_shuffled_rows(job(spark, ward_dir), "text") <= 4 * NAMED


def test_notes_without_a_stay_are_not_shuffled(spark, ward_dir, no_broadcast):
    content_df = modality_tables.matched_note_content(spark, ward_dir)
    assert (
        LINKED
        == content_df.count()
        <= count_shuffled_rows(content_df, "text")
        < 1.01 * LINKED
    )


def test_prefilter_does_not_shuffle_text_when_key_count_is_underestimated(
    spark, broadcast_limit
):
    broadcast_limit("8k")
    df = spark.range(100_000).selectExpr("'n' || id AS key", "'t' || id AS text")
    exploded_df = spark.range(20).selectExpr("id", "explode(sequence(0, 499)) AS place")
    filtered_df = prefilter_by_keys(
        df, exploded_df.selectExpr("'n' || (500 * id + place) AS key")
    )
    assert count_shuffled_rows(filtered_df, "text") == 0
    assert (
        10_000
        == filtered_df.filter("int(substr(key, 2)) < 10000").count()
        <= filtered_df.count()
        < 11_000
    )


def test_include_and_exclude_filters_are_complementary(spark):
    df = spark.range(5_000).selectExpr("if(id % 10 = 1, NULL, id) AS key", "id")
    even_filter = BloomFilter.of(df.filter("id % 2 = 0 OR key IS NULL").select("key"))
    assert collect_sorted_rows(
        even_filter.sift(df).union(even_filter.sift_out(df))
    ) == collect_sorted_rows(df)
    assert (
        even_filter.sift_out(df).filter("key % 2 = 0").isEmpty()
        and even_filter.sift(df).filter("key IS NULL").isEmpty()
    )
