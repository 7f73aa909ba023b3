"""Test that notes and studies bypass joins they do not need. All notes here are synthetic."""

import pytest

from tests.comparison import assert_same_rows, count_shuffled_rows
from tests.ward import collect_sorted_rows
from wardlink.operators.bloom import DEFAULT_MAX_BYTES, MAX_BYTES_SETTING
from wardlink.operators.intervals import StayIndex
from wardlink.operators.notes import assign_notes, with_note_text

DAY = "TIMESTAMP_NTZ '2150-01-01'"


@pytest.mark.parametrize(
    ("filter_bytes", "most_shuffled"), [(DEFAULT_MAX_BYTES, 3_100), (512, 8_000)]
)
def test_notes_with_consistent_charttime_and_hadm_id_are_not_shuffled(
    spark, no_broadcast, filter_bytes, most_shuffled
):
    stay_exprs = (
        "id AS hadm_id",
        "id AS subject_id",
        f"{DAY} AS admittime",
        f"{DAY} AS dischtime",
    )
    stay_index = StayIndex.of(spark.range(1_000).selectExpr(*stay_exprs))
    # Of each patient's ten notes, five have a hadm_id confirmed by charttime, two are reassigned,
    # one matches on hadm_id only and two are unmatched.
    notes_df = spark.range(10_000).selectExpr(
        "id AS note_id",
        "id DIV 10 AS subject_id",
        "CASE WHEN id % 10 IN (0, 1) THEN NULL WHEN id % 10 IN (2, 3) THEN -1 ELSE id DIV 10 END AS hadm_id",
        f"if(id % 10 IN (0, 2, 4), NULL, {DAY}) AS charttime",
        "'t' || id AS text",
    )
    spark.conf.set(MAX_BYTES_SETTING, str(filter_bytes))
    try:
        linked_df = assign_notes(notes_df, stay_index)
    finally:
        spark.conf.unset(MAX_BYTES_SETTING)
    assert (
        count_shuffled_rows(
            linked_df.filter("text IS NOT NULL AND note_id % 10 NOT IN (0, 2)"), "text"
        )
        <= most_shuffled
    )
    assert linked_df.filter("text = 't' || note_id").count() == 8_000
    assert_same_rows(
        linked_df.drop("text"), assign_notes(notes_df.drop("text"), stay_index)
    )


def test_studies_with_null_note_id_are_not_shuffled(spark, no_broadcast):
    notes_df = spark.range(5).selectExpr(
        "'n' || id AS note_id", f"{DAY} AS charttime", "'t' || id AS text"
    )
    studies_df = spark.range(1_000).selectExpr(
        "id AS study_id", "if(id < 10, 'n' || id, NULL) AS note_id"
    )
    enriched_df = with_note_text(studies_df, notes_df, "quote")
    assert count_shuffled_rows(enriched_df, "study_id") == 10
    assert dict(collect_sorted_rows(enriched_df, "study_id", "quote")) == {
        n: f"t{n}" if n < 5 else None for n in range(1_000)
    }
