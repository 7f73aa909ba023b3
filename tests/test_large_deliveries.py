"""Tests for the storage and shuffle costs of processing a data delivery. All rows are synthetic."""

from tests.comparison import count_shuffled_rows
from tests.test_build import write_raw_inputs
from tests.ward import generate_edge_case_tables, collect_sorted_rows
from wardlink.operators.intervals import StayIndex
from wardlink.sources.delivery import open_delivery
from wardlink.sources.tables import write_table


def test_parsed_and_saved_tables_use_zstd_compression(spark, tmp_path):
    write_raw_inputs(tmp_path, generate_edge_case_tables())
    notes_df = open_delivery(spark, str(tmp_path))["notes"]
    files = [*notes_df.inputFiles(), *write_table(notes_df, None, "notes").inputFiles()]
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_image_path_join_is_not_recomputed_after_ingestion(
    spark, tmp_path, no_broadcast
):
    write_raw_inputs(tmp_path, generate_edge_case_tables())
    images_df = open_delivery(spark, str(tmp_path))["cxr_images"]
    assert count_shuffled_rows(images_df, "dicom_id") == 0 and images_df.count() == len(
        generate_edge_case_tables()["cxr_images"]
    )


def test_events_far_from_any_stay_are_filtered_before_shuffle(spark, no_broadcast):
    day_expr = "TIMESTAMP_NTZ '2150-01-01'"
    stay_exprs = (
        "id AS hadm_id",
        "id AS subject_id",
        f"{day_expr} AS admittime",
        f"{day_expr} AS dischtime",
    )
    index = StayIndex.of(spark.range(1_000).selectExpr(*stay_exprs))
    events_df = spark.range(10_000).selectExpr(
        "id DIV 10 AS subject_id",
        f"{day_expr} + id % 10 * INTERVAL 30 DAYS AS time",
        "id AS reading",
    )
    matched_df = index.every_containing(events_df, "time")
    assert count_shuffled_rows(matched_df, "reading") < 1_100
    assert sorted(collect_sorted_rows(matched_df, "hadm_id", "reading")) == [
        (i, 10 * i) for i in range(1_000)
    ]
    int_key_events_df = events_df.withColumn(
        "subject_id", events_df.subject_id.cast("int")
    )
    assert index.every_containing(int_key_events_df, "time").count() == 1_000
