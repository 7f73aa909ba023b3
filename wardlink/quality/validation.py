"""Data quality checks to run on the source data before a build."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.events import union_events
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import CODE_KEY, STAY_KEY, STUDY_KEY
from wardlink.sources.tables import write_table

# Parent tables and the join keys by which other tables reference them.
_TABLE_KEYS = {
    "patients": ["subject_id"],
    "admissions": STAY_KEY,
    "icd_titles": CODE_KEY,
    "cxr_studies": STUDY_KEY,
    "echo_studies": STUDY_KEY,
}

# At this size, the frequent-items sketch's error is below 0.03% of the total row count.
_TRACKED_PATIENTS = 10_000


def validate_sources(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count orphaned foreign keys, duplicate keys and invalid timestamps per table, and write the report."""
    sources = open_sources(spark, data_dir)
    sources.require(
        *_TABLE_KEYS, "icustays", "diagnoses", "notes", "cxr_images", "echo_records"
    )

    def join_parents(
        table: str, *parents: str, extra_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        df = sources[table]
        for parent in parents:
            parent_df = sources[parent].selectExpr(
                *_TABLE_KEYS[parent], *extra_columns, f"true AS in_{parent}"
            )
            df = spread_join(
                df, parent_df, _TABLE_KEYS[parent], "left", like=sources[table]
            )
        return df

    reports = [
        _run_checks(
            "admissions",
            join_parents("admissions", "patients", extra_columns=("dod",)),
            bad_window="count_if(NOT coalesce(admittime <= dischtime, false))",
            no_patient="count_if(in_patients IS NULL)",
            after_death="count_if(CAST(dod AS date) < CAST(admittime AS date))",
            flag_conflict="count_if((hospital_expire_flag <=> 1) <> (deathtime IS NOT NULL))",
        ),
        _run_checks(
            "icustays",
            join_parents("icustays", "admissions"),
            no_admission="count_if(in_admissions IS NULL)",
        ),
        _run_checks(
            "diagnoses",
            join_parents("diagnoses", "icd_titles", "admissions"),
            no_admission="count_if(in_admissions IS NULL)",
            no_title="count_if(in_icd_titles IS NULL)",
            repeated_key="count(*) - count(DISTINCT hadm_id, seq_num)",
        ),
        _run_checks(
            "notes",
            sources["notes"],
            repeated_key="count(note_id) - count(DISTINCT note_id)",
        ),
        _run_checks(
            "cxr_images",
            join_parents("cxr_images", "cxr_studies"),
            no_study="count_if(in_cxr_studies IS NULL)",
        ),
        _run_checks(
            "echo_records",
            join_parents("echo_records", "echo_studies"),
            no_study="count_if(in_echo_studies IS NULL)",
        ),
    ]
    return write_table(
        reduce(DataFrame.unionByName, reports), output_root, "source_checks"
    )


def _run_checks(table: str, df: DataFrame, **checks: str) -> DataFrame:
    """Run all of a table's checks in a single pass and return one row per check."""
    map_entries = ", ".join(
        f"'{name}', {count_expr}" for name, count_expr in checks.items()
    )
    return (
        df.selectExpr("count(*) AS checked_rows", f"map({map_entries}) AS failures")
        .selectExpr("checked_rows", "explode(failures) AS (check_name, bad_rows)")
        .selectExpr(
            f"'{table}' AS table_name", "check_name", "checked_rows", "bad_rows"
        )
    )


def find_heavy_hitter_patients(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find patient ids, such as placeholders, that account for about `min_share` or more of a modality's rows.

    Only fixed-size sketches are shuffled, not per-patient counts. The threshold is 25% below
    `min_share`, well beyond the sketch's error, so no patient at or above `min_share` is missed.
    """
    threshold = 0.75 * min_share
    return (
        union_events(open_sources(spark, data_dir))
        .groupBy("modality")
        .agg(
            F.expr(
                f"approx_top_k(subject_id, {int(2 / threshold)}, {_TRACKED_PATIENTS}) AS heaviest"
            ),
            F.expr("count(*) AS total_rows"),
        )
        .selectExpr(
            "modality", "inline(heaviest) AS (subject_id, approx_rows)", "total_rows"
        )
        .filter(f"approx_rows >= {threshold} * total_rows")
    )
