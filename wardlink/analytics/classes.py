"""Composition and size of the disease classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import clean_code
from wardlink.operators.cohort import cohort_diagnoses
from wardlink.sources.inputs import open_sources

# A HyperLogLog sketch with 2^16 registers has a standard error of 0.4%.
_HLL_PRECISION_BITS = 16


def top_codes_per_class(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top ICD codes in each coarse class by admission count, with their titles."""
    diagnoses, classes, titles = open_sources(spark, data_dir).require(
        "diagnoses", "disease_classes", "icd_titles"
    )
    rank = """row_number() OVER (PARTITION BY cvd_coarse_category
                                 ORDER BY admission_count DESC, icd_version, clean_code)"""
    return (
        cohort_diagnoses(diagnoses, classes)
        .groupBy(
            "cvd_coarse_category",
            "icd_version",
            F.expr(f"{clean_code('icd_code')} AS clean_code"),
        )
        .agg(F.expr("count(DISTINCT hadm_id) AS admission_count"))
        .selectExpr("*", f"{rank} AS code_rank")
        .filter(f"code_rank <= {top}")
        .join(
            titles.withColumnRenamed("icd_code", "clean_code"),
            ["clean_code", "icd_version"],
            "left",
        )
        .select(
            "cvd_coarse_category",
            "code_rank",
            "icd_version",
            "clean_code",
            "long_title",
            "admission_count",
        )
    )


def approx_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and admissions per class and overall in one pass, for study sizing.

    Builds HyperLogLog sketches once per (coarse, fine) class pair, then merges them for each tier.
    """
    tables = open_sources(spark, data_dir).require("diagnoses", "disease_classes")
    sketches = (
        cohort_diagnoses(*tables)
        .groupBy("cvd_coarse_category", "cvd_fine_category")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(subject_id, {_HLL_PRECISION_BITS}) AS patients"),
            F.expr(f"hll_sketch_agg(hadm_id, {_HLL_PRECISION_BITS}) AS admissions"),
        )
    )
    # A zero-count placeholder with null classes ensures the overall row exists even for an empty cohort.
    placeholder = spark.range(1, numPartitions=1).selectExpr("0 AS row_count")
    tiers_expr = "stack(3, 'coarse', cvd_coarse_category, 'fine', cvd_fine_category, 'all', 'all')"
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", f"{tiers_expr} AS (tier, class_code)")
        .filter("class_code IS NOT NULL")
        .groupBy("tier", "class_code")
        .agg(
            F.expr("sum(row_count) AS diagnosis_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(patients, true)) AS approx_patients"
            ),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(admissions, true)) AS approx_admissions"
            ),
        )
    )
