"""Audits of taxonomy rule usage and of diagnosis codes that narrowly miss a rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.text import strip_whitespace
from wardlink.operators.taxonomy import Taxonomy
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import CODE_KEY

_RULE_KEY = ["line_no", "icd_version", "piece_no"]


def taxonomy_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rule, the diagnoses it matches, those it matches first, and its first matches outside the cohort.

    Each window partition holds one code's matching rules, so its size is bounded by the class list.
    """
    diagnoses, classes = open_sources(spark, data_dir).require(
        "diagnoses", "disease_classes"
    )
    taxonomy = Taxonomy(classes)
    partition_by_code = "PARTITION BY icd_code, icd_version"
    rule_usage = (
        taxonomy.matches(diagnoses.groupBy("icd_code", "icd_version").count())
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by_code}, tier ORDER BY line_no, piece_no) = 1 AS wins",
            f"bool_or(tier = 'coarse') OVER ({partition_by_code}) AS in_cohort",
        )
        .groupBy(_RULE_KEY)
        .agg(
            F.expr("sum(count) AS matched_rows"),
            F.expr("sum(count) FILTER (WHERE wins) AS won_rows"),
            F.expr(
                "sum(count) FILTER (WHERE wins AND NOT in_cohort) AS outside_cohort_rows"
            ),
        )
    )
    status = """CASE WHEN matched_rows = 0 THEN 'unused'
                     WHEN won_rows = 0 THEN 'hidden'
                     WHEN won_rows < matched_rows THEN 'partly_hidden'
                     ELSE 'active' END"""
    return (
        taxonomy.rules.drop("range_min", "range_max")
        .join(rule_usage, _RULE_KEY, "left")
        .fillna(0, ["matched_rows", "won_rows", "outside_cohort_rows"])
        .selectExpr("*", f"{status} AS rule_status")
    )


def near_miss_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes excluded from the cohort only because of surrounding whitespace or their ICD version.

    Returns one row per raw code and per version under which its trimmed form has a coarse class.
    Codes with an exact match in the ICD dictionary are assumed correct and omitted.
    """
    sources = open_sources(spark, data_dir)
    diagnoses, classes, titles = sources.require(
        "diagnoses", "disease_classes", "icd_titles"
    )
    taxonomy = Taxonomy(classes)
    code_counts = diagnoses.groupBy("icd_code", "icd_version").agg(
        F.expr("count(*) AS diagnosis_rows"),
        F.expr("count(DISTINCT hadm_id) AS admission_count"),
    )
    candidates = (
        taxonomy.classify(code_counts.join(titles, CODE_KEY, "left_anti"))
        .filter("cvd_coarse_category IS NULL")
        .selectExpr(
            "icd_code AS written_code",
            "icd_version AS written_version",
            f"{strip_whitespace('icd_code')} AS icd_code",
            "explode(array(9L, 10L)) AS icd_version",
            "diagnosis_rows",
            "admission_count",
        )
    )
    return taxonomy.classify(candidates, {"coarse": "missed_class"}).filter(
        "missed_class IS NOT NULL"
    )
