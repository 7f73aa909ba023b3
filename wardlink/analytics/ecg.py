"""Summaries of ECG measurements and machine statements for cohort stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.measures import (
    HEART_RATE,
    PR_INTERVAL,
    QRS_WIDTH,
    QTC_INTERVAL,
    valid_measure_or_null,
)
from wardlink.functions.text import normalize_statement
from wardlink.operators.cohort import index_cohort
from wardlink.operators.ecg import match_ecgs
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import ECG_MEASURES, ECG_STATEMENTS
from wardlink.sources.scratch import materialize

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The rank error of percentile_approx is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 2_000


def ecg_interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate, PR and QRS intervals and maximum QTc for each cohort stay with an ECG."""
    sources = open_sources(spark, data_dir)
    sort_key = "if(heart_rate IS NULL, NULL, struct(ecg_time, study_id))"
    return (
        match_ecgs(sources["ecg_measurements"], index_cohort(sources))
        .selectExpr(
            "hadm_id",
            "study_id",
            "ecg_time",
            f"{HEART_RATE} AS heart_rate",
            f"{PR_INTERVAL} AS pr",
            f"{QRS_WIDTH} AS qrs",
            f"{QTC_INTERVAL} AS qtc",
        )
        .distinct()
        .groupBy("hadm_id")
        .agg(
            F.expr("count(*) AS ecg_studies"),
            F.expr("avg(heart_rate) AS mean_heart_rate"),
            F.expr(f"min_by(heart_rate, {sort_key}) AS first_heart_rate"),
            F.expr(f"max_by(heart_rate, {sort_key}) AS last_heart_rate"),
            F.expr("avg(pr) AS mean_pr_ms"),
            F.expr("avg(qrs) AS mean_qrs_ms"),
            F.expr("max(qtc) AS max_qtc_ms"),
        )
    )


def ecg_statement_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ECGs and stays with each machine statement, per main class."""
    sources = open_sources(spark, data_dir)
    linked_ecgs = match_ecgs(
        sources["ecg_measurements"],
        index_cohort(sources, ["main_class"]),
        ["main_class"],
    )
    # Add an empty sentinel statement to every ECG; its count gives the total ECGs per class.
    statements_expr = f"array_compact(array('', {', '.join(ECG_STATEMENTS)}))"
    counts = materialize(
        linked_ecgs.selectExpr(
            "main_class", "hadm_id", "study_id", f"explode({statements_expr}) AS line"
        )
        .groupBy(
            "main_class", F.expr(f"{normalize_statement('line')} AS statement_text")
        )
        .agg(
            F.expr("count(DISTINCT study_id) AS study_count"),
            F.expr("count(DISTINCT hadm_id) AS stay_count"),
        )
    )
    totals = counts.filter("statement_text = ''").selectExpr(
        "main_class", "study_count AS total"
    )
    return (
        counts.filter("statement_text <> ''")
        .join(totals, "main_class")
        .selectExpr(*counts.columns, "study_count / total AS share")
    )


def approx_ecg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the nine ECG measures per main class using mergeable sketches."""
    sources = open_sources(spark, data_dir)
    linked_ecgs = match_ecgs(
        sources["ecg_measurements"],
        index_cohort(sources, ["main_class"]),
        ["main_class"],
    )
    stack_args = ", ".join(
        f"'{name}', {valid_measure_or_null(name)}" for name in ECG_MEASURES
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    return (
        linked_ecgs.selectExpr(
            "main_class",
            f"stack({len(ECG_MEASURES)}, {stack_args}) AS (measure_name, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("main_class", "measure_name")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {_QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )
