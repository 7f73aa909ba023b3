"""Screening of non-cardiovascular diagnoses for excess adverse outcomes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import STEM_LENGTH, code_stem
from wardlink.operators.cohort import labelled_cohort_stays
from wardlink.operators.ordered import group_sum, min_after, ordered_groups, sum_before
from wardlink.operators.outcomes import LABEL_COLUMNS
from wardlink.operators.taxonomy import Taxonomy
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize

MIN_P_VALUE = 1e-300

_COMORBIDITY_KEYS = ("icd_version", "code_stem")


def comorbidity_outcome_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort stays and cases and run an exact test for each outcome and code stem with no coarse class.

    `p_value` is the probability of at least as many cases in an equally sized random sample of cohort stays
    (one-sided Fisher's exact test). `q_value` is its Benjamini-Hochberg adjustment across all stems for that outcome.
    """
    sources = open_sources(spark, data_dir)
    stays = materialize(
        labelled_cohort_stays(sources).select(*STAY_KEY, *LABEL_COLUMNS)
    )
    case_count_aggs = [
        F.expr(f"count_if({label} = 1) AS {label}") for label in LABEL_COLUMNS
    ]
    totals = stays.agg(F.count("*").alias("stays"), *case_count_aggs).first()
    stack_args = ", ".join(
        f"'{label}', {label}, {totals[label]}L" for label in LABEL_COLUMNS
    )
    counts = (
        Taxonomy(sources["disease_classes"])
        .classify(sources["diagnoses"], {"coarse": "coarse_class"})
        .withColumn("code_stem", F.expr(code_stem("icd_code")))
        .filter(
            f"coarse_class IS NULL AND icd_version IN (9, 10) AND length(code_stem) = {STEM_LENGTH}"
        )
        .select(*STAY_KEY, *_COMORBIDITY_KEYS)
        .distinct()
        .join(stays, STAY_KEY)
        .groupBy(*_COMORBIDITY_KEYS)
        .agg(F.count("*").alias("stay_count"), *case_count_aggs)
        .selectExpr(
            "*",
            f"stack({len(LABEL_COLUMNS)}, {stack_args}) AS (outcome, case_count, all_cases)",
        )
        .drop(*LABEL_COLUMNS)
    )
    return (
        ordered_groups(
            materialize(_with_p_values(counts, totals.stays)),
            ["outcome"],
            ["p_value", *_COMORBIDITY_KEYS],
        )
        .scan(smaller=sum_before("1"), tests=group_sum("1"))
        .derive(scaled="p_value * tests / (smaller + 1)")
        .scan(least_later=min_after("scaled"))
        .rows.selectExpr(
            *_COMORBIDITY_KEYS,
            "outcome",
            "stay_count",
            "case_count",
            f"stay_count * try_divide(all_cases, {totals.stays}) AS expected_cases",
            "p_value",
            "least(scaled, least_later) AS q_value",
        )
    )


def _with_p_values(counts: DataFrame, total_stays: int) -> DataFrame:
    """Add the hypergeometric upper-tail `p_value`. Helpers are nested so executors need only NumPy and PyArrow."""

    def compute_p_value(draws: int, observed: int, cases: int) -> float:
        # By Bernstein's inequality, probabilities of counts beyond `radius` from the mean underflow a double.
        mean = draws * cases / total_stays
        radius = 40 * mean**0.5 + 600
        lower = max(0, draws + cases - total_stays, int(mean - radius))
        upper = min(draws, cases, int(mean + radius))
        support = np.arange(lower, upper + 1)
        k = support[:-1].astype(float)
        log_ratios = np.log(
            (cases - k)
            * (draws - k)
            / ((k + 1) * (total_stays - cases - draws + k + 1))
        )
        log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
        weights = np.exp(log_weights - log_weights.max())
        return min(
            max(weights[support >= observed].sum() / weights.sum(), MIN_P_VALUE), 1.0
        )

    def append_p_values(batches):
        for batch in batches:
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("stay_count", "case_count", "all_cases")
                )
            )
            yield batch.append_column(
                "p_value",
                pa.array([compute_p_value(*row) for row in rows], pa.float64()),
            )

    return counts.mapInArrow(
        append_p_values, counts.selectExpr("*", "double(NULL) AS p_value").schema
    )
