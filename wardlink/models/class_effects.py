"""The effect of each coarse class on an outcome, adjusted for age, ICU care and the other classes.

Stays are first aggregated by covariate pattern, so each iteration scans the distinct patterns
rather than every stay. Both models put a standard normal prior on each covariate's coefficient,
which keeps the estimates for rare classes finite.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.text import string_literal
from wardlink.models.newton import ObjectiveEvaluation, maximize, sum_over_batches
from wardlink.operators.cohort import labelled_cohort_stays, with_demographics
from wardlink.operators.outcomes import FOLLOW_UP_DAYS, SURVIVED_STAY
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios of 30-day readmission among live discharges using logistic regression."""
    design = _DesignMatrix(
        _eligible_stays(spark, data_dir), event="readmission_30d_hosp = 1"
    )
    has_both_outcomes = 0 < design.events < design.stays
    ratios = (
        dict(zip(design.names, np.exp(_fit_logistic(design))))
        if has_both_outcomes
        else {}
    )
    return _build_ratio_table(spark, ratios, "odds_ratio", stay_count=design.stays)


def mortality_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios of one-year post-discharge mortality using Cox regression with Breslow ties."""
    follow_up_df = _eligible_stays(spark, data_dir).filter(
        "dischtime IS NOT NULL AND coalesce(death_gap > 0, true)"
    )
    last_day_expr = f"least(ceil(death_gap), {FOLLOW_UP_DAYS}) AS last_day"
    design = _DesignMatrix(
        follow_up_df.selectExpr("*", last_day_expr),
        f"death_gap <= {FOLLOW_UP_DAYS}",
        ["last_day"],
    )
    coefficients = _fit_cox(design) if design.events else np.zeros(len(design.names))
    ratios = dict(zip(design.names, np.exp(coefficients)))
    return _build_ratio_table(
        spark,
        ratios,
        "hazard_ratio",
        stay_count=design.stays,
        death_count=design.events,
    )


class _DesignMatrix:
    """Distinct combinations of `terms` and any `strata`, with their `stays` and `events` counts."""

    def __init__(self, stays: DataFrame, event: str, strata: Sequence[str] = ()):
        pattern_counts = materialize(
            stays.groupBy("anchor_age", "had_icu", "coarse_classes", *strata).agg(
                F.expr("count(*) AS stays"), F.expr(f"count_if({event}) AS events")
            )
        )
        self.stays, self.events, classes = (
            pattern_counts.selectExpr(
                "stays", "events", "posexplode(coarse_classes) AS (place, code)"
            )
            .selectExpr(
                "coalesce(sum(stays) FILTER (WHERE place = 0), 0)",
                "coalesce(sum(events) FILTER (WHERE place = 0), 0)",
                "sort_array(collect_set(code))",
            )
            .first()
        )
        term_exprs = {"age_decades": "anchor_age / 10", "icu": "had_icu"}
        for code in classes:
            term_exprs[f"class:{code}"] = (
                f"if(array_contains(coarse_classes, {string_literal(code)}), 1, 0)"
            )
        self.names = list(term_exprs)
        self.patterns = pattern_counts.selectExpr(
            f"array({', '.join(term_exprs.values())}) AS terms",
            "stays",
            "events",
            *strata,
        )


def _eligible_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = open_sources(spark, data_dir)
    stays = with_demographics(labelled_cohort_stays(sources), sources)
    eligible_df = stays.filter(f"{SURVIVED_STAY} AND anchor_age IS NOT NULL")
    return eligible_df.selectExpr("*", "nvl2(curr_stay_id, 1, 0) AS had_icu")


def _fit_logistic(design: _DesignMatrix) -> np.ndarray:
    num_cols = len(design.names) + 1

    def evaluate(coefficients: np.ndarray) -> ObjectiveEvaluation:
        def compute_batch_stats(terms, counts):
            x = np.column_stack([np.ones(len(terms)), terms])
            logits = x @ coefficients
            log_normalizer = np.logaddexp(0, logits)
            risk = np.exp(logits - log_normalizer)
            log_likelihood = (
                counts["events"] @ logits - counts["stays"] @ log_normalizer
            )
            gradient = x.T @ (counts["events"] - counts["stays"] * risk)
            information = (x.T * (counts["stays"] * risk * (1 - risk))) @ x
            return np.concatenate([[log_likelihood], gradient, information.ravel()])

        sums = sum_over_batches(design.patterns, compute_batch_stats)
        return (
            sums[0],
            sums[1 : num_cols + 1],
            sums[num_cols + 1 :].reshape(num_cols, num_cols),
        )

    penalty = np.concatenate(
        [[0.0], np.ones(num_cols - 1)]
    )  # The intercept is not penalized.
    return maximize(evaluate, penalty)[1:]


def _fit_cox(design: _DesignMatrix) -> np.ndarray:
    num_cols = len(design.names) + 1
    num_days = FOLLOW_UP_DAYS

    def evaluate(coefficients: np.ndarray) -> ObjectiveEvaluation:
        def compute_batch_stats(terms, counts):
            """Per `last_day`, sum x = (1, terms) over deaths and its hazard-weighted outer product over stays."""
            x = np.column_stack([np.ones(len(terms)), terms])
            hazard = counts["stays"] * np.exp(terms @ coefficients)
            daily_stats = np.zeros((num_days, num_cols + 1, num_cols))
            for day in np.unique(counts["last_day"]):
                day_mask = counts["last_day"] == day
                daily_stats[day - 1, 0] = counts["events"][day_mask] @ x[day_mask]
                daily_stats[day - 1, 1:] = (x[day_mask].T * hazard[day_mask]) @ x[
                    day_mask
                ]
            return daily_stats.ravel()

        daily_stats = sum_over_batches(design.patterns, compute_batch_stats).reshape(
            num_days, num_cols + 1, num_cols
        )
        has_deaths = daily_stats[:, 0, 0] > 0
        deaths = daily_stats[has_deaths, 0, 0]
        death_term_sums = daily_stats[:, 0, 1:].sum(axis=0)
        risk_set_sums = np.cumsum(daily_stats[::-1, 1:], axis=0)[::-1][has_deaths]
        total_hazard = risk_set_sums[:, 0, 0]
        mean = risk_set_sums[:, 0, 1:] / total_hazard[:, None]
        covariance = (
            risk_set_sums[:, 1:, 1:] / total_hazard[:, None, None]
            - mean[:, :, None] * mean[:, None, :]
        )
        log_likelihood = death_term_sums @ coefficients - deaths @ np.log(total_hazard)
        return (
            log_likelihood,
            death_term_sums - deaths @ mean,
            np.tensordot(deaths, covariance, axes=1),
        )

    return maximize(evaluate, np.ones(num_cols - 1))


def _build_ratio_table(
    spark: SparkSession, ratios: dict[str, float], ratio_col: str, **totals: int
) -> DataFrame:
    map_entries = ", ".join(
        f"{string_literal(term)}, {float(ratio)!r}D" for term, ratio in ratios.items()
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (term, {ratio_col})",
        *(f"{total}L AS {column}" for column, total in totals.items()),
    )
