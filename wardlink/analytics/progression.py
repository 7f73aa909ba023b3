"""Progression between cardiovascular disease classes across full patient histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import SECONDS_PER_DAY
from wardlink.operators.cohort import cohort_stays
from wardlink.operators.quantiles import compute_exact_stats
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize

SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY

_CLASS_PAIR_KEYS = ["tier", "from_class", "to_class"]


def disease_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the progression rate and median time between onsets per tier and ordered class pair."""
    sources = open_sources(spark, data_dir)
    return progression_rates(cohort_stays(sources), sources["admissions"])


def progression_rates(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute `at_risk`, `progressed`, `person_years`, `yearly_rate` and `median_days` per tier and class pair.

    Onset is the admission time of a patient's first stay with a class. From the onset of one class, a patient is at
    risk of each class not yet diagnosed, until its onset or until they were last seen in `admissions`.

    To avoid joining patients to classes they never had, the totals assume everyone with `from_class` is at risk
    until last seen. Corrections are then subtracted only for patients who have both classes.
    """
    histories = materialize(_build_onset_histories(stays, admissions))
    onsets = histories.selectExpr("*", "inline(onsets) AS (from_onset, from_class)")
    totals = materialize(
        onsets.groupBy("tier", "from_class").agg(
            F.expr("count(*) AS patients"),
            F.expr(
                f"sum({_decimal_seconds_between('from_onset', 'last_seen')}) AS followed"
            ),
        )
    )
    onset_pairs = onsets.selectExpr(
        "* EXCEPT (onsets)", "inline(onsets) AS (to_onset, to_class)"
    )
    corrections = onset_pairs.groupBy(_CLASS_PAIR_KEYS).agg(
        F.expr("count_if(to_onset <= from_onset) AS had_it"),
        F.expr(
            f"sum({_decimal_seconds_between('greatest(from_onset, to_onset)', 'last_seen')}) AS not_at_risk"
        ),
    )
    gap_days_expr = f"double({_decimal_seconds_between('from_onset', 'to_onset')}) / {SECONDS_PER_DAY} AS days"
    onset_gaps = onset_pairs.filter("to_onset > from_onset").selectExpr(
        *_CLASS_PAIR_KEYS, gap_days_expr
    )

    target_classes = totals.selectExpr("tier", "from_class AS to_class")
    person_years = f"double(followed - coalesce(not_at_risk, 0)) / {SECONDS_PER_YEAR}"
    return (
        spread_join(totals, target_classes, ["tier"], where="from_class <> to_class")
        .join(corrections, _CLASS_PAIR_KEYS, "left")
        .join(
            compute_exact_stats(
                onset_gaps, _CLASS_PAIR_KEYS, "days", {"median_days": 0.5}
            ),
            _CLASS_PAIR_KEYS,
            "left",
        )
        .selectExpr(
            *_CLASS_PAIR_KEYS,
            "patients - coalesce(had_it, 0) AS at_risk",
            "coalesce(value_count, 0) AS progressed",
            f"{person_years} AS person_years",
            f"try_divide(coalesce(value_count, 0), {person_years}) AS yearly_rate",
            "median_days",
        )
        .filter("at_risk > 0")
    )


def _build_onset_histories(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return `last_seen` and an `onsets` array per patient and tier, with at most one onset per class."""
    last_seen = admissions.groupBy("subject_id").agg(
        F.expr("max(greatest(admittime, dischtime)) AS last_seen")
    )
    return (
        stays.filter("admittime IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, 'coarse', coarse_classes, 'fine', fine_classes) AS (tier, classes)",
        )
        .selectExpr("subject_id", "admittime", "tier", "explode(classes) AS class")
        .groupBy("subject_id", "tier", "class")
        .agg(F.min("admittime").alias("onset"))
        .join(last_seen, "subject_id")
        .groupBy("subject_id", "tier", "last_seen")
        .agg(F.expr("collect_list(struct(onset, class)) AS onsets"))
    )


def _decimal_seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds as a decimal, so sums can be subtracted without rounding error."""
    return f"CAST({end} - {start} AS decimal(18, 6))"
