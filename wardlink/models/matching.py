"""Propensity score matching of stays with and without an echo."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.models.features import (
    ADMISSION_NUMERIC_FEATURES,
    ADMISSION_CATEGORICAL_FEATURES,
    CLASS_CATEGORICAL_FEATURES,
    STAY_LENGTH,
    vectorize,
    with_patient_history,
)
from wardlink.operators.cohort import labelled_cohort_stays
from wardlink.operators.events import union_events
from wardlink.operators.intervals import count_contained_events
from wardlink.operators.ordered import max_before, min_after, ordered_groups
from wardlink.operators.outcomes import SURVIVED_STAY
from wardlink.sources.inputs import open_sources
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.scratch import materialize

_OUTCOMES = ("mortality_30d", "readmission_30d_hosp", "readmission_30d_icu")
_COVARIATES = {
    "age": "anchor_age",
    "is_female": "gender = 'F'",
    "had_icu": "curr_stay_id IS NOT NULL",
    "log_stay_days": STAY_LENGTH,
    "cohort_diagnoses": "cohort_rows",
    "admissions_past_year": "prior_365d",
}

# Conventional maximum distance within a matched pair, in standard deviations of the log-odds (Austin, 2011).
CALIPER = 0.2

_BANDS_PER_CALIPER = 4
_PRIOR_PRECISION = 10.0


def echo_matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 30-day outcomes of stays with an echo against propensity-matched stays without one.

    Covers cohort stays with a valid time window and a live discharge. Returns one row per outcome with
    the difference, and one row per covariate showing its balance before and after matching.
    """
    sources = open_sources(spark, data_dir)
    stays = materialize(labelled_cohort_stays(sources).filter(SURVIVED_STAY))
    echo_counts = count_contained_events(
        stays, union_events(sources, ["echo"]), {"echo": "true"}
    )
    measures = {**{name: name for name in _OUTCOMES}, **_COVARIATES}
    passthrough = [
        "main_class AS stratum",
        "if(echo_rows > 0, 1, 0) AS treated",
        *(f"CAST({expr} AS double) AS {name}" for name, expr in measures.items()),
    ]
    numeric = [
        *ADMISSION_NUMERIC_FEATURES,
        STAY_LENGTH,
        "curr_stay_id IS NOT NULL",
        "log1p(cohort_rows)",
    ]
    enriched_df = with_patient_history(stays.join(echo_counts, STAY_KEY), sources)
    scored_df = with_propensity(
        materialize(
            vectorize(
                enriched_df,
                passthrough,
                numeric,
                ADMISSION_CATEGORICAL_FEATURES + CLASS_CATEGORICAL_FEATURES,
            )
        )
    )
    roles = dict.fromkeys(_OUTCOMES, "outcome") | dict.fromkeys(
        _COVARIATES, "covariate"
    )
    return compare_matched(scored_df, roles)


def with_propensity(df: DataFrame) -> DataFrame:
    """Replace `features` with `score`, the estimated log-odds that `treated` is 1."""
    row_count, treated_fraction = df.agg(F.count("*"), F.avg("treated")).first()
    if treated_fraction in (None, 0, 1):
        return df.drop("features").withColumn("score", F.lit(0.0))
    estimator = LogisticRegression(
        labelCol="treated",
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        tol=1e-5,
        rawPredictionCol="score",
        predictionCol="",
        probabilityCol="",
    )
    scored_df = (
        estimator.fit(df)
        .transform(df)
        .withColumn("score", vector_to_array(F.col("score"))[1])
    )
    return materialize(scored_df.drop("features"))


def compare_matched(
    df: DataFrame, roles: Mapping[str, str], caliper: float = CALIPER
) -> DataFrame:
    """Compare treated rows with their nearest controls on each measure column in `roles`.

    Scores are binned into bands a quarter of the caliper wide. A treated row is matched, with replacement,
    to all controls in the nearest band of its `stratum`, if that lies within the caliper. Each band is
    aggregated and checks only its two neighbours, which avoids a cross join of treated rows and controls.
    """
    band_width = (
        caliper * (df.agg(F.stddev_pop("score")).first()[0] or 1.0) / _BANDS_PER_CALIPER
    )
    band_stats = materialize(
        df.groupBy(
            "stratum", F.expr(f"floor(score / {band_width!r}D) AS band"), "treated"
        ).agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({', '.join(f'avg({name})' for name in roles)}) AS means"),
        )
    )
    control_expr = "if(treated = 0, struct(band, size, means), NULL)"
    matches_by_control_band = (
        ordered_groups(band_stats, ["stratum"], ["band", "treated"])
        .scan(below=max_before(control_expr), above=min_after(control_expr))
        .derive(
            control="if(above IS NULL OR band - below.band <= above.band - band, below, above)"
        )
        .rows.filter(f"treated = 1 AND abs(band - control.band) < {_BANDS_PER_CALIPER}")
        .select("*", F.posexplode(F.lit(list(roles))).alias("place", "measure"))
        .selectExpr("*", "means[place] AS own", "control.means[place] AS matched")
        .filter("own IS NOT NULL AND matched IS NOT NULL")
        .groupBy("measure", "stratum", "control.band")
        .agg(
            F.expr("sum(size) AS pairs"),
            F.expr("sum(size * own) AS own_total"),
            F.expr("sum(size * matched) AS matched_total"),
            F.expr("pow(sum(size), 2) / max(control.size) AS squared_use"),
        )
    )
    matched_stats = matches_by_control_band.groupBy("measure").agg(
        F.expr("sum(pairs) AS pairs"),
        F.expr("sum(own_total) / sum(pairs) AS treated_mean"),
        F.expr("sum(matched_total) / sum(pairs) AS control_mean"),
        F.expr("sum(squared_use) AS squared_use"),
    )
    crude_stats = (
        df.unpivot("treated", list(roles), "measure", "value")
        .groupBy("measure")
        .agg(
            F.expr("count_if(treated = 1) AS treated_stays"),
            F.expr(
                "avg(if(treated = 1, value, NULL)) - avg(if(treated = 0, value, NULL)) AS crude_difference"
            ),
            F.expr("variance(if(treated = 1, value, NULL)) AS treated_variance"),
            F.expr("variance(if(treated = 0, value, NULL)) AS control_variance"),
        )
    )
    role_entries = ", ".join(f"'{name}', '{role}'" for name, role in roles.items())
    pooled_stddev = "sqrt((treated_variance + control_variance) / 2)"
    return crude_stats.join(matched_stats, "measure", "left").selectExpr(
        "measure",
        f"map({role_entries})[measure] AS role",
        "treated_stays",
        "coalesce(pairs, 0) AS matched_stays",
        "treated_mean",
        "control_mean",
        "treated_mean - control_mean AS difference",
        # A control matched to several treated rows contributes its variance times its squared match weight.
        "sqrt(pairs * treated_variance + squared_use * control_variance) / pairs AS standard_error",
        "crude_difference",
        f"try_divide(crude_difference, {pooled_stddev}) AS standardized_before",
        f"try_divide(treated_mean - control_mean, {pooled_stddev}) AS standardized_after",
    )
