"""Raking weights that make stays with a linked modality representative of the full cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.cohort import WINDOW_COLUMNS, cohort_stays
from wardlink.operators.events import with_link_counts
from wardlink.operators.intervals import StayIndex
from wardlink.operators.outcomes import with_icu_flag
from wardlink.operators.skew import spread_join
from wardlink.sources.inputs import open_sources
from wardlink.sources.scratch import materialize

FACTORS = ("main_class", "admission_type", "had_icu")

# Materialize the contingency table at this interval to truncate its lineage.
_SWEEPS_PER_CHECKPOINT = 2


def reweight_clean_stays(
    spark: SparkSession, data_dir: str, sweeps: int = 20
) -> DataFrame:
    """Weight linked stays to match the cohort's marginal totals for class, admission type and ICU use."""
    sources = open_sources(spark, data_dir)
    stays = with_icu_flag(cohort_stays(sources), sources["icustays"]).select(
        *WINDOW_COLUMNS, *FACTORS
    )
    flagged_df = with_link_counts(sources, StayIndex.of(stays)).select(
        "hadm_id", *FACTORS, "is_clean"
    )
    weighted_df = rake(materialize(flagged_df), "is_clean", FACTORS, sweeps)
    return weighted_df.selectExpr("hadm_id", *FACTORS, "weight AS stay_weight")


def rake(
    population: DataFrame, is_sampled: str, factors: Sequence[str], sweeps: int
) -> DataFrame:
    """Return the sampled rows with a `weight` from iterative proportional fitting, treating null as a level.

    Rows with the same factor levels share a weight, so the sweeps run on the contingency table.
    """
    cells = population.groupBy(*factors).agg(
        F.expr("count(*) AS target"),
        F.expr(f"count_if({is_sampled}) AS sampled"),
        F.lit(1.0).alias("weight"),
    )
    for sweep in range(1, sweeps + 1):
        for factor in factors:
            window = f"OVER (PARTITION BY {factor})"
            ratio_expr = (
                f"try_divide(sum(target) {window}, sum(weight * sampled) {window})"
            )
            cells = cells.withColumn(
                "weight", F.expr(f"if(sampled > 0, weight * {ratio_expr}, weight)")
            )
        if sweep % _SWEEPS_PER_CHECKPOINT == 0 or sweep == sweeps:
            cells = materialize(cells)
    join_key_expr = f"struct({', '.join(factors)}) AS levels"
    sampled_df = population.filter(is_sampled).selectExpr("*", join_key_expr)
    return spread_join(
        sampled_df, cells.selectExpr(join_key_expr, "weight"), ["levels"]
    ).drop("levels")
