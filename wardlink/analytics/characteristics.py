"""Baseline characteristics of stays included in and excluded from the final dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.times import days_between
from wardlink.operators.cohort import (
    WINDOW_COLUMNS,
    labelled_cohort_stays,
    with_demographics,
)
from wardlink.operators.events import with_link_counts
from wardlink.operators.intervals import USABLE_WINDOW, StayIndex
from wardlink.operators.outcomes import LABEL_COLUMNS
from wardlink.sources.inputs import open_sources

_CHARACTERISTICS = {
    "age": "anchor_age",
    "is_female": "gender = 'F'",
    "had_icu": "curr_stay_id IS NOT NULL",
    "stay_days": f"if({USABLE_WINDOW}, {days_between('admittime', 'dischtime')}, NULL)",
    "cohort_diagnoses": "cohort_rows",
    **{label: label for label in LABEL_COLUMNS},
}


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline characteristics of stays with a linked modality and stays dropped for having none.

    An absolute standardized difference above about 0.1 indicates selection bias from requiring a modality.
    """
    sources = open_sources(spark, data_dir)
    value_exprs = (
        f"CAST({expr} AS double) AS {name}" for name, expr in _CHARACTERISTICS.items()
    )
    stays = with_demographics(labelled_cohort_stays(sources), sources).selectExpr(
        *WINDOW_COLUMNS, *value_exprs
    )
    pooled_stddev = "sqrt((variance(kept) + variance(dropped)) / 2)"
    return (
        with_link_counts(sources, StayIndex.of(stays))
        .unpivot("is_clean", list(_CHARACTERISTICS), "characteristic", "value")
        .selectExpr(
            "*",
            "if(is_clean, value, NULL) AS kept",
            "if(is_clean, NULL, value) AS dropped",
        )
        .groupBy("characteristic")
        .agg(
            F.expr("count(kept) AS clean_stays"),
            F.expr("avg(kept) AS clean_mean"),
            F.expr("count(dropped) AS dropped_stays"),
            F.expr("avg(dropped) AS dropped_mean"),
            F.expr(
                f"try_divide(avg(kept) - avg(dropped), {pooled_stddev}) AS standardized_difference"
            ),
        )
    )
