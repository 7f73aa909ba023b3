"""Stay-level features, built only from data available at prediction time."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.times import days_between
from wardlink.operators.cohort import with_demographics
from wardlink.operators.history import compute_prior_utilization
from wardlink.sources.schemas import STAY_KEY
from wardlink.sources.tables import Sources

_CATEGORICAL_BUCKETS = 1 << 12

# Numeric features use fixed constants to reach roughly unit scale, so no statistics leak between folds.
# Scaled values beyond this magnitude are treated as data errors and clipped.
_NUMERIC_LIMIT = 8

ADMISSION_NUMERIC_FEATURES = (
    "(anchor_age - 60) / 15",
    "log1p(prior_count)",
    "log1p(prior_365d)",
    "log1p(prior_icu_365d)",
    "exp(-days_since_discharge / 30)",
)
ADMISSION_CATEGORICAL_FEATURES = (
    "array('gender:' || gender, 'type:' || admission_type)",
)

STAY_LENGTH = f"log1p(greatest({days_between('admittime', 'dischtime')}, 0))"
CLASS_CATEGORICAL_FEATURES = (
    "array('main:' || main_class)",
    "coarse_classes",
    "fine_classes",
)


def with_patient_history(stays: DataFrame, sources: Sources) -> DataFrame:
    """Add demographics and prior utilization for `ADMISSION_NUMERIC_FEATURES` and `ADMISSION_CATEGORICAL_FEATURES`."""
    history = compute_prior_utilization(
        *sources.require("admissions", "icustays"), icu_from_entry=True
    )
    return with_demographics(stays.join(history, STAY_KEY), sources)


def with_first_icu_entry(stays: DataFrame, icustays: DataFrame) -> DataFrame:
    """Add `icu_entry`, the earliest ICU entry time of each admission."""
    first_entries = icustays.groupBy("hadm_id").agg(F.min("intime").alias("icu_entry"))
    return stays.join(first_entries, "hadm_id", "left")


def vectorize(
    df: DataFrame,
    passthrough: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Select the `passthrough` expressions and a `features` vector of numeric values and hashed categorical arrays.

    Null numeric values are imputed as 0 and null categories are skipped, so no rows are dropped.
    """
    numeric_cols = [f"_number_{i}" for i in range(len(numeric))]
    clipped_exprs = (
        f"least(greatest(coalesce(CAST({expr} AS double), 0), -{_NUMERIC_LIMIT}), {_NUMERIC_LIMIT}) AS {name}"
        for expr, name in zip(numeric, numeric_cols)
    )
    categories_expr = f"array_compact(flatten(array_compact(array({', '.join(categorical)})))) AS _tags"
    hasher = HashingTF(
        inputCol="_tags",
        outputCol="_tag_vector",
        numFeatures=_CATEGORICAL_BUCKETS,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_tag_vector"], outputCol="features"
    )
    assembled_df = assembler.transform(
        hasher.transform(df.selectExpr(*passthrough, *clipped_exprs, categories_expr))
    )
    return assembled_df.drop(*numeric_cols, "_tags", "_tag_vector")
