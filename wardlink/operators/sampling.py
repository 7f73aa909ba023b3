"""Deterministic sampling by patient or by the first N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.ordered import ordered_groups_with_tiebreaker, sum_before
from wardlink.operators.skew import spread_join
from wardlink.sources.scratch import materialize


class PatientSample:
    """The `size` admitted patients with the lowest IDs (all if None), independent of input row order."""

    def __init__(self, admissions: DataFrame, size: int | None = None):
        patients = admissions.select("subject_id").distinct()
        self.patients = materialize(
            patients if size is None else patients.orderBy("subject_id").limit(size)
        )
        self.highest_id = self.patients.agg(F.max("subject_id")).first()[0]

    def up_to_highest(self, df: DataFrame) -> DataFrame:
        """Keep rows up to the highest sampled `subject_id`, using a filter that supports Parquet pushdown."""
        return df.filter(F.col("subject_id") <= F.lit(self.highest_id))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the sampled patients."""
        return filter_by_patients(self.up_to_highest(df), self.patients)


def filter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows whose `subject_id` appears in `patients`."""
    return spread_join(
        df, patients.select("subject_id").distinct(), ["subject_id"], "left_semi"
    )


def first_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, nulls last. The limit may far exceed what fits in one task."""
    ranked_df = (
        ordered_groups_with_tiebreaker(df, keys, order)
        .scan(rows_before=sum_before("1"))
        .rows
    )
    return ranked_df.filter(f"rows_before < {limit}").drop("rows_before")
