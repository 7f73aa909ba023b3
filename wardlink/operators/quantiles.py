"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.ordered import group_sum, ordered_groups, sum_before
from wardlink.sources.scratch import materialize


def compute_exact_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count`, `mean_value`, `max_value` and the named quantiles of `value_col` per group.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted non-null values.
    Spark's `percentile` holds all of a group's values in one task. To avoid that, this counts each
    distinct value and derives its position from a running sum computed in slices.
    """
    counts_df = materialize(
        df.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    ranked_groups = ordered_groups(counts_df, keys, [value_col]).scan(
        first_position=sum_before("count"), value_count=group_sum("count")
    )

    def build_quantile_expr(probability: float) -> str:
        position = f"{probability}D * (value_count - 1)"
        lower = f"max({value_col}) FILTER (WHERE first_position <= floor({position}))"
        upper = f"max({value_col}) FILTER (WHERE first_position <= ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return ranked_groups.rows.groupBy(*keys, "value_count").agg(
        F.expr(f"sum({value_col} * count) / value_count AS mean_value"),
        F.expr(f"max({value_col}) AS max_value"),
        *(
            F.expr(f"{build_quantile_expr(probability)} AS {name}")
            for name, probability in quantiles.items()
        ),
    )
