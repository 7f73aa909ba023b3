"""Aggregate a modality's events into per-stay lists, counts and flags, and join them to the cohort."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.ordered import nulls_last
from wardlink.operators.skew import spread_join

LIST_PREFIX = "matched_"

# Defaults for flags, counts and JSON-encoded lists when a stay has no events.
_DEFAULTS_BY_TYPE = {"int": "0", "bigint": "0", "string": "'[]'"}


@dataclass(frozen=True)
class ListAggregation:
    """SQL expressions that collect a column into a list and compute that list's length."""

    column: str
    values: str
    length: str


def collect_aligned(column: str) -> ListAggregation:
    """Collect all values in event order, keeping nulls so that lists align by index."""
    return ListAggregation(column, f"_events.{column}", "count(*)")


def collect_non_null(column: str) -> ListAggregation:
    """Collect non-null values in event order, keeping duplicates."""
    return ListAggregation(
        column, f"array_compact(_events.{column})", f"count({column})"
    )


def distinct(column: str) -> ListAggregation:
    """Collect distinct non-null values in ascending order."""
    values_expr = f"sort_array(array_except(_events.{column}, array(NULL)))"
    return ListAggregation(column, values_expr, f"count(DISTINCT {column})")


@dataclass(frozen=True)
class Rollup:
    """The per-stay aggregations for a modality.

    `lists` maps the suffix of each `matched_<modality>_` column to its aggregation, `order` is the
    event sort order, and `counts` maps each count column to the suffix of the list it counts.
    """

    modality: str
    order: Sequence[str]
    lists: Mapping[str, ListAggregation]
    counts: Mapping[str, str]

    def with_lists(self, matches_df: DataFrame) -> DataFrame:
        """Compute lists, counts and a flag per `hadm_id`, collecting and sorting events once for all lists."""
        columns = dict.fromkeys(agg.column for agg in self.lists.values())
        fields = nulls_last(self.order) + [
            name for name in columns if name not in self.order
        ]
        events_expr = F.expr(
            f"sort_array(collect_list(struct({', '.join(fields)}))) AS _events"
        )
        list_exprs = (
            f"{agg.values} AS {self._name(suffix)}"
            for suffix, agg in self.lists.items()
        )
        count_exprs = (
            f"CAST(size({self._name(suffix)}) AS bigint) AS {name}"
            for name, suffix in self.counts.items()
        )
        return (
            matches_df.groupBy("hadm_id")
            .agg(events_expr)
            .selectExpr("hadm_id", *list_exprs)
            .selectExpr("*", *count_exprs, f"1 AS has_{self.modality}")
        )

    def counts_only(self, matches_df: DataFrame) -> DataFrame:
        """Compute counts and a flag per `hadm_id`. Events are not collected, so stays can be any size."""
        count_exprs = (
            F.expr(f"{self.lists[suffix].length} AS {name}")
            for name, suffix in self.counts.items()
        )
        return (
            matches_df.groupBy("hadm_id")
            .agg(*count_exprs)
            .selectExpr("*", f"1 AS has_{self.modality}")
        )

    def _name(self, suffix: str) -> str:
        return f"{LIST_PREFIX}{self.modality}_{suffix}"


def attach_rollups(df: DataFrame, rollups: Sequence[DataFrame]) -> DataFrame:
    """Left join the rollups on `hadm_id`, filling missing values with zeros and empty lists.

    The rollups are first joined to each other at one row per stay, so their lists are replicated
    across the more numerous diagnosis rows only in the final join.
    """
    if not rollups:
        return df
    per_stay_df = (
        rollups[0]
        if len(rollups) == 1
        else _merge_join_rollups(df.select("hadm_id").distinct(), rollups)
    )
    fill_exprs = (
        f"coalesce({name}, {_DEFAULTS_BY_TYPE.get(dtype, 'array()')}) AS {name}"
        for name, dtype in per_stay_df.dtypes
        if name != "hadm_id"
    )
    return spread_join(df, per_stay_df, ["hadm_id"], "left").selectExpr(
        *df.columns, *fill_exprs
    )


def _merge_join_rollups(stays_df: DataFrame, rollups: Sequence[DataFrame]) -> DataFrame:
    """Sort-merge join the rollups on `hadm_id`, reusing the partitioning so each is shuffled only once."""
    for rollup_df in rollups:
        stays_df = stays_df.join(rollup_df.hint("merge"), "hadm_id", "left")
    return stays_df
