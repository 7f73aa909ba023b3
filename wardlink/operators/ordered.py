"""Window functions for skewed groups that may be too large for one task.

A regular window sorts each group in a single task, and a placeholder patient can account for a third
of a table. This module range-partitions oversized groups into slices using sampled boundaries. The
window is evaluated per slice, then merged with partial aggregates from the preceding or following
slices. The boundaries affect only load balancing, never the result.

    history = ordered_groups(admissions, ["subject_id"], ["admittime", "hadm_id"])
    history.scan(next_hadm_id=following("hadm_id"), earlier=sum_before("1")).rows
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardlink.operators.skew import (
    get_hot_key_threshold,
    is_small,
    with_origin_partition,
)
from wardlink.sources.scratch import materialize

# Slice size grows to stay within this count, which bounds the data collected or broadcast.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 40

_SLICE_COLUMNS = ("_is_cut", "_slice")
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged.

    `window` is evaluated within each slice and again over the per-slice `summary` aggregates;
    `merge` combines a row's within-slice result with the cross-slice result.
    """

    value: str
    window: str
    summary: str
    merge: str

    def over(
        self, value: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        """Build the SQL window expression for `value`."""
        partition_clause = f"PARTITION BY {', '.join(partition_cols)}"
        asc_order = ", ".join(f"{column} ASC NULLS LAST" for column in order)
        desc_order = ", ".join(f"{column} DESC NULLS FIRST" for column in order)
        return self.window.format(
            x=value,
            whole=partition_clause,
            forward=f"{partition_clause} ORDER BY {asc_order}",
            backward=f"{partition_clause} ORDER BY {desc_order}",
        )


def previous(value: str) -> Scan:
    """Return a lag scan: the previous row's value, or null for the first row in a group."""
    return Scan(
        f"named_struct('value', {value})",
        "lag({x}) OVER ({forward})",
        "max_by({x}, {position})",
        "coalesce({own}, {carried}).value",
    )


def following(value: str) -> Scan:
    """Return a lead scan: the next row's value, or null for the last row in a group."""
    return Scan(
        f"named_struct('value', {value})",
        "lead({x}) OVER ({forward})",
        "min_by({x}, {position})",
        "coalesce({own}, {carried}).value",
    )


def sum_before(value: str) -> Scan:
    """Return a scan for the sum over a group's preceding rows, or 0 if there are none."""
    window = "sum({x}) OVER ({forward} " + _PRECEDING_ROWS_FRAME + ")"
    return Scan(
        value, window, "sum({x})", "coalesce({own}, 0) + coalesce({carried}, 0)"
    )


def max_before(value: str) -> Scan:
    """Return a scan for the maximum non-null value in a group's preceding rows."""
    window = "max({x}) OVER ({forward} " + _PRECEDING_ROWS_FRAME + ")"
    return Scan(value, window, "max({x})", "greatest({own}, {carried})")


def min_after(value: str) -> Scan:
    """Return a scan for the minimum non-null value in a group's following rows."""
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort instead.
    window = "min({x}) OVER ({backward} " + _PRECEDING_ROWS_FRAME + ")"
    return Scan(value, window, "min({x})", "least({own}, {carried})")


def group_sum(value: str) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(
        value, "sum({x}) OVER ({whole})", "sum({x})", "coalesce({carried}, {own})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, ascending with nulls last."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        """The current result, without the internal partitioning columns."""
        return self.frame.drop(*_SLICE_COLUMNS, "_origin")

    def derive(self, **expressions: str) -> OrderedGroups:
        """Add columns from SQL expressions for use in later scans."""
        columns = (
            f"{expression} AS {name}" for name, expression in expressions.items()
        )
        return replace(self, frame=self.frame.selectExpr("*", *columns))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan. Successive calls share a single shuffle."""
        df, partition_cols = self.frame, self.keys
        if self.is_sliced:
            partition_cols = (*self.keys, *_SLICE_COLUMNS)
        df = df.selectExpr(
            "*",
            *(
                f"{s.over(s.value, partition_cols, self.order)} AS _own_{name}"
                for name, s in scans.items()
            ),
        )
        if self.is_sliced:
            df = df.join(
                F.broadcast(self._carried(scans)), list(partition_cols), "left"
            )
        merge_exprs = (
            s.merge.format(
                own=f"_own_{name}", carried=f"_in_{name}" if self.is_sliced else "NULL"
            )
            + f" AS {name}"
            for name, s in scans.items()
        )
        return replace(self, frame=df.selectExpr(*self.frame.columns, *merge_exprs))

    def _carried(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the cross-slice window results, one row per slice of each split group."""
        sort_key = _build_sort_key(self.order)
        summary_exprs = (
            F.expr(f"{s.summary.format(x=s.value, position=sort_key)} AS _all_{name}")
            for name, s in scans.items()
        )
        cross_slice_exprs = (
            f"{s.over(f'_all_{name}', self.keys, ['_slice'])} AS _in_{name}"
            for name, s in scans.items()
        )
        return (
            self.frame.filter("_is_cut")
            .groupBy(*self.keys, *_SLICE_COLUMNS)
            .agg(*summary_exprs)
            .selectExpr(*self.keys, *_SLICE_COLUMNS, *cross_slice_exprs)
        )


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare a DataFrame for scans, slicing any group that is too large for one task.

    The input is counted and sampled eagerly, so pass a materialized table or a cheap transformation of one.
    Rows that tie on `order` are always assigned to the same slice.
    """
    keys, order = tuple(keys), tuple(order)
    boundaries = None if is_small(df) else _sample_slice_boundaries(df, keys, order)
    if boundaries is None:
        return OrderedGroups(df, keys, order, is_sliced=False)
    return OrderedGroups(
        _with_slice(df, keys, order, boundaries), keys, order, is_sliced=True
    )


def ordered_groups_with_tiebreaker(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Apply `ordered_groups` to a derived DataFrame in which any number of rows may tie.

    The input is materialized once, with each row's source partition ID as the final sort key.
    This allows large groups of duplicates to be sliced without a shuffle to count them first.
    """
    materialized_df = materialize(with_origin_partition(df))
    return ordered_groups(materialized_df, keys, [*order, "_origin"])


def nulls_last(columns: Sequence[str]) -> list[str]:
    """Return struct field expressions that sort by `columns` with nulls last."""
    return [
        field for name in columns for field in (f"{name} IS NULL AS no_{name}", name)
    ]


def _build_sort_key(order: Sequence[str]) -> str:
    return f"struct({', '.join(nulls_last(order))})"


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return each oversized group's keys and sorted JSON boundaries (`_cuts`), or None if there are none."""
    row_count = df.count()
    rows_per_slice = max(
        get_hot_key_threshold(df.sparkSession), math.ceil(row_count / MAX_SLICES)
    )
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _position) AS _rank"
    boundaries = (
        df.sample(samples_per_slice / rows_per_slice, seed=0)
        .selectExpr(*keys, f"{_build_sort_key(order)} AS _position")
        .selectExpr(*keys, rank_expr, "to_json(_position) AS _cut")
        .filter(f"_rank % {samples_per_slice} = 0")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(_rank, _cut)))._cut AS _cuts"))
        .toArrow()
    )
    return boundaries if boundaries.num_rows else None


def _with_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Assign each row a `_slice` by binary search over its group's boundaries.

    All boundaries are embedded in the plan as one literal, so task retries see the same values.
    Each row is joined only to its group's start and end offsets into that array.
    """
    group_boundaries = boundaries["_cuts"].to_pylist()
    ends = list(accumulate(map(len, group_boundaries)))
    offsets = (
        boundaries.select(keys)
        .append_column("_first", [[0, *ends[:-1]]])
        .append_column("_end", [ends])
    )
    keyed_df = df.selectExpr("*", f"{_build_sort_key(order)} AS _position")
    boundaries_json = f"[{','.join(chain.from_iterable(group_boundaries))}]"
    all_boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keyed_df.schema["_position"].dataType)
    )

    def advance_search(index: Column, step: Column) -> Column:
        next_index = index + step
        can_advance = (next_index <= F.col("_end")) & (
            F.get(all_boundaries, next_index - 1) <= F.col("_position")
        )
        return F.when(can_advance, next_index).otherwise(index)

    steps = [
        1 << bit
        for bit in reversed(range(max(map(len, group_boundaries)).bit_length()))
    ]
    boundary_index = F.aggregate(
        F.lit(steps), F.col("_first").cast("int"), advance_search
    )
    is_sliced = F.col("_first").isNotNull()
    slice_id = F.when(is_sliced, boundary_index).otherwise(0)
    joined_df = keyed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), list(keys), "left"
    )
    return joined_df.select(
        *df.columns, is_sliced.alias("_is_cut"), slice_id.alias("_slice")
    )
