"""Resample a corpus to target sizes using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet the targets, those with minimum KL divergence from the original corpus are the
exponential of a sum of Lagrange multipliers, one per target that a document counts towards. The multipliers minimise
a convex dual objective, which is solved by Newton's method with the gradient and Hessian aggregated in Spark.
"""

import json
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.errors import ConfigurationError
from wardlink.llm.arrays import iter_text_blocks
from wardlink.llm.frames import KeyedRows, unique_column_name, store, text_bytes
from wardlink.operators.skew import spread_join

# Only the targets and their observed combinations are collected or broadcast.
MAX_TARGETS = 100_000
MAX_COMBINATIONS = 1_000_000

_TOLERANCE = 1e-9
_MAX_STEPS = 200
_MAX_SLICE_BITS = 18
# Multiplier for a zero target: gives an effectively zero rate while keeping sums finite.
_MIN_LOG_RATE = -700.0

Value = str | None
Targets = Mapping[str, Mapping[Value, float]]


def allocate_by_weight(
    sizes: Mapping[Value, int],
    weights: Mapping[Value, float],
    total: float,
    max_copies: int,
) -> dict[Value, float]:
    """Allocate `total` by weight, capping each share at `max_copies` times its size and redistributing the excess."""
    weights = {value: Fraction(weights[value]) for value in sizes if weights[value]}
    remaining = Fraction(total)
    remaining_weight = sum(weights.values())
    shares = dict.fromkeys(sizes, 0.0)
    for value in sorted(weights, key=lambda value: sizes[value] / weights[value]):
        share = min(
            remaining * weights[value] / remaining_weight, max_copies * sizes[value]
        )
        shares[value], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weights[value],
        )
    return shares


class Mixer:
    """Resamples documents so that each value of the `by` columns reaches its target size.

    Size is measured in words, and null text has size zero. Values are compared as strings, with null treated as its
    own value. Each row counts as a document regardless of `doc_id`, and empty input gives empty output. Results are
    deterministic for the same rows and `seed`, independent of partitioning. A very long text is counted in a single
    task and is never split, so its targets can be missed by up to half its word count.
    """

    def __init__(
        self,
        docs: DataFrame,
        by: Sequence[str] = ("source",),
        max_copies: int = 3,
        seed: int = 0,
    ):
        self._rows = KeyedRows.of(docs, "doc_id")
        self._by, self.max_copies = list(by), max_copies
        value_cols = {
            f"value_{index}": F.col(name).cast("string")
            for index, name in enumerate(by)
        }
        self._draw = F.xxhash64(F.lit(seed), "doc_id", text_bytes())
        self._sizes = store(
            self._rows.select(
                size=_word_count(text_bytes()), draw=self._draw, **value_cols
            )
        )

    def sizes(self, column: str) -> dict[Value, int]:
        """Return the total word count for each value of `column`, which must be one of the `by` columns."""
        totals = self._sizes.groupBy(f"value_{self._by.index(column)}").agg(
            F.sum("size")
        )
        return dict(_collect_bounded(totals, MAX_TARGETS, f"values of {column}"))

    def plan(self, targets: Targets) -> DataFrame:
        """Add or replace the `size`, `rate` and `copies` columns.

        `targets` gives target word counts by column and value; values without a target are unconstrained. Raises
        `ConfigurationError` if the targets are infeasible with sampling rates capped at `max_copies`.
        """
        planned_df = self._with_copies(
            targets, plan_col := unique_column_name(self._rows.frame, "plan")
        )
        outputs = {
            "size": _word_count(text_bytes()),
            "rate": F.col(plan_col)["rate"],
            "copies": F.col(plan_col)["copies"],
        }
        return planned_df.withColumns(outputs).drop(plan_col)

    def mix(self, targets: Targets) -> DataFrame:
        """Return the original documents, each repeated the number of times given by `plan`."""
        planned_df = self._with_copies(
            targets, plan_col := unique_column_name(self._rows.frame, "plan")
        )
        return planned_df.withColumn(
            plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
        ).drop(plan_col)

    def _with_copies(self, targets: Targets, output_col: str) -> DataFrame:
        """Add a struct column with `rate` and `copies`. Per-cell rules are broadcast to avoid shuffling the text."""
        target_sizes = np.array(
            [size for by_value in targets.values() for size in by_value.values()], float
        )
        if len(target_sizes) > MAX_TARGETS or (target_sizes < 0).any():
            raise ConfigurationError(
                f"Give at most {MAX_TARGETS} targets, none of them negative."
            )
        aliased_targets = {
            f"value_{self._by.index(column)}": values
            for column, values in targets.items()
        }
        sizes = _with_cell(self._sizes, aliased_targets, "cell")
        cells = store(sizes.groupBy("cell").agg(F.sum("size").alias("words")))
        if cells.count() > MAX_COMBINATIONS:
            raise ConfigurationError(
                f"Targets occur in more than {MAX_COMBINATIONS} combinations; give fewer."
            )
        rate = F.least(
            F.exp(
                _sum_cell_multipliers(
                    _solve_multipliers(cells, target_sizes, self.max_copies)
                )
            ),
            F.lit(float(self.max_copies)),
        )
        rules = store(
            _build_rounding_rules(sizes, store(cells.withColumn("rate", rate)))
        )

        cell_col = unique_column_name(self._rows.frame, "cell")
        rule = F.col(output_col)
        row_key = F.col(self._rows.key)
        rules = rules.select(
            F.col("cell").alias(cell_col),
            F.struct("rate", "cutoff", "filler").alias(output_col),
        )
        reached_cutoff = (
            F.struct(self._draw.alias("draw"), row_key.alias("row")) >= rule["cutoff"]
        )
        copies = F.floor(rule["rate"]).cast("int") + F.when(
            reached_cutoff & ~row_key.eqNullSafe(rule["filler"]), 0
        ).otherwise(1)
        docs = _with_cell(self._rows.frame, targets, cell_col).join(
            F.broadcast(rules), cell_col
        )
        return docs.withColumn(output_col, rule.withField("copies", copies)).drop(
            cell_col, self._rows.key
        )


def _with_cell(docs: DataFrame, targets: Targets, output_col: str) -> DataFrame:
    """Add each document's *cell* (stratum): the comma-separated indices of the targets it counts towards."""
    value_col = unique_column_name(docs, "value")
    index_cols = []
    offset = 0
    for column, by_value in targets.items():
        index_cols.append(unique_column_name(docs, "target"))
        values = pa.array(
            [None if value is None else str(value) for value in by_value], pa.string()
        )
        table = pa.table(
            {
                value_col: values,
                index_cols[-1]: np.arange(offset, offset := offset + len(values)),
            }
        )
        lookup = F.broadcast(docs.sparkSession.createDataFrame(table))
        docs = docs.join(
            lookup, F.col(column).cast("string").eqNullSafe(F.col(value_col)), "left"
        ).drop(value_col)
    return docs.withColumn(output_col, F.concat_ws(",", *index_cols)).drop(*index_cols)


def _word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [block.words().counts for _, block in iter_text_blocks(texts)]
            )
        )

    return count_words(text)


def _collect_bounded(df: DataFrame, limit: int, description: str) -> list[tuple]:
    rows = df.limit(limit + 1).toArrow()
    if len(rows) > limit:
        raise ConfigurationError(
            f"There are more than {limit} {description}; mix by coarser columns."
        )
    return list(zip(*(column.to_pylist() for column in rows.columns)))


def _parse_cell_targets() -> Column:
    return F.expr("cast(array_remove(split(cell, ','), '') AS array<int>)")


def _sum_cell_multipliers(multipliers: np.ndarray) -> Column:
    """Sum the multipliers of each cell's targets."""
    multiplier_array = F.from_json(
        F.lit(json.dumps(multipliers.tolist())), "array<double>"
    )
    return F.aggregate(
        _parse_cell_targets(),
        F.lit(0.0),
        lambda acc, target: acc + F.get(multiplier_array, target),
    )


class _Dual(NamedTuple):
    """The dual objective at one point. `rows`, `columns` and `curvature` hold its Hessian in sparse COO format."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def _solve_multipliers(
    cells: DataFrame, target_sizes: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for the Lagrange multipliers that meet every target."""
    multipliers = np.where(target_sizes > 0, 0.0, _MIN_LOG_RATE)
    dual = _evaluate_dual(cells, multipliers, target_sizes, max_copies)
    step = None
    for _ in range(_MAX_STEPS):
        if (np.abs(dual.gradient) <= _TOLERANCE * np.maximum(target_sizes, 1)).all():
            return multipliers
        step = _newton_step(dual) if step is None else step
        trial = _evaluate_dual(cells, multipliers + step, target_sizes, max_copies)
        # Feasible rates have bounded divergence from the corpus, so a dual below this bound proves infeasibility.
        if trial.value < -target_sizes.sum() * np.log(max_copies) - 1:
            break
        if trial.value <= dual.value + _TOLERANCE * target_sizes.sum():
            multipliers = multipliers + step
            dual = trial
            step = None
        else:
            step = step / 2
    raise ConfigurationError(
        f"No rates of at most {max_copies} copies meet all targets."
    )


def _evaluate_dual(
    cells: DataFrame, multipliers: np.ndarray, target_sizes: np.ndarray, max_copies: int
) -> _Dual:
    """Evaluate the dual in one Spark aggregation. Each cell's term is extended linearly above the rate cap."""
    log_cap = f"ln({max_copies}D)"
    sums = (
        cells.select(
            "words",
            _sum_cell_multipliers(multipliers).alias("tilt"),
            _parse_cell_targets().alias("targets"),
        )
        .selectExpr(
            "*",
            f"words * exp(least(tilt, {log_cap})) AS taken",
            "explode(targets) AS row",
        )
        .selectExpr("*", "explode(targets) AS column")
        .groupBy("row", "column")
        .agg(
            F.expr(
                f"sum(taken * (1 + greatest(tilt - {log_cap}, 0)) / size(targets) / size(targets))"
            ),
            F.expr("sum(if(row = column, taken, 0))"),
            F.expr(f"sum(if(tilt <= {log_cap}, taken, 0))"),
        )
    )
    rows, columns, values, sampled_sizes, curvature = np.reshape(
        _collect_bounded(sums, MAX_COMBINATIONS, "target pairs"), (-1, 5)
    ).T
    rows = rows.astype(int)
    columns = columns.astype(int)
    gradient = np.bincount(rows, sampled_sizes, len(target_sizes)) - target_sizes
    return _Dual(
        values.sum() - multipliers @ target_sizes, gradient, rows, columns, curvature
    )


def _newton_step(dual: _Dual) -> np.ndarray:
    """Solve the sparse Newton system using the preconditioned conjugate gradient method.

    The absolute gradient is added to the diagonal as damping. This limits early steps, vanishes near the solution,
    and handles linearly dependent targets, such as those for two columns with the same total.
    """
    size = len(dual.gradient)
    damping = np.abs(dual.gradient) + _TOLERANCE
    diagonal = (
        np.bincount(dual.rows, dual.curvature * (dual.rows == dual.columns), size)
        + damping
    )
    step, residual = np.zeros(size), -dual.gradient
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(10 * size):
        if sq_norm <= _TOLERANCE**2 * initial_sq_norm:
            break
        matvec = (
            np.bincount(dual.rows, dual.curvature * direction[dual.columns], size)
            + damping * direction
        )
        step_size = sq_norm / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return step


def _build_rounding_rules(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Build rules that round each cell's sampling rate to whole copies while staying close to its target word count.

    Documents are rounded up in `draw` order until the `cutoff`, the first that does not fit the word budget. The
    remaining document closest in size to the shortfall is the `filler`, also rounded up if that reduces the error.
    """
    # `draw` is a uniform hash, so its leading bits split any cell into even buckets. Only one bucket needs sorting.
    bits = min(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 2,
        _MAX_SLICE_BITS,
    )
    bucketed_df = docs.withColumn("slice", F.shiftright("draw", 64 - bits))
    cutoff_buckets = (
        bucketed_df.groupBy("cell", "slice")
        .agg(F.sum("size").alias("slice_words"))
        .join(cells, "cell")
        .withColumn(
            "earlier",
            F.expr(
                "sum(slice_words) OVER (PARTITION BY cell ORDER BY slice) - slice_words"
            ),
        )
        .withColumn(
            "room", F.expr("bigint(round((rate - floor(rate)) * words)) - earlier")
        )
        .filter("room BETWEEN 0 AND slice_words")
    )
    cutoffs = store(
        bucketed_df.join(cutoff_buckets, ["cell", "slice"])
        .withColumn(
            "missing",
            F.expr(
                "room + size - sum(size) OVER (PARTITION BY cell, slice ORDER BY draw, row)"
            ),
        )
        .filter("greatest(size, 1) > missing")
        .groupBy("cell")
        .agg(
            F.expr("min(struct(draw, row)) AS cutoff"),
            F.expr("max(missing) AS missing"),
        )
    )
    filler_condition = "struct(draw, row) >= cutoff AND size > 0 AND size < 2 * missing"
    best_filler = F.expr("min(struct(abs(size - missing), draw, row)).row AS filler")
    fillers = (
        spread_join(docs, cutoffs, ["cell"], where=filler_condition)
        .groupBy("cell")
        .agg(best_filler)
    )
    return cells.join(cutoffs, "cell", "left").join(fillers, "cell", "left")
