"""Skew mitigation for workloads dominated by a hot key or a single small file."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.sources import storage

# Keys or groups below this row count are never split. The session config overrides the default.
HOT_ROWS_SETTING = "spark.wardlink.hotGroupRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

_SAMPLES_PER_HOT_KEY = 1_000
_COUNTERS_PER_TASK = 20
_SKETCH_SIZE_BOUNDS = (2_000, 1_000_000)

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Streams have many events per stay, so far fewer stays are enough to flag a placeholder patient as a hot key.
# Those stays are replicated in every micro-batch, so limit the fan-out to a few tasks.
_STREAMED_ROWS_PER_TABLE_ROW = 50
_STREAM_TASKS = 8

# Above this many files, a Spark job counts rows faster than reading footers sequentially.
_MAX_FOOTERS = 16
_SMALL_TASK_BYTES = 16 << 20


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on `keys` with the extra condition `where`, salting keys that are skewed in `rows`.

    A side within the session's broadcast threshold is left for Spark to broadcast. Otherwise, rows with
    hot or null keys are salted, and only the hot keys' `table` rows are replicated per salt. Adaptive query
    execution (AQE) alone is not enough: it detects skew by compressed size, and duplicate rows compress to
    almost nothing. With no hot keys or null skew this is a regular join, so a side that is already
    partitioned by the join keys is not reshuffled.

    Hot keys are detected by sampling `rows`, or `like`, an optional cheaper source of the same keys. Streams
    cannot be sampled, so their hot keys are inferred from frequent values of the first join key in `table`.

    `how` is 'inner', 'left', 'left_semi', 'left_anti' or, without `like` and `where`, 'right'. The result
    has the columns of `rows`, then the non-key columns of `table`; their names must not collide. If a key
    can have many rows on both sides, use `tiles.tiled_join`.
    """
    sample_source_df, columns = rows if like is None else like, rows.columns
    salted_keys = keys[:1] if rows.isStreaming else keys
    non_key_cols = [name for name in table.columns if name not in keys]
    if fits_broadcast(rows if how == "right" else table):
        salt_counts = None
    elif rows.isStreaming:
        salt_counts = _compute_hot_key_salts(
            table, salted_keys, _STREAMED_ROWS_PER_TABLE_ROW
        )
    else:
        salt_counts = (
            None
            if is_small(sample_source_df)
            else _compute_salts_if_skewed(sample_source_df, salted_keys)
        )

    if salt_counts is not None:
        num_salts = _salt_count_expr(salt_counts, salted_keys)
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        # Salt by input partition ID, which is stable across task retries, unlike a random salt.
        partition_id = "_origin" if "_origin" in columns else "spark_partition_id()"
        rows = rows.selectExpr(
            "*",
            f"if({has_null_key}, {partition_id}, {partition_id} % {num_salts}) AS _salt",
        )
        table = table.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt")
        keys = [*keys, "_salt"]
    aliases = {key: f"_table_{key}" for key in keys}
    table = table.selectExpr(
        *(f"{key} AS {aliases[key]}" for key in keys), *non_key_cols
    )
    joined_df = rows.join(
        table,
        F.expr(
            " AND ".join([*(f"{key} = {aliases[key]}" for key in keys), f"({where})"])
        ),
        how,
    )
    if how == "right":
        columns = [
            f"{aliases[name]} AS {name}" if name in aliases else name
            for name in columns
        ]
        if salt_counts:
            # Hot keys always have a match in `rows`, so drop unmatched replicas introduced by salting.
            joined_df = joined_df.filter(
                f"_salt IS NOT NULL OR {_salt_count_expr(salt_counts, [aliases[key] for key in salted_keys])} = 1"
            )
    return joined_df.selectExpr(
        *columns, *([] if how in ("left_semi", "left_anti") else non_key_cols)
    )


def with_origin_partition(rows: DataFrame) -> DataFrame:
    """Record each row's current partition ID as `_origin`, the salt source for chained `spread_join` calls.

    Without it, each join salts by the previous join's partitioning, so salts that collide once stay colocated.
    """
    return (
        rows
        if "_origin" in rows.columns
        else rows.withColumn("_origin", F.spark_partition_id())
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a key or group."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for `table` is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether Parquet footers show too few input rows to fill two tasks, without running a job.

    File size is not a reliable proxy: millions of duplicate rows compress to a few kilobytes.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    if len(files) > _MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    if any(leaf.nodeName() != "LogicalRelation" for leaf in _get_plan_leaves(rows)):
        return False
    return sum(
        storage.read_parquet_row_count(spark, file) for file in files
    ) < 2 * get_hot_key_threshold(spark)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive processing. Large inputs are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = sum(leaf.stats().sizeInBytes() for leaf in _get_plan_leaves(rows))
    return (
        rows.repartition(parallelism)
        if size_bytes < parallelism * _SMALL_TASK_BYTES
        else rows
    )


def _get_plan_leaves(df: DataFrame) -> list:
    """Return the leaf nodes of the analyzed logical plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _compute_hot_key_salts(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> dict[int, int]:
    """Return salt counts by hot key hash.

    A key is hot if its row count times `weight` exceeds the per-task target. The number of hot keys
    is capped at the number of shuffle partitions.
    """
    return _compute_salts_if_skewed(rows, keys, weight) or {}


def _compute_salts_if_skewed(
    rows: DataFrame, keys: Sequence[str], weight: int = 1
) -> dict[int, int] | None:
    """Return salt counts by hot key hash, or None if there are no hot keys and no null-key skew."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, weight * _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark))
    min_size, max_size = _SKETCH_SIZE_BOUNDS
    sketch_size = min(
        max(_COUNTERS_PER_TASK * num_partitions * weight, min_size), max_size
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    top_keys_expr = f"approx_top_k(hashed, {min(num_partitions, sketch_size)}, {sketch_size}) FILTER (WHERE hashed IS NOT NULL)"
    sample_df = rows.sample(fraction, seed=0).selectExpr(
        f"if({keys_not_null}, xxhash64({', '.join(keys)}), NULL) AS hashed"
    )
    non_null_count, null_count, top_keys = sample_df.selectExpr(
        "count(hashed)", "count_if(hashed IS NULL)", top_keys_expr
    ).first()
    rows_per_task = (
        max(get_hot_key_threshold(spark) * fraction, non_null_count / num_partitions)
        / weight
    )
    salt_counts = {
        key_hash: _SALTS_PER_TASK
        << math.ceil(
            math.log2(
                min(
                    count / rows_per_task,
                    num_partitions if weight == 1 else _STREAM_TASKS,
                )
            )
        )
        for key_hash, count in top_keys
        if count > rows_per_task
    }
    return salt_counts if salt_counts or null_count > rows_per_task else None


def _salt_count_expr(salt_counts: Mapping[int, int], keys: Sequence[str]) -> str:
    """Build a SQL expression for each row's salt count.

    Salt counts are powers of two, so a row needs only a few hash set lookups regardless of the number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, count in salt_counts.items():
        hashes_by_count[count].append(f"{key_hash}L")
    hash_expr = f"xxhash64({', '.join(keys)})"
    cases = " ".join(
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if salt_counts else "1"
