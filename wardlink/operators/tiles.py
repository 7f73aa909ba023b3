"""Skewed many-to-many joins.

A join key's cost is the product of its row counts on both sides: 20,000 rows per side is a small input, but takes
400 million comparisons. Each dense key's Cartesian product is therefore split into a grid of tiles distributed
across tasks. Each left row is replicated across one band (grid row) and each right row across one grid column, so
every pair is compared in exactly one tile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.skew import get_hot_key_threshold, spread_join
from wardlink.sources.scratch import materialize

# A key is dense if it has more right-side rows than this. The session config overrides the default.
DENSE_KEY_THRESHOLD_SETTING = "spark.wardlink.crowdedKeyRows"
DEFAULT_DENSE_KEY_THRESHOLD = 200

# Tiles are hash-partitioned, so several per task are needed to balance the load. More would only add replication.
_TILES_PER_TASK = 16


def get_dense_key_threshold(spark: SparkSession) -> int:
    """Return the right-side row count above which a key's cost is measured in pairs rather than rows."""
    return int(
        spark.conf.get(DENSE_KEY_THRESHOLD_SETTING, str(DEFAULT_DENSE_KEY_THRESHOLD))
    )


def tiled_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], where: str = "true"
) -> DataFrame:
    """Inner join like `spread_join`, distributing keys that are dense in `table` across tasks by pair count.

    Rows with dense keys are materialized and counted exactly on both sides, with no limit on the number of
    such keys. All other keys use `spread_join`. Both inputs are read more than once.
    """
    spark, keys = rows.sparkSession, list(keys)
    key_counts_df = (
        table.dropna(subset=keys).groupBy(keys).agg(F.count("*").alias("_partners"))
    )
    dense_keys_df = materialize(
        key_counts_df.filter(f"_partners > {get_dense_key_threshold(spark)}")
    )
    if dense_keys_df.isEmpty():
        return spread_join(rows, table, keys, where=where)

    def materialize_dense_rows(df: DataFrame) -> DataFrame:
        # Hashed row IDs distinguish duplicate rows; materializing keeps them stable across task retries.
        dense_df = spread_join(df, dense_keys_df, keys, "left_semi")
        return materialize(
            dense_df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
        )

    dense_left_df = materialize_dense_rows(rows)
    dense_right_df = materialize_dense_rows(table)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    grids_df = materialize(
        _compute_tile_grids(
            dense_left_df.groupBy(keys)
            .agg(F.count("*").alias("_rows"))
            .join(dense_keys_df, keys),
            num_partitions,
        )
    )

    def replicate_to_tiles(df: DataFrame, tiles_expr: str) -> DataFrame:
        replicated_df = spread_join(df, grids_df, keys).selectExpr(
            *df.drop("_draw").columns, f"explode({tiles_expr}) AS _tile"
        )
        # Tiles are small in bytes, so set an explicit partition count to stop AQE coalescing them into one task.
        return replicated_df.repartition(num_partitions, *keys, "_tile")

    band_start = "pmod(_draw, _bands) * _columns"
    column_index = "pmod(_draw, _columns)"
    tiled_df = replicate_to_tiles(
        dense_left_df, f"sequence({band_start}, {band_start} + _columns - 1)"
    ).join(
        replicate_to_tiles(
            dense_right_df, f"sequence({column_index}, _bands * _columns - 1, _columns)"
        ).hint("merge"),
        [*keys, "_tile"],
    )
    non_dense_df = spread_join(
        rows, spread_join(table, dense_keys_df, keys, "left_anti"), keys, where=where
    )
    return non_dense_df.union(tiled_df.filter(where).select(*non_dense_df.columns))


def _compute_tile_grids(key_counts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute `_bands` and `_columns` per key. Near-square tiles minimize replication for a given tile count."""
    pairs_per_tile = get_hot_key_threshold(
        key_counts_df.sparkSession
    ) * get_dense_key_threshold(key_counts_df.sparkSession)
    num_tiles = f"ceil(least(double(_rows) * _partners / {pairs_per_tile}, {_TILES_PER_TASK * num_partitions}))"
    num_columns = f"least(greatest(bigint(round(sqrt({num_tiles} * _partners / _rows))), 1), {num_tiles})"
    return key_counts_df.selectExpr(
        "* EXCEPT (_rows, _partners)",
        f"ceil({num_tiles} / {num_columns}) AS _bands",
        f"{num_columns} AS _columns",
    )
