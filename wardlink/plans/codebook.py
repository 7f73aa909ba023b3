"""Profile the final dataset into a codebook, to document a build and select columns by completeness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, TimestampNTZType

from wardlink.operators.rollup import LIST_PREFIX, attach_rollups
from wardlink.plans.build import Build, run_build
from wardlink.sources.tables import write_table


def dataset_codebook(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full build and profile each of the 95 columns of its final details table."""
    root = run_build(spark, data_dir, output_root).folder.root
    return write_codebook(spark, root, root)


def write_codebook(
    spark: SparkSession,
    build_root: str,
    output_root: str | None = None,
    mode: str = "full",
) -> DataFrame:
    """Write and return the `describe_columns` profile of a completed build's details table, which is not modified.

    A stay's lists repeat on each of its diagnoses, so they are profiled once and weighted by the diagnosis count.
    """
    build = Build.open(spark, build_root, mode)
    details = build.details
    list_columns = [name for name in details.columns if name.startswith(LIST_PREFIX)]
    codebook = describe_columns(details.drop(*list_columns))
    if list_columns:
        stays = build.labels.groupBy("hadm_id").agg(F.count("*").alias("copies"))
        codebook = codebook.unionByName(describe_lists(stays, build.rollups))
    return write_table(codebook, output_root, f"codebook_{mode}")


def describe_lists(stays: DataFrame, rollups: Sequence[DataFrame]) -> DataFrame:
    """Compute `describe_columns` for the list columns `attach_rollups` would add to `stays`, weighted by `copies`.

    `stays` must include every stay in the rollups. Distinct counts and min/max values are then independent of the
    weights, so they are computed directly on the rollups, and only each list's value count is joined to its stay.
    """
    all_list_columns, size_tables, profiles = [], [], []
    for rollup in rollups:
        list_columns = [name for name in rollup.columns if name.startswith(LIST_PREFIX)]
        # Add 1 to the non-null count to distinguish an all-null list (1) from an empty or missing list (0).
        size_exprs = (
            f"if(size({name}) > 0, size(array_compact({name})) + 1, 0) AS {name}"
            for name in list_columns
        )
        all_list_columns += list_columns
        size_tables.append(rollup.selectExpr("hadm_id", *size_exprs))
        profiles.append(describe_columns(rollup.select(*list_columns)))

    size_by_column = F.create_map(
        *(expr for name in all_list_columns for expr in (F.lit(name), F.col(name)))
    )
    metric_exprs = {
        "row_count": "1",
        "missing_rows": "int(tally = 0)",
        "value_count": "greatest(tally - 1, 0)",
    }
    weighted_totals = (
        attach_rollups(stays, size_tables)
        .select("copies", F.explode(size_by_column).alias("column_name", "tally"))
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(copies * {expr}) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )
    return (
        reduce(DataFrame.union, profiles)
        .drop(*metric_exprs)
        .join(weighted_totals, "column_name", "left")
        .fillna(0, list(metric_exprs))
        .withColumn(
            "longest_list", F.expr("if(row_count > 0, coalesce(longest_list, 0), NULL)")
        )
        .select(*profiles[0].columns)
    )


def describe_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Profile scalar and array columns in a single scan, returning one row per column.

    `weight` optionally names a column of row weights. Nulls and empty arrays count as missing. Value counts cover
    non-null scalars and array elements, and distinct counts are exact. Also reports the min and max of integers and
    timestamps, and the maximum length of arrays.
    """
    dtypes = {field.name: field.dataType for field in df.schema if field.name != weight}
    list_columns = [
        name for name, dtype in dtypes.items() if isinstance(dtype, ArrayType)
    ]

    def to_string_array(name: str) -> Column:
        value = F.col(f"`{name}`")
        return (
            value if name in list_columns else F.when(value.isNotNull(), F.array(value))
        ).cast("array<string>")

    def cast_value(target_type: str, source_type: type) -> Column:
        names = [
            name
            for name, dtype in dtypes.items()
            if isinstance(getattr(dtype, "elementType", dtype), source_type)
        ]
        return F.when(
            F.col("column_name").isin(names), F.col("value").cast(target_type)
        )

    stack_args = (
        expr for name in dtypes for expr in (F.lit(name), to_string_array(name))
    )
    unpivoted = df.select(
        F.stack(F.lit(len(dtypes)), *stack_args),
        F.col(weight) if weight else F.lit(1).cast("long"),
    )
    # Add a zero-weight placeholder per column so that every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(dtypes))), F.lit(None), F.lit(0)
    )
    value_stats = (
        unpivoted.union(placeholders)
        .toDF("column_name", "cell", "weight")
        .selectExpr("column_name", "weight", "posexplode_outer(cell) AS (place, value)")
        .groupBy("column_name", "value")
        .agg(
            F.expr("sum(weight) AS copies"),
            F.expr("sum(if(place > 0, 0, weight)) AS cells"),
            F.expr("sum(nvl2(place, 0, weight)) AS empty_cells"),
            F.expr("max(if(weight > 0, coalesce(place + 1L, 0), NULL)) AS reach"),
        )
    )
    number = cast_value("bigint", IntegralType)
    timestamp = cast_value("timestamp_ntz", TimestampNTZType)
    return value_stats.groupBy("column_name").agg(
        F.sum("cells").alias("row_count"),
        F.sum("empty_cells").alias("missing_rows"),
        F.expr("sum(nvl2(value, copies, 0)) AS value_count"),
        F.count("value").alias("distinct_values"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        F.max(F.when(F.col("column_name").isin(list_columns), F.col("reach"))).alias(
            "longest_list"
        ),
    )
