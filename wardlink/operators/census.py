"""Row, admission and patient counts per table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_table_counts(
    tables: Mapping[str, DataFrame], name_col: str, rows_each: str = "1"
) -> DataFrame:
    """Compute `row_count`, `admission_count` and `patient_count` for each table in a single job.

    Table names go in `name_col`. `rows_each` is a SQL expression for each input row's weight in `row_count`.
    """
    spark = next(iter(tables.values())).sparkSession
    weighted_dfs = [
        df.selectExpr(
            f"'{table_name}' AS {name_col}",
            "subject_id",
            "hadm_id",
            f"{rows_each} AS weight",
        )
        for table_name, df in tables.items()
    ]
    # Add a zero-weight placeholder row per table so that empty tables appear with zero counts.
    table_names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias(name_col)
    )
    weighted_dfs.append(
        table_names_df.selectExpr(
            name_col, "NULL AS subject_id", "NULL AS hadm_id", "0 AS weight"
        )
    )
    return (
        reduce(DataFrame.unionByName, weighted_dfs)
        .groupBy(name_col)
        .agg(
            F.expr("sum(weight) AS row_count"),
            F.expr("count(DISTINCT hadm_id) AS admission_count"),
            F.expr("count(DISTINCT subject_id) AS patient_count"),
        )
    )
