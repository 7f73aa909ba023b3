"""Read hospital source tables and write Parquet output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlink.concurrency import map_concurrently
from wardlink.errors import MissingInputError
from wardlink.sources import storage
from wardlink.sources.schemas import OPTIONAL_COLUMNS, TABLES, Columns
from wardlink.sources.scratch import (
    COMPACT_CODEC,
    lasting_scratch,
    create_scratch_folder,
)


class Sources:
    """Hospital source tables keyed by name, loaded lazily and conformed to their declared schemas.

    `opener` returns a DataFrame, or None if the site does not have the table. `report_root` is the
    X-ray report directory; if unset, reports come from the `report_file` column of `cxr_studies`.
    """

    def __init__(
        self,
        spark: SparkSession,
        opener: Callable[[str], DataFrame | None],
        origin: str,
        report_root: str | None = None,
    ):
        self.spark = spark
        self.origin = origin
        self.report_root = report_root
        self._opener = opener
        self._opened: dict[str, DataFrame | None] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources from `<data_dir>/<name>.parquet` files or directories."""

        def load_table(name: str) -> DataFrame | None:
            path = table_path(data_dir, name)
            return (
                spark.read.parquet(storage.literal(path))
                if storage.exists(spark, path)
                else None
            )

        return cls(spark, load_table, str(data_dir))

    @classmethod
    def from_frames(cls, spark: SparkSession, **dataframes: DataFrame) -> Sources:
        """Create sources from existing DataFrames, keyed by table name."""
        return cls(spark, dataframes.get, "the given frames")

    def __contains__(self, name: str) -> bool:
        return self._open(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        if df is None:
            raise MissingInputError(
                f"Source table '{name}' is missing from {self.origin}."
            )
        return df

    def require(self, *names: str) -> list[DataFrame]:
        """Load tables concurrently, raising if a table or required column is missing."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def available(self, *names: str) -> list[str]:
        """Return the subset of the given table names available at this site."""
        exists_flags = map_concurrently(self.spark, self.__contains__, names)
        return [name for name, exists in zip(names, exists_flags) if exists]

    def replace(self, **overrides: DataFrame | None) -> Sources:
        """Return a copy with the given tables overridden. Pass None to exclude a table."""

        def load_table(name: str) -> DataFrame | None:
            return overrides[name] if name in overrides else self._open(name)

        return Sources(self.spark, load_table, self.origin, self.report_root)

    def _open(self, name: str) -> DataFrame | None:
        if name not in self._opened:
            # The DataFrame is memoized, so its scratch data must outlive the job step that first loads it.
            with lasting_scratch():
                df = self._opener(name)
            self._opened[name] = None if df is None else conform_to_schema(df, name)
        return self._opened[name]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns by name and cast them to their declared types."""
    expected_schema = TABLES[table]
    if df.dtypes == list(expected_schema.items()):
        return df
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name
        for name in expected_schema
        if name not in actual_columns | OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise MissingInputError(
            f"Source table '{table}' lacks column(s) {', '.join(missing_columns)}."
        )
    return df.selectExpr(
        *(
            f"try_cast({name if name in actual_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in expected_schema.items()
        )
    )


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items())
    )


def table_path(root: str, name: str) -> str:
    """Return the path of the named Parquet table under `root`."""
    return storage.join(root, f"{name}.parquet")


def write_table(
    df: DataFrame, root: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to `<root>/<name>.parquet`, overwriting existing data, and read it back.

    If `root` is unset, write to a scratch directory that is retained until the application ends.
    """
    spark = df.sparkSession
    path = storage.claim_output(
        spark, table_path(root or create_scratch_folder(spark), name)
    )
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite", compression=COMPACT_CODEC)
    stored_df = spark.read.schema(df.schema).parquet(storage.literal(path))
    return stored_df.select(*df.columns) if partition_by else stored_df
