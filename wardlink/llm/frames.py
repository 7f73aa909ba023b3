"""DataFrame helpers shared by the operators: row keys, result columns and intermediate tables."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from wardlink.llm.sieve import prefiltered_join
from wardlink.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Pass these to `build_session` for corpus workloads. They do not affect results.
CORPUS_SETTINGS = {
    # A table's shuffle files can be larger than the corpus and are not needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each text batch are held off-heap, across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def store(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame, temporarily applying `CORPUS_SETTINGS` to limit disk and memory usage."""
    conf = frame.sparkSession.conf
    original_settings = {
        name: original
        for name, value in CORPUS_SETTINGS.items()
        if (original := conf.get(name)) != value
    }
    for name in original_settings:
        conf.set(name, CORPUS_SETTINGS[name])
    try:
        return materialize(frame, folder)
    finally:
        for name, original in original_settings.items():
            conf.set(name, original)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return store(compute(), folder)


def map_batches(
    frame: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each batch using `mapInArrow`; it may yield any number of column lists."""
    return map_partitions(
        frame,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition using `mapInArrow`, casting the column lists it yields to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return frame.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused allocator memory. Workers are reused, so it would count against the executor in later tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with a unique integer row key, so results can be computed on a projection and joined back."""

    frame: DataFrame
    key: str

    @classmethod
    def of(cls, frame: DataFrame, id_column: str) -> KeyedRows:
        """Key by `id_column` if it has unique, non-null integers; otherwise materialize a copy with a surrogate key."""
        key = unique_column_name(frame, "row")
        if isinstance(frame.select(id_column).schema[0].dataType, IntegralType):
            row_count, distinct_count = frame.select(
                F.count("*"), F.count_distinct(id_column)
            ).first()
            if row_count == distinct_count:
                return cls(frame.withColumn(key, F.col(id_column).cast("long")), key)
        return cls(store(frame.withColumn(key, F.monotonically_increasing_id())), key)

    def select(self, **columns: Column) -> DataFrame:
        """Select the row key as `row`, along with the given columns."""
        aliased = (column.alias(name) for name, column in columns.items())
        return self.frame.select(F.col(self.key).alias("row"), *aliased)

    def attach(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Left join `results` by row key and add columns built from a struct of the matching row (null if none)."""
        join_key = unique_column_name(self.frame, "match")
        struct_name = unique_column_name(self.frame, "found")
        result_structs = results.select(
            F.col("row").alias(join_key),
            F.struct(*results.drop("row").columns).alias(struct_name),
        )
        joined = self.frame.join(
            result_structs, F.col(self.key) == F.col(join_key), "left"
        )
        return joined.withColumns(dict(build_columns(F.col(struct_name)))).drop(
            self.key, join_key, struct_name
        )

    def without(self, find_excluded: Callable[[], DataFrame]) -> DataFrame:
        """Return the original DataFrame anti-joined against the `row` keys that `find_excluded` returns."""
        excluded_keys = materialize_result(
            self.frame.sparkSession,
            lambda: find_excluded().select(F.col("row").alias(self.key)),
        )
        return prefiltered_join(self.frame, excluded_keys, "left_anti").drop(self.key)
