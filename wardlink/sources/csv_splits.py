"""Parallel reads of large CSV files.

Spark can split a file only if it is uncompressed and has one record per line. In multiline mode, it reads each
file in a single task. Files that are too large for one input split are therefore handled in one of two ways:

- Uncompressed files are scanned in parallel for multiline records. If there are none, they are split as usual.
- Any other file is decompressed and parsed by a single task, then immediately repartitioned so that casting,
  validation, encoding and writing run in parallel.
"""

import logging
import math
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlink.sources import storage

log = logging.getLogger(__name__)

_CELL_PATTERN = r"""(?:"(?:[^"\r\n]++|"")*+"|(?!")[^,\r\n]*+)"""
# Matches a line that parses the same on its own as within its file: all quotes are closed and it is not just whitespace.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
)

# Approximate gzip compression ratio for clinical text.
_COMPRESSION_RATIO = 4
# Repartition in batches of this many consecutive rows, so adjacent rows stay together and compress well.
_RUN_ROWS = 128


def read_cells(
    spark: SparkSession,
    files: Mapping[str, int],
    schema: StructType,
    line_end: str,
    multiline: bool,
) -> DataFrame:
    """Read CSV values as strings, splitting or repartitioning large files. `files` maps paths to sizes in bytes."""
    split_bytes = _get_split_bytes(spark, sum(files.values()))
    large_files = [path for path, size in files.items() if size > 2 * split_bytes]
    plain = [path for path in large_files if not storage.is_compressed(spark, path)]
    splittable = set(plain) - (
        _find_multiline_files(spark, plain, line_end) if plain and multiline else set()
    )
    # Avoid an unnecessary shuffle when there are already enough files to keep every core busy.
    bytes_per_core = sum(files.values()) / spark.sparkContext.defaultParallelism
    unsplittable = {
        path
        for path in large_files
        if path not in splittable and files[path] > 2 * bytes_per_core
    }
    remaining = files.keys() - splittable - unsplittable

    dfs = (
        [read_cells_in_order(spark, remaining, schema, line_end, multiline)]
        if remaining
        else []
    )
    if splittable:
        dfs.append(
            read_cells_in_order(spark, splittable, schema, line_end, multiline=False)
        )
    if unsplittable:
        log.info(
            "%d large file(s) cannot be split and are parsed by one task each, such as %s",
            len(unsplittable),
            min(unsplittable),
        )
        text_bytes = sum(
            files[path] * (1 if path in plain else _COMPRESSION_RATIO)
            for path in unsplittable
        )
        # Row order within a file is stable, so unlike round-robin partitioning this is deterministic without a sort.
        batch_id = F.expr(f"monotonically_increasing_id() DIV {_RUN_ROWS}")
        df = read_cells_in_order(spark, unsplittable, schema, line_end, multiline)
        dfs.append(
            df.repartition(
                math.ceil(text_bytes / _get_split_bytes(spark, text_bytes)), batch_id
            )
        )
    return reduce(DataFrame.union, dfs)


def read_cells_in_order(
    spark: SparkSession,
    files: Iterable[str],
    schema: StructType,
    line_end: str,
    multiline: bool,
) -> DataFrame:
    """Read CSV values without repartitioning. In multiline mode, each file is read by a single task."""
    return spark.read.csv(
        [storage.literal(path) for path in sorted(files)],
        schema=schema,
        header=True,
        escape='"',
        # This option defaults to NUL, which would drop NUL characters from quoted values.
        charToEscapeQuoteEscaping='"',
        multiLine=multiline,
        # Set the separator explicitly: auto-detection also normalizes it to LF inside quoted values.
        lineSep=line_end if multiline else None,
    )


def _get_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the input split size, in bytes, that Spark would use for a splittable scan."""
    sql_conf = spark._jconf
    bytes_per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def _find_multiline_files(
    spark: SparkSession, files: list[str], line_end: str
) -> set[str]:
    """Return the files with a line that is not a complete record. Any multiline value produces such a line."""
    lines = spark.read.text([storage.literal(path) for path in files], lineSep=line_end)
    uris_df = (
        lines.filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .select("_metadata.file_path")
        .distinct()
    )
    multiline_files = {unquote(uri) for (uri,) in uris_df.collect()}
    # If the file system reports paths that do not match the inputs, conservatively treat every file as multiline.
    return multiline_files if multiline_files <= set(files) else set(files)
