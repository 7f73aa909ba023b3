"""CSV reader and writer that match columns by header name, apply declared types and store arrays as JSON."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wardlink.concurrency import map_concurrently
from wardlink.errors import MissingInputError
from wardlink.functions.text import string_literal
from wardlink.functions.times import parse_iso_timestamp
from wardlink.sources import storage
from wardlink.sources.csv_splits import read_cells, read_cells_in_order
from wardlink.sources.schemas import OPTIONAL_COLUMNS, Columns

Header = tuple[str, ...]


def read_csv(
    spark: SparkSession,
    patterns: str | Sequence[str],
    columns: Columns,
    *,
    multiline: bool = True,
    null_tokens: Iterable[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Read plain or compressed CSV files, or directories of them, into one typed DataFrame.

    Columns are matched against each file's header, ignoring case, whitespace and underscores, so
    `StudyDate` matches `study_date`. Values that cannot be cast become null; their rows are kept.
    In string columns, only empty values and `null_tokens` are read as null.

    Large files are split across tasks where possible; see `csv_splits`. Pass `multiline=False` to skip the
    multiline check if no value contains a line break. With `in_order`, each file is read by a single task,
    preserving its row order.
    """
    patterns = [patterns] if isinstance(patterns, str) else list(patterns)
    files_by_header = _group_files_by_header(spark, patterns)
    if not files_by_header:
        raise MissingInputError(
            f"No CSV file with a header matches {', '.join(patterns)}."
        )
    dfs = [
        _scan(
            spark,
            header_line,
            file_sizes,
            columns,
            multiline,
            tuple(null_tokens),
            in_order,
        )
        for header_line, file_sizes in files_by_header.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def write_csv(df: DataFrame, root: str, name: str, compress: bool = True) -> str:
    """Write `<root>/<name>.csv[.gz]`, overwriting any previous output, and return its path.

    The output is a directory of part files, each with a header, so executors can write in parallel.
    """
    path = storage.claim_output(df.sparkSession, csv_path(root, name, compress))
    format_for_csv(df).write.csv(
        path,
        mode="overwrite",
        header=True,
        compression="gzip" if compress else "none",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def format_for_csv(df: DataFrame) -> DataFrame:
    """Serialize timestamps as strings and arrays as JSON, in the format used by `write_csv`."""
    return df.selectExpr(
        *(
            f"{_format_cell_expr(f'`{name}`', dtype)} AS `{name}`"
            for name, dtype in df.dtypes
        )
    )


def csv_path(root: str, name: str, compress: bool = True) -> str:
    """Return the output path that `write_csv` uses for the named table."""
    return storage.join(root, f"{name}.csv.gz" if compress else f"{name}.csv")


def read_header(spark: SparkSession, path: str) -> Header:
    """Return the column names in a file's header, or an empty tuple if the file is empty."""
    return _parse_header(storage.first_line(spark, path))


def _parse_header(header_line: str | None) -> Header:
    return tuple(next(csv.reader([(header_line or "").removeprefix("\ufeff")]), ()))


def _group_files_by_header(
    spark: SparkSession, patterns: Sequence[str]
) -> dict[str, dict[str, int]]:
    files = dict(
        sorted(
            entry
            for pattern in patterns
            for entry in storage.list_data_files(spark, pattern).items()
        )
    )
    files_by_header = defaultdict(dict)
    for path, header_line in zip(
        files, map_concurrently(spark, partial(storage.first_line, spark), files)
    ):
        if _parse_header(header_line):
            files_by_header[header_line][path] = files[path]
    return files_by_header


def _scan(
    spark: SparkSession,
    header_line: str,
    file_sizes: Mapping[str, int],
    columns: Columns,
    multiline: bool,
    null_tokens: Sequence[str],
    in_order: bool,
) -> DataFrame:
    """Read files that share a header and line separator, and cast their columns to the declared types."""
    fields, column_refs = [], {}
    for position, name in enumerate(_parse_header(header_line)):
        if (
            not _normalize_column_name(name)
            or _normalize_column_name(name) in column_refs
        ):
            name = f"_unused_{position}"
        fields.append(StructField(name, StringType()))
        column_refs[_normalize_column_name(name)] = "`" + name.replace("`", "``") + "`"

    missing = [
        c
        for c in columns
        if _normalize_column_name(c) not in column_refs and c not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise MissingInputError(
            f"{min(file_sizes)} lacks column(s) {', '.join(missing)}."
        )

    def build_column_expr(name: str, dtype: str) -> str:
        expr = column_refs.get(_normalize_column_name(name))
        if expr is None:
            return f"CAST(NULL AS {dtype})"
        if null_tokens:
            expr = f"if({expr} IN ({', '.join(map(string_literal, null_tokens))}), NULL, {expr})"
        return _parse_cell_expr(expr, dtype)

    line_end = header_line[len(header_line.rstrip("\r\n")) :] or "\n"
    df = (read_cells_in_order if in_order else read_cells)(
        spark, file_sizes, StructType(fields), line_end, multiline
    )
    return df.selectExpr(
        *(
            f"{build_column_expr(name, dtype)} AS {name}"
            for name, dtype in columns.items()
        )
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def _parse_cell_expr(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    if dtype == "timestamp_ntz":
        return parse_iso_timestamp(expr)
    if dtype in ("int", "bigint"):
        # Tools that store nullable integers as floats write `7.0`. Casting via double would lose
        # precision on 64-bit IDs, so strip the zero fraction from the string instead.
        digits = (
            rf"if(contains({expr}, '.'), regexp_replace({expr}, r'\.0*\z', ''), {expr})"
        )
        return f"try_cast({digits} AS {dtype})"
    if dtype == "array<timestamp_ntz>":
        return f"try_cast(from_json({expr}, 'array<string>') AS {dtype})"
    if dtype.startswith("array"):
        return f"from_json({expr}, '{dtype}')"
    return f"try_cast({expr} AS {dtype})"


def _format_cell_expr(expr: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return f"CAST({expr} AS string)"
    if dtype == "array<timestamp_ntz>":
        return _format_cell_expr(f"CAST({expr} AS array<string>)", "array<string>")
    if dtype.startswith("array"):
        return f"to_json({expr})"
    return expr
