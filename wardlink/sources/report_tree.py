"""Read X-ray report text from a directory tree of many small files."""

import errno
import logging
import os
import random
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.text import decode_report
from wardlink.operators.bloom import prefilter_by_keys
from wardlink.operators.skew import is_small, spread_join
from wardlink.sources import storage
from wardlink.sources.scratch import materialize

log = logging.getLogger(__name__)

# Object stores have high latency but handle parallel requests well, so each task issues concurrent reads.
MAX_CONCURRENT_READS = 16
# Backoff in seconds, before jitter, for each retry of the failed reads.
RETRY_DELAYS = (0.2, 1.0, 4.0)

# Paths are never opened if they are absolute or contain an empty, `.` or `..` segment, a backslash or a NUL.
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|[\\\x00]"
# Errors meaning that no file exists at the path. They are permanent, so they are not retried.
_FILE_NOT_FOUND_ERRNOS = (
    errno.ENOENT,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ELOOP,
)

# A factory, called within a task, returning a function that reads the bytes at a path relative to the root.
Connector = Callable[[], Callable[[str], bytes]]


def attach_report_text(
    studies: DataFrame,
    report_root: str | None,
    *,
    retry_waits: Sequence[float] = RETRY_DELAYS,
    connect: Connector | None = None,
) -> DataFrame:
    """Add `report_text`, `read_status` and `read_error` for the report at each row's `report_path`.

    If `report_root` is set, executors read each referenced file once. The tree is not listed, so its size
    does not matter. Otherwise, `report_file` must already contain the file's bytes. The status is
    `no_path`, `missing`, `empty`, `bad_encoding` or `ok`; only `ok` rows have text.

    Failed reads are retried after each delay in `retry_waits`. Exhausting the retries does not fail the job: the row
    is marked `missing`, `read_error` holds the last error, and a warning logs the failure count. `connect` overrides
    the PyArrow client. If PyArrow does not support the URI scheme or lacks the session's credentials, this falls back
    to Spark's reader, which lists the tree and cannot distinguish empty files from missing ones.
    """
    if report_root is None:
        studies = studies.withColumn("read_error", F.lit(None).cast("string"))
    else:
        reports = _fetch_reports(
            studies,
            storage.qualify_path(studies.sparkSession, report_root),
            retry_waits,
            connect,
        )
        studies = spread_join(
            studies.drop("report_file", "read_error"), reports, ["report_path"], "left"
        )
    text_expr = f"CASE WHEN report_path <> '' THEN {decode_report('report_file')} END"
    status_expr = """CASE WHEN report_path IS NULL OR report_path = '' THEN 'no_path'
                     WHEN report_file IS NULL THEN 'missing'
                     WHEN length(report_file) = 0 THEN 'empty'
                     WHEN report_text IS NULL THEN 'bad_encoding'
                     ELSE 'ok' END"""
    return (
        studies.withColumn("report_text", F.expr(text_expr))
        .withColumn("read_status", F.expr(status_expr))
        .selectExpr("* EXCEPT (report_file, read_error)", "read_error")
    )


def _fetch_reports(
    studies: DataFrame,
    root_uri: str,
    delays: Sequence[float],
    connect: Connector | None,
) -> DataFrame:
    """Fetch the referenced files into a materialized DataFrame of `report_path`, `report_file` and `read_error`."""
    spark = studies.sparkSession
    paths = (
        studies.select("report_path")
        .filter(f"NOT report_path RLIKE r'{_UNSAFE_PATH_PATTERN}'")
        .distinct()
    )
    if (
        connect is None
        and not _is_arrow_accessible(root_uri)
        and storage.exists(spark, root_uri)
    ):
        log.warning(
            "PyArrow cannot open %s, so Spark lists and reads the whole tree.", root_uri
        )
        return materialize(
            prefilter_by_keys(_read_binary_files(studies, root_uri), paths)
        )

    # Rows are small but each triggers a file read, so partitioning by size alone would create too few tasks.
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_small(studies):
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    max_workers = (
        1 if connect is None and root_uri.startswith("file:") else MAX_CONCURRENT_READS
    )
    read_files = _make_file_reader(
        connect or _make_connector(root_uri), tuple(delays), max_workers
    )
    fetched = paths.repartition(num_partitions).withColumn(
        "fetched", read_files("report_path")
    )
    reports = materialize(fetched.select("report_path", "fetched.*"))
    error_count, sample_error = reports.selectExpr(
        "count(read_error)", "min(report_path || ': ' || read_error)"
    ).first()
    if error_count:
        log.warning(
            "%d report file(s) below %s could not be read, such as %s",
            error_count,
            root_uri,
            sample_error,
        )
    return reports


def _read_binary_files(studies: DataFrame, root_uri: str) -> DataFrame:
    options = dict.fromkeys(
        ("recursiveFileLookup", "ignoreCorruptFiles", "ignoreMissingFiles"), True
    )
    return studies.sparkSession.read.load(
        storage.literal(root_uri), "binaryFile", **options
    ).selectExpr(
        f"substr(path, {len(root_uri.rstrip('/')) + 2}) AS report_path",
        "content AS report_file",
        "string(NULL) AS read_error",
    )


def _to_arrow_uri(root_uri: str) -> str:
    return f"s3:{root_uri[4:]}" if root_uri.startswith("s3a:") else root_uri


def _is_arrow_accessible(root_uri: str) -> bool:
    if root_uri.startswith("file:"):
        return True
    try:
        filesystem, root = fs.FileSystem.from_uri(_to_arrow_uri(root_uri))
        return filesystem.get_file_info(root).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _make_connector(root_uri: str) -> Connector:
    """Create a connector for `root_uri`. Like all executor-side code here, it needs only PyArrow, not this package."""
    arrow_uri = _to_arrow_uri(root_uri)

    def connect_local() -> Callable[[str], bytes]:
        prefix = os.path.realpath(root_uri.removeprefix("file:")).rstrip("/") + "/"

        def read(path: str) -> bytes:
            if not os.path.realpath(prefix + path).startswith(prefix):
                raise FileNotFoundError(path)
            with open(prefix + path, "rb") as file:
                return file.read()

        return read

    def connect_remote() -> Callable[[str], bytes]:
        filesystem, root = fs.FileSystem.from_uri(arrow_uri)

        def read(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root.rstrip('/')}/{path}", compression=None
            ) as stream:
                return stream.read()

        return read

    return connect_local if root_uri.startswith("file:") else connect_remote


def _make_file_reader(connect: Connector, delays: Sequence[float], max_workers: int):
    """Create an Arrow UDF mapping relative paths to file bytes or the last error. Both are null for missing files."""

    def try_read_batch(paths: list[str]) -> list[tuple]:
        def try_read(path: str) -> tuple:
            try:
                return read(path), None
            except (OSError, pa.ArrowException) as error:
                is_missing = (
                    isinstance(error, FileNotFoundError)
                    or getattr(error, "errno", None) in _FILE_NOT_FOUND_ERRNOS
                )
                return None, None if is_missing else repr(error)

        try:
            read = connect()
        except (OSError, pa.ArrowException) as error:
            return [(None, repr(error))] * len(paths)
        with ThreadPoolExecutor(max_workers) as pool:
            return list((pool.map if max_workers > 1 else map)(try_read, paths))

    @F.arrow_udf("report_file binary, read_error string")
    def read_files(batch: pa.Array) -> pa.Array:
        paths = batch.to_pylist()
        results = dict(zip(paths, try_read_batch(paths)))
        # Back off once per batch, with jitter so that tasks do not all retry against the store at the same time.
        for delay in delays:
            if failed_paths := [path for path, (_, error) in results.items() if error]:
                time.sleep(delay * random.uniform(0.5, 1.5))
                results.update(zip(failed_paths, try_read_batch(failed_paths)))
        result_type = pa.struct({"report_file": pa.binary(), "read_error": pa.string()})
        return pa.array([results[path] for path in paths], result_type)

    return read_files.asNondeterministic()
