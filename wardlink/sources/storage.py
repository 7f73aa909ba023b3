"""Lightweight file and metadata operations on any Hadoop file system configured in Spark."""

import json
import posixpath
import re
import uuid

from pyspark.sql import SparkSession

from wardlink.errors import ConfigurationError


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def join(root: str, *parts: str) -> str:
    """Join path segments onto a root path or URI."""
    return posixpath.join(str(root), *parts)


def literal(path: str) -> str:
    """Escape glob characters so that the path matches literally when used as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, resolved against the default file system."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map matching files to sizes in bytes, recursing into directories and skipping their marker and hidden files."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    pending = list(filesystem.globStatus(hadoop_path) or ())
    file_sizes = {}
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = filesystem.listStatus(status.getPath())
            pending += [
                child for child in children if not _is_hidden(child.getPath().getName())
            ]
        else:
            file_sizes[status.getPath().toString()] = status.getLen()
    return dict(sorted(file_sizes.items()))


def is_compressed(spark: SparkSession, path: str) -> bool:
    """Return whether the file extension maps to a compression codec."""
    return _get_codec(spark, path) is not None


def _get_codec(spark: SparkSession, path: str):
    filesystem, hadoop_path = _resolve_path(spark, path)
    codec_factory_cls = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return codec_factory_cls(filesystem.getConf()).getCodec(hadoop_path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a plain or compressed UTF-8 file with its line ending, or None if the file is empty."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    codec = _get_codec(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        if codec:
            stream = codec.createInputStream(stream)
        scanner = _get_java_class(spark, "java.util.Scanner")(stream, "UTF-8")
        line = scanner.findWithinHorizon(r"[^\r\n]*+(?:\r\n?|\n)?", 0)
        if error := scanner.ioException():
            raise OSError(f"Cannot read {path}: {error.getMessage()}")
        return line or None
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | list | None:
    """Parse a single-line JSON file. Return None if it is missing or malformed, such as after a partial write."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(first_line(spark, path) or "")
    except json.JSONDecodeError:
        return None


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    input_file_cls = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_cls.open(
        input_file_cls.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        hadoop_path, _resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line file, such as a marker file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def claim_output(spark: SparkSession, path: str) -> str:
    """Mark a path as an output of this library and return it. Raise if it already exists without a marker.

    Only marked paths may be overwritten, which prevents data loss from a misconfigured output directory.
    """
    parent, name = posixpath.split(path)
    marker_path = join(parent, "_outputs", name)
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise ConfigurationError(
                f"{path} holds data that wardlink did not write; choose another folder."
            )
        write_line(
            spark,
            marker_path,
            "Written by wardlink, and replaced when its job runs again.",
        )
    return path


class TemporaryFolder:
    """A temporary directory, created on initialization and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"wardlink-{uuid.uuid4().hex}")
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
