"""Read and write deduplicated web archives: each payload is stored once, and duplicates become `revisit` records.

Both reads and writes shuffle headers by payload digest, to select originals or to resolve revisits to them.
As in the WARC standard, payloads with the same SHA-1 are treated as identical.

A *captures* DataFrame has the columns `page_id`, `url`, `date`, `http_head` and `payload`.
"""

import gzip
import logging
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.concurrency import map_concurrently
from wardlink.llm.frames import (
    KeyedRows,
    map_batches,
    map_partitions,
    store,
    text_bytes,
)
from wardlink.llm.sieve import sieved_difference
from wardlink.llm.warc_format import FIELDS, decode_records, encode_record
from wardlink.operators.skew import spread_join
from wardlink.sources import storage
from wardlink.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

NO_URL = "about:blank"

_HTML_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_COLUMNS = {
    **dict.fromkeys(FIELDS, "string"),
    "http_head": "binary",
    "payload": "binary",
}
_BATCH_BYTES = 8 << 20


def capture_pages(
    pages_df: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert (`page_id`, `url`, `html`) rows to captures dated `captured_at`, which defaults to now.

    Null HTML becomes an empty payload.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    literal_cols = F.lit(date).alias("date"), F.lit(_HTML_HEAD).alias("http_head")
    return pages_df.select(
        "page_id", "url", *literal_cols, text_bytes("html").alias("payload")
    )


def write_archives(
    captures_df: DataFrame,
    folder: str,
    min_bytes: int = 1_000,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one record per capture, with new headers, to `.warc.gz` files in `folder`, which must not exist yet.

    Among captures sharing a payload of at least `min_bytes`, the one with the largest `page_id` is the `response` and
    the rest are revisits of it; for smaller payloads the revisit overhead outweighs the savings. Each record is its own
    gzip member, and a file exceeds `file_bytes` by at most one record. Files go through Spark's commit protocol, so
    task retries leave no duplicates. A payload is written by the task that reads it; only headers are shuffled.

    Every row produces a record regardless of its id; null ids rank lowest, and ties are broken arbitrarily. A null
    payload defaults to empty, a null URL to `NO_URL` and a null date to the current time. Spaces and control characters
    in headers are percent-encoded. A very large payload is still written as one record and uses a few times its size
    in memory. Other columns are ignored, and empty input produces a folder with no records.
    """
    spark = captures_df.sparkSession
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    defaults = {"url": NO_URL, "date": now, "http_head": _HTML_HEAD, "payload": b""}
    columns = (
        F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()
    )
    with scratch_scope():
        keyed_rows = KeyedRows.of(captures_df.select("page_id", *columns), "page_id")
        record_id = _record_id(
            F.concat_ws(" ", F.lit(storage.qualify_path(spark, folder)), keyed_rows.key)
        )
        derived_cols = {
            "record_id": record_id,
            "payload_digest": F.sha1("payload"),
            "size": F.octet_length("payload"),
        }
        records_df = keyed_rows.select(
            **{name: F.col(name) for name in ("page_id", *defaults)}, **derived_cols
        )
        headers_df = store(records_df.drop("payload"))
        revisits_df = _build_revisit_headers(headers_df.filter(f"size >= {min_bytes}"))
        responses_df = sieved_difference(
            records_df, store(revisits_df.select("row")), headers_df.select("row")
        )
        records_df = responses_df.withColumn(
            "record_type", F.lit("response")
        ).unionByName(
            revisits_df.withColumns(
                {"record_type": F.lit("revisit"), "payload": F.lit(b"")}
            ),
            allowMissingColumns=True,
        )
        members_df = map_partitions(
            records_df,
            partial(_encode, file_bytes=file_bytes),
            "segment int, member binary",
        )
        # The text writer passes raw bytes through, and its line separator restores the zero byte `_encode` stripped.
        writer = members_df.withColumn(
            "member", F.col("member").cast("string")
        ).write.partitionBy("segment")
        writer.text(folder, compression="none", lineSep="\0")
    part_files = storage.glob(
        spark, storage.join(storage.literal(folder), "segment=*", "part-*.txt")
    )
    map_concurrently(
        spark,
        lambda path: storage.rename(
            spark, path, f"{path.removesuffix('.txt')}.warc.gz"
        ),
        part_files,
    )


def read_archives(
    spark: SparkSession, path: str, skip_damaged: bool = False
) -> DataFrame:
    """Read response and revisit records from the `.warc` and `.warc.gz` files at `path`. Each file must be under 2 GB.

    Returns the `warc_format.FIELDS` columns plus `http_head`, `payload` and `payload_bytes`. A response's hex digest is
    computed from its payload; a revisit takes the digest from its header and has a null payload and size. A corrupt
    file raises an error; with `skip_damaged`, a warning is logged and the records before the corruption are kept.
    """
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    files = files.load(storage.literal(path)).select("path", "content")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    payload = F.when(F.col("record_type") == "response", F.col("payload"))
    return map_batches(
        files, partial(_decode_archives, skip_damaged=skip_damaged), schema
    ).withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "payload_digest": F.coalesce(F.sha1(payload), "payload_digest"),
            "payload": payload,
            "payload_bytes": F.octet_length(payload).cast("long"),
        }
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Resolve each revisit from `read_archives` by joining it to the response with the same payload digest.

    Copies `payload_bytes`, the response's `page_id` as `refers_to`, and `payload` unless the caller has dropped that
    column. If several responses match, the one with the largest id is used. Unmatched revisits keep their nulls.
    """
    records_df = store(records_df)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    responses_df, revisits_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    revisit_digests_df = store(revisits_df.select("payload_digest").distinct())
    originals_df = spread_join(
        responses_df, revisit_digests_df, ["payload_digest"], "left_semi"
    )
    max_id_response = F.max(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("original")
    originals_df = store(
        originals_df.groupBy("payload_digest")
        .agg(max_id_response)
        .select("payload_digest", "original.*")
    )
    resolved_df = spread_join(
        revisits_df.drop(*payload_cols), originals_df, ["payload_digest"], "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, folder: str, min_bytes: int = 1_000
) -> DataFrame:
    """Deduplicate existing archives with `write_archives`. Returns the revisits dropped because no response matched."""
    records_df = resolve_revisits(read_archives(spark, source))
    write_archives(records_df.filter("payload IS NOT NULL"), folder, min_bytes)
    return records_df.filter("payload IS NULL")


def _record_id(name: Column) -> Column:
    """Build a name-based UUID, so record ids are deterministic across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_revisit_headers(headers_df: DataFrame) -> DataFrame:
    """Return the revisit headers, each with the record id, URL and date of its original."""
    original_cols = {
        "original_id": "record_id",
        "original_url": "url",
        "original_date": "date",
    }
    original = F.max(
        F.struct(
            "page_id",
            "row",
            *(
                F.col(source_col).alias(alias)
                for alias, source_col in original_cols.items()
            ),
        )
    )
    originals_df = headers_df.groupBy("payload_digest").agg(
        original.alias("original"), F.count("*").alias("n")
    )
    originals_df = store(originals_df.filter("n > 1").drop("n"))
    revisits_df = spread_join(
        headers_df, originals_df, ["payload_digest"], where="row != original.row"
    )
    return store(
        revisits_df.select(
            *headers_df.columns, *(f"original.{name}" for name in original_cols)
        )
    )


def _encode(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[list]:
    """Yield each record's file index within the task and its gzip member with the last byte stripped.

    That byte is zero for records under 16 MB uncompressed. If it is nonzero, an empty gzip member is appended first.
    """
    bytes_written = 0
    for batch in batches:
        chunk_size = max(1, batch.num_rows * _BATCH_BYTES // batch.nbytes)
        for chunk_start in range(0, batch.num_rows, chunk_size):
            members = map(
                encode_record, batch[chunk_start : chunk_start + chunk_size].to_pylist()
            )
            members = [
                member + gzip.compress(b"", mtime=0) if member[-1] else member
                for member in members
            ]
            *offsets, bytes_written = accumulate(
                map(len, members), initial=bytes_written
            )
            yield [
                [offset // file_bytes for offset in offsets],
                [member[:-1] for member in members],
            ]


def _decode_archives(files: pa.RecordBatch, skip_damaged: bool) -> Iterator[list]:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        records, buffered_bytes = [], 0
        try:
            for record in decode_records(content.as_py()):
                records.append(record)
                buffered_bytes += (
                    len(record["payload"])
                    + len(record["http_head"])
                    + len(_COLUMNS) * 64
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield _records_to_columns(records)
                    records, buffered_bytes = [], 0
        except ValueError as error:
            if not skip_damaged:
                raise ValueError(f"{path} is damaged: {error}") from error
            logger.warning("%s is damaged: %s", path, error)
        yield _records_to_columns(records)


def _records_to_columns(records: list[dict]) -> list[list]:
    return [[record[name] for record in records] for name in _COLUMNS]
