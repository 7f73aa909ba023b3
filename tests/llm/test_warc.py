"""Test lossless round trips and the on-disk format of deduplicated WARC archives. All captures are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from contextlib import nullcontext
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.comparison import count_shuffled_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    table,
    add_conflicting_columns,
)
from wardlink.llm import jobs, warc

LARGE_PAYLOAD = "é" * 500


def iter_gzip_members(archive_dir):
    for path in sorted(archive_dir.rglob("*.warc.gz")):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(data)
            assert decompressor.eof
            data = decompressor.unused_data


def round_trip_warc(spark, rows, archive_dir):
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "payload", "record_type"
    )
    warc.write_archives(
        warc.capture_pages(pages_df, datetime(2020, 1, 2, tzinfo=UTC)), str(archive_dir)
    )
    return collect_sorted_by_id(
        warc.resolve_revisits(warc.read_archives(spark, str(archive_dir))), "page_id"
    )


def build_external_warc_record(record_type, payload, digest_input):
    block = b"HTTP/1.1 404 Not Found\r\nServer: test\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    headers = f"warc-type: {record_type}\r\nWARC-Target-URI:\r\n http://a.example/\r\nWARC-Payload-Digest: sha1:{digest}"
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_last_duplicate_page_is_stored_as_response_record(
    spark, tmp_path, no_broadcast, small_slices
):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" + TextGenerator(
        1
    ).text(300)
    bodies = [LARGE_PAYLOAD] * 20 + ["x" * 999] * 2 + [warc_like_body] * 2
    actual = round_trip_warc(
        spark,
        [(n, f"http://a.example/{n}", body) for n, body in enumerate(bodies)],
        tmp_path / "w",
    )
    assert [bytes(row.payload).decode() for row in actual] == bodies
    assert [row.refers_to for row in actual] == [19] * 19 + [None] * 3 + [23, None]
    assert (actual[0].original_id, actual[0].original_url) == (
        actual[19].record_id,
        "http://a.example/19",
    )
    assert len({row.record_id for row in actual}) == len(bodies)

    members = list(iter_gzip_members(tmp_path / "w"))
    assert (
        len(members) == len(bodies)
        and sum(LARGE_PAYLOAD.encode() in member for member in members) == 1
    )
    for member in members:
        header, block = member.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
        assert (b"WARC-Type: revisit" in header) == (
            b"identical-payload-digest" in header
        )


def test_archived_pages_job_matches_reference(spark, tmp_path):
    generator = TextGenerator(2)
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 1_000,
        "é" * 500,
        *(generator.text(size) for size in range(100, 300, 10)),
    ]
    rows = [
        (page_id, "u", generator.random.choice(bodies))
        for page_id in generator.random.sample(range(-99, 999), 200)
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, body in sorted(rows):
        payload = (body or "").encode()
        last_id = max(
            other_id for other_id, _, other_body in rows if other_body == body
        )
        dedup_fields = (
            ("revisit", last_id)
            if len(payload) >= 1_000 and page_id < last_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields)
        )
    assert (
        collect_sorted_by_id(jobs.archived_pages(spark, str(tmp_path)), "page_id")
        == expected
    )


def test_write_avoids_shuffling_payloads_and_limits_file_size(
    spark, tmp_path, no_broadcast, written, monkeypatch
):
    generator = TextGenerator(3)
    bodies = [generator.text(200) for _ in range(600)]
    captures_df = warc.capture_pages(
        table(
            spark,
            [(n, "u", body) for n, body in enumerate(bodies + bodies[:300])],
            PAGES_SCHEMA,
        )
    )
    captures_df.write.parquet(str(tmp_path / "captures"))
    # Keep the intermediate tables after the call so that its final plan can be re-executed.
    monkeypatch.setattr(warc, "scratch_scope", nullcontext)
    warc.write_archives(
        spark.read.parquet(str(tmp_path / "captures")),
        str(tmp_path / "w"),
        file_bytes=20_000,
    )
    # Each of the two prefilters has a false positive rate of up to 1/64.
    assert count_shuffled_rows(written[-1], "payload") < 2 * 900 / 64
    sizes = [path.stat().st_size for path in (tmp_path / "w").rglob("*.warc.gz")]
    assert len(sizes) > 20 and max(sizes) < 22_000
    assert Counter(
        b"WARC-Type: revisit" in member for member in iter_gzip_members(tmp_path / "w")
    ) == {0: 600, 1: 300}


def test_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, LARGE_PAYLOAD),
        *[(1, "a b\r\nc: d", LARGE_PAYLOAD)] * 2,
        (2, "", None),
        (3, "u", "x" * (17 << 20)),
    ]
    actual = round_trip_warc(spark, rows, tmp_path / "w")
    assert [row.payload_bytes for row in actual] == [1_000, 1_000, 1_000, 0, 17 << 20]
    assert (
        Counter(row.refers_to for row in actual) == {1: 2, None: 3}
        and actual[0].record_type == "revisit"
    )
    assert [row.url for row in actual[:2]] == [warc.NO_URL, "a%20b%0D%0Ac:%20d"]


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    assert round_trip_warc(spark, [], tmp_path / "w") == []
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_warc(spark, [], tmp_path / "w")


def test_deduplicates_third_party_archives(spark, tmp_path):
    payload = bytes(range(256)) * 5
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    response = build_external_warc_record("response", payload, payload)
    (source_dir / "a.warc").write_bytes(
        build_external_warc_record("request", b"", b"") + response * 2
    )
    revisits = build_external_warc_record(
        "revisit", b"", payload
    ) + build_external_warc_record("revisit", b"", b"lost")
    (source_dir / "b.warc.gz").write_bytes(gzip.compress(revisits))

    assert (
        warc.deduplicate_archives(spark, str(source_dir), str(tmp_path / "w")).count()
        == 1
    )
    actual = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "w"))
    ).collect()
    assert sorted(row.record_type for row in actual) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert all(
        row.payload == payload
        and b" 404 " in row.http_head
        and row.url == "http://a.example/"
        for row in actual
    )


def test_corrupt_archive_raises_unless_skipped(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (build_external_warc_record("response", b"some payload", b"") * 2)[:-10]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()
    assert warc.read_archives(spark, str(tmp_path), skip_damaged=True).count() == 1
