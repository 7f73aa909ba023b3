"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each record column to its WARC header field. `WARC-Page-ID` is an extension to the standard.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "WARC-Page-ID",
}

_COMPRESSION_LEVEL = 4
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_record(record: Mapping) -> bytes:
    """Serialize a record as one gzip member, omitting null fields.

    The record must have the keys of `FIELDS`, plus `http_head` and `payload`.
    """
    block = record["http_head"] + record["payload"]
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record[name] is not None
    }
    fields["WARC-Payload-Digest"] = (
        f"sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}"
    )
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{field}: {_escape_field(value)}" for field, value in fields.items()),
            "",
            "",
        ]
    )
    return zlib.compress(
        header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, wbits=31
    )


def decode_records(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive, in the format `encode_record` accepts.

    Raises `ValueError` if the archive is corrupt or truncated.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {line[:20]!r}")
            fields = _read_fields(stream)
            length = int(fields["content-length"])
            if len(block := stream.read(length)) != length:
                raise ValueError("the last record is cut short")
            if fields.get("warc-type") in ("response", "revisit"):
                yield _build_record(fields, block)
    except (EOFError, KeyError, OSError, zlib.error) as error:
        raise ValueError(repr(error)) from error


def _escape_field(value: object) -> str:
    return _INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), str(value))


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    for line in stream:
        if not line.strip():
            break
        if line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip(" ")
            )
        else:
            name, _, value = (
                part.strip().decode(errors="replace") for part in line.partition(b":")
            )
            fields[name := name.lower()] = value
    return fields


def _build_record(fields: Mapping[str, str], block: bytes) -> dict:
    record = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
    header_end = 0
    if block.startswith(b"HTTP/"):
        header_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    digest = _hex_sha1(record["payload_digest"] or "")
    return record | {
        "payload_digest": digest,
        "http_head": block[:header_end],
        "payload": block[header_end:],
    }


def _hex_sha1(digest: str) -> str | None:
    if match := re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower()
    ):
        return match[1] or base64.b32decode(match[2], casefold=True).hex()
    return None
