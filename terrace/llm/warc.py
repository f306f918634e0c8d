"""Read and write WARC 1.1 archives (ISO 28500), and deduplicate their payloads.

A record is a row of `RECORD_COLUMNS`. Its content block is `http_headers` (empty for non-HTTP
records) followed by `payload`. `payload_digest` is the payload's SHA-1 in lower-case hex.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.archive_files import parse_archives, write_archives
from terrace.llm.documents import nest_row, unnest_row
from terrace.scratch import materialize

# Columns that map directly to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_COLUMNS = (*HEADER_FIELDS, "payload_digest", "http_headers", "payload")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_LINE_BYTES = 2**20

_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1F\x7F]")
_BASE32_SHA1 = re.compile(r"(?i)sha1:([A-Z2-7]{32})")


def deduplicate_payloads(
    records: DataFrame, min_bytes: int = 1000, precedence: Column | None = None
) -> DataFrame:
    """Replace non-truncated responses that have duplicate payloads with revisit records.

    The response with the highest `precedence` keeps its payload, and the revisits refer to it. By
    default this is the earliest, nulls last. Ties go to the highest record id. Payloads under
    `min_bytes` and other record types are unchanged. Record ids must be unique.
    """
    if precedence is None:
        precedence = -F.unix_micros(F.try_to_timestamp("date"))
    is_eligible = (
        (F.col("record_type") == "response")
        & F.col("truncated").isNull()
        & (F.octet_length("payload") >= min_bytes)
    )
    # Give each ineligible record a unique key to avoid join skew.
    join_key = F.when(is_eligible, F.col("payload_digest")).otherwise(
        F.col("record_id")
    )
    nested = nest_row(
        records, key=join_key, precedence=precedence, eligible=is_eligible
    )
    candidate = F.struct("precedence", "row.record_id", "row.target_uri", "row.date")
    originals = (
        nested.where("eligible")
        .groupBy("key")
        .agg(F.max(candidate).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_duplicate = F.col("original.record_id") != F.col("row.record_id")
    revisit_fields = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    fields = {
        name: F.when(is_duplicate, value).otherwise(F.col("row")[name])
        for name, value in revisit_fields.items()
    }
    return unnest_row(nested.join(materialize(originals), "key", "left"), **fields)


def write_warc(records: DataFrame, output_dir: str, level: int = 4) -> None:
    """Write one `*.warc.gz` file per partition to a new directory.

    Each file starts with a warcinfo record. Null fields are omitted, null blocks are written as
    empty, and control characters in fields are percent-encoded. Columns outside `RECORD_COLUMNS`
    are ignored. `level` is the gzip compression level.
    """
    write_archives(
        records.select(*RECORD_COLUMNS), _serialize_file, output_dir, ".warc", level
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path` as rows of `archive`, `offset`, `problem` and `RECORD_COLUMNS`.

    `offset` is in uncompressed bytes. `problem` is null for a valid record, and reports a truncated
    block or a digest mismatch. An unparseable section yields one row with a problem and null record
    columns, and parsing resumes after it. Revisit records use their declared payload digest.
    """
    string_fields = ", ".join(
        f"{name} string" for name in (*HEADER_FIELDS, "payload_digest")
    )
    schema = f"offset bigint, problem string, {string_fields}, http_headers binary, payload binary"
    return parse_archives(spark, path, _parse_file, schema)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and body."""
    blank_line = _BLANK_LINE.search(block)
    body_start = blank_line.end() if blank_line else len(block)
    return block[:body_start], block[body_start:]


def _serialize_file(records: Iterator[dict]) -> Iterator[bytes]:
    if first := next(records, None):
        warcinfo = {
            "record_type": "warcinfo",
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, str(first['record_id'])).urn}>",
            "date": first["date"],
            "content_type": "application/warc-fields",
            "payload": b"software: terrace\r\nformat: WARC File Format 1.1\r\n",
        }
        yield from map(_serialize_record, chain([warcinfo, first], records))


def _serialize_record(record: Mapping) -> bytes:
    block = (record.get("http_headers") or b"") + (record.get("payload") or b"")
    lines = ["WARC/1.1"]
    for column, field in HEADER_FIELDS.items():
        if (value := record.get(column)) is not None:
            lines.append(
                f"{field}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}"
            )
    if digest := record.get("payload_digest"):
        lines.append(
            f"WARC-Payload-Digest: {_format_sha1_label(bytes.fromhex(digest))}"
        )
    lines.append(
        f"WARC-Block-Digest: {_format_sha1_label(hashlib.sha1(block).digest())}"
    )
    lines.append(f"Content-Length: {len(block)}")
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def _format_sha1_label(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_label(label: str | None) -> str | None:
    match = _BASE32_SHA1.fullmatch(label or "")
    return match and base64.b32decode(match[1], casefold=True).hex()


def _parse_file(stream: BinaryIO) -> Iterator[tuple]:
    is_resyncing = False
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        fields = _read_fields(stream) if _VERSION_LINE.fullmatch(line) else {}
        length = fields.get("content-length", "")
        is_record = length.isdecimal() and len(length) <= 9
        if is_record:
            yield offset, *_parse_record(fields, stream.read(int(length)))
        elif not is_resyncing:
            yield offset, "not a record", *[None] * len(RECORD_COLUMNS)
        is_resyncing = not is_record


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(MAX_HEADER_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _parse_record(fields: Mapping[str, str], block: bytes) -> tuple:
    problem = None
    if len(block) < int(fields["content-length"]):
        problem = "cut off"
    elif _parse_sha1_label(fields.get("warc-block-digest")) not in (None, _sha1(block)):
        problem = "wrong digest"
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    is_revisit = fields.get("warc-type") == "revisit"
    digest = (
        _parse_sha1_label(fields.get("warc-payload-digest"))
        if is_revisit
        else _sha1(payload)
    )
    header_values = (fields.get(field.lower()) for field in HEADER_FIELDS.values())
    return problem, *header_values, digest, http_headers, payload


def _sha1(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()
