"""Convert legacy ARC archives (Burner and Kahle, 1996) to WARC.

An ARC record is a header line followed by the number of bytes it declares. The first record in a
file (filedesc) specifies the version, which determines the header fields. ARC has no record ids,
record types or digests, so the converter derives them.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.archive_files import parse_archives
from terrace.llm.warc import (
    MAX_HEADER_LINE_BYTES,
    RECORD_COLUMNS,
    split_http,
    deduplicate_payloads,
    write_warc,
)

# Header format by version. Old crawlers left spaces in URLs and omitted seconds from dates.
_COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>\S+)"
)
_V2_FIELDS = (
    r"(?P<code>\S+) (?P<checksum>\S+) (?P<location>.+) (?P<offset>\d+) (?P<file>\S+)"
)
_LENGTH = r"(?P<length>\d{1,9})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(f"{_COMMON_FIELDS} {_LENGTH}", re.ASCII),
    2: re.compile(f"{_COMMON_FIELDS} {_V2_FIELDS} {_LENGTH}", re.ASCII),
}

_FILEDESC_PREFIX = "filedesc://"
_STATUS_LINE = re.compile(rb"HTTP/\d(\.\d)? +\d{3}")
_MISSING_IP_VALUES = ("0", "0.0.0.0", "-")
_MISSING_CONTENT_TYPES = ("no-type", "-")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ARC files at `path` (version 1 or 2, uncompressed or gzipped).

    `offset` is in uncompressed bytes, and `date` is ISO 8601 in UTC. `problem` is null for a valid
    record and 'cut off' if the file ends before the declared length. An unparseable byte range
    yields one row with a `problem` and null record fields; parsing resumes at the next header.
    """
    return parse_archives(
        spark,
        path,
        _parse_file,
        "offset bigint, problem string, version int, url string, ip_address string, date string, "
        "content_type string, http_headers binary, payload binary",
    )


def to_warc_records(arc_records: DataFrame, skip_damage: bool = False) -> DataFrame:
    """Convert each row from `read_arc` to a WARC record.

    HTTP and DNS responses map to `response`, filedesc records to `metadata`, and the rest to
    `resource`. The id is a name-based UUID of the archive path and offset, so ids are stable across
    runs and distinct for repeated captures. Truncated records are kept and flagged. An unparseable
    byte range fails the job, or is dropped if `skip_damage` is set.
    """
    url, location = F.col("url"), F.concat_ws("#", "archive", "offset")
    is_http = F.octet_length("http_headers") > 0
    record_type = (
        F.when(
            url.isNull(), F.raise_error(F.concat(F.lit("no ARC record at "), location))
        )
        .when(url.startswith(_FILEDESC_PREFIX), "metadata")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        F.when(is_http, "application/http;msgtype=response")
        .when(
            F.col("content_type").isin(*_MISSING_CONTENT_TYPES),
            "application/octet-stream",
        )
        .otherwise(F.col("content_type"))
    )
    fields = {
        "record_type": record_type,
        "record_id": _uuid5_record_id(location),
        "date": F.col("date"),
        "target_uri": F.replace(url, F.lit(" "), F.lit("%20")),
        "ip_address": F.when(
            ~F.col("ip_address").isin(*_MISSING_IP_VALUES), F.col("ip_address")
        ),
        "content_type": content_type,
        "truncated": F.when(F.col("problem").isNotNull(), "unspecified"),
        "payload_digest": F.sha1("payload"),
        "http_headers": F.col("http_headers"),
        "payload": F.col("payload"),
    }
    null_column = F.lit(None).cast("string")
    records = arc_records.where(url.isNotNull()) if skip_damage else arc_records
    return records.select(
        *(fields.get(name, null_column).alias(name) for name in RECORD_COLUMNS)
    )


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    skip_damage: bool = False,
) -> None:
    """Convert ARC files to a new directory of WARC files with deduplicated payloads.

    See `to_warc_records` and `deduplicate_payloads` for the rules. Empty files yield no records,
    and empty payloads are converted like any other.
    """
    records = to_warc_records(read_arc(spark, arc_path), skip_damage)
    write_warc(deduplicate_payloads(records, min_revisit_bytes, precedence), warc_dir)


def _uuid5_record_id(name: Column) -> Column:
    """Build a record id from a version 5 UUID in the URL namespace (RFC 9562)."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.concat(digest, variant),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*(.)$",
        "<urn:uuid:$1-$2-5$3-$6$4-$5>",
    )


def _parse_file(stream: BinaryIO) -> Iterator[tuple]:
    version, in_corrupt_range = 1, False
    while line := stream.readline(MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        header = _parse_header(line.decode(errors="replace"), version)
        if header:
            url, length = header["url"], int(header["length"])
            block = stream.read(length)
            if url.startswith(_FILEDESC_PREFIX):
                version = 2 if block.startswith(b"2 ") else 1
            problem = "cut off" if len(block) < length else None
            content = split_http(block) if _STATUS_LINE.match(block) else (b"", block)
            metadata = (
                header[name] for name in ("url", "ip_address", "date", "content_type")
            )
            yield offset, problem, version, *metadata, *content
        elif not in_corrupt_range:
            yield offset, "not a record", version, *[None] * 6
        in_corrupt_range = not header


def _parse_header(line: str, version: int) -> dict[str, str] | None:
    # Try every pattern on a filedesc line: it precedes the version, and files may be concatenated.
    patterns = (
        HEADER_PATTERNS.values()
        if line.startswith(_FILEDESC_PREFIX)
        else [HEADER_PATTERNS[version]]
    )
    match = next(filter(None, (pattern.fullmatch(line) for pattern in patterns)), None)
    if not match:
        return None
    try:
        timestamp = datetime.fromisoformat(f"{match['date'][:8]}T{match['date'][8:]}")
    except ValueError:
        return None
    return match.groupdict() | {"date": f"{timestamp.isoformat()}Z"}
