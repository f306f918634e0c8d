"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from terrace.llm.arc import to_warc_records, convert_arc, read_arc
from terrace.llm.warc import (
    RECORD_COLUMNS,
    REVISIT_PROFILE,
    read_warc,
    deduplicate_payloads,
    write_warc,
)
from tests.llm.prose import with_extra_columns
from tests.support import collect_multiset

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: image/gif\r\n\r\n"
# Random bytes plus a line that would be mistaken for a header if the declared length were ignored.
BODY = (
    random.Random(1).randbytes(3_000)
    + b"\nhttp://x.example/ 0 19990101000000 text/html 5\n\r\n"
)


def make_arc_record(
    version: int, url: str, date: str, content_type: str, block: bytes
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version: int, *captures: tuple) -> list[bytes]:
    description = f"{version} 0 Example\nURL IP-address Archive-date\n".encode()
    file_header = ("filedesc://crawl.arc", "19960923142103", "text/plain", description)
    return [make_arc_record(version, *capture) for capture in (file_header, *captures)]


@pytest.fixture
def legacy(tmp_path):
    arc_dir = tmp_path / "arc"
    arc_dir.mkdir()
    v1_records = make_arc_file(
        1,
        ("http://a.example/my page", "199611041420", "image/gif", HTTP_HEADER + BODY),
        (
            "dns:a.example",
            "19961104142100",
            "text/dns",
            b"a.example. 60 IN A 192.0.2.7",
        ),
        ("ftp://a.example/empty", "19961104142101", "no-type", b""),
    )
    duplicate_capture = (
        "http://b.example/",
        "19970101000000",
        "image/gif",
        HTTP_HEADER + BODY,
    )
    small_capture = (
        "http://b.example/small",
        "19970101000001",
        "image/gif",
        HTTP_HEADER + BODY[:999],
    )
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    v2_records = make_arc_file(
        2, duplicate_capture, duplicate_capture, small_capture, small_capture
    )
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (arc_dir / "empty.arc").touch()
    return arc_dir


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(
    spark, setting, legacy, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    convert_arc(spark, str(legacy), str(tmp_path / "warc"))
    warc_df = read_warc(spark, str(tmp_path / "warc")).where(
        "record_type != 'warcinfo'"
    )
    records = warc_df.orderBy("date").collect()
    assert [(row.record_type, row.target_uri, row.payload) for row in records[2:]] == [
        ("response", "http://a.example/my%20page", BODY),
        ("response", "dns:a.example", b"a.example. 60 IN A 192.0.2.7"),
        ("resource", "ftp://a.example/empty", b""),
        *[("revisit", "http://b.example/", b"")] * 2,
        *[("response", "http://b.example/small", BODY[:999])] * 2,
    ]
    assert len({row.record_id for row in records}) == 9
    assert not any(row.problem for row in records)

    original, revisit = records[2], records[5]
    source_uri = f"file:{legacy}/one.arc#{len(make_arc_file(1)[0])}"
    assert original.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"
    assert (original.date, original.ip_address) == ("1996-11-04T14:20:00Z", "192.0.2.7")
    assert (
        original.payload_digest
        == revisit.payload_digest
        == hashlib.sha1(BODY).hexdigest()
    )
    assert (revisit.refers_to, revisit.refers_to_date) == (
        original.record_id,
        original.date,
    )
    assert (revisit.http_headers, revisit.profile) == (HTTP_HEADER, REVISIT_PROFILE)


def test_writes_one_gzip_member_per_record(spark, legacy, tmp_path):
    write_warc(
        to_warc_records(read_arc(spark, str(legacy / "two.arc.gz"))),
        str(tmp_path / "warc"),
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = (
            decompressor.decompress(remaining)
            .removesuffix(b"\r\n\r\n")
            .split(b"\r\n\r\n", 1)
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and int(fields["Content-Length"]) == len(block)
        )
        assert (
            base64.b32decode(fields["WARC-Block-Digest"][5:])
            == hashlib.sha1(block).digest()
        )
        record_types.append(fields["WARC-Type"])
    assert record_types == ["warcinfo", "metadata", *["response"] * 4]


def test_round_trips_edge_case_and_large_records(spark, frame, tmp_path):
    large_payload = BODY * 6_000
    input_df = frame(
        "record_id string, target_uri string, payload binary",
        ("<urn:x:1>", "http://a.example/\r\nWARC-Type: forged", large_payload),
        ("<urn:x:2>", None, large_payload),
        ("<urn:x:3>", None, None),
    ).withColumns(
        {"record_type": F.lit("response"), "payload_digest": F.sha1("payload")}
    )
    missing_columns = dict.fromkeys(
        {*RECORD_COLUMNS} - {*input_df.columns}, F.lit(None).cast("string")
    )
    records_df = with_extra_columns(
        input_df.withColumns(missing_columns), "key", "original"
    )
    write_warc(deduplicate_payloads(records_df), str(tmp_path / "warc"), level=1)
    result_df = read_warc(spark, str(tmp_path / "warc")).where(
        "record_type != 'warcinfo'"
    )
    assert collect_multiset(
        result_df.select("record_type", "target_uri", "refers_to", F.md5("payload"))
    ) == {
        (record_type, uri, refers_to, hashlib.md5(payload).hexdigest()): 1
        for record_type, uri, refers_to, payload in [
            ("revisit", "http://a.example/%0D%0AWARC-Type: forged", "<urn:x:2>", b""),
            ("response", None, None, large_payload),
            ("response", None, None, b""),
        ]
    }


def test_reports_corrupt_arc_records_and_skips_only_when_requested(spark, tmp_path):
    valid_capture = (
        "http://a.example/",
        "19970101000000",
        "text/html",
        HTTP_HEADER + b"whole body",
    )
    file_header, record = make_arc_file(1, valid_capture)
    invalid_date_record = record.replace(b"19970101", b"19971301")
    (tmp_path / "torn.arc").write_bytes(
        file_header + invalid_date_record + record + record[:-8]
    )
    arc_df = read_arc(spark, str(tmp_path))
    problems = [row.problem for row in arc_df.orderBy("offset").collect()]
    assert problems == [None, "not a record", None, "cut off"]
    warc_df = to_warc_records(arc_df, skip_damage=True)
    assert collect_multiset(warc_df.select("truncated")) == {
        (None,): 2,
        ("unspecified",): 1,
    }
    assert warc_df.where("truncated IS NOT NULL").first().payload == b"who"
    with pytest.raises(
        Exception, match=f"no ARC record at .*torn.arc#{len(file_header)}"
    ):
        to_warc_records(arc_df).collect()


def test_reports_corrupt_warc_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain;\r\n charset=utf-8\r\n"
        b"WARC-Block-Digest: sha1:%b\r\ncontent-length: 10\r\n\r\nwhole body\r\n\r\n"
    ) % base64.b32encode(hashlib.sha1(b"whole body").digest())
    corrupt_record = record.replace(b"whole", b"other")
    (tmp_path / "torn.warc").write_bytes(
        record + b"noise\nnoise\n" + corrupt_record + record[:-5]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.problem for row in rows] == [
        None,
        "not a record",
        "wrong digest",
        "cut off",
    ]
    assert rows[0].content_type == "text/plain; charset=utf-8"


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
