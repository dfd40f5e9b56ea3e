"""Round-trip tests for ARC-to-WARC conversion. The crawl data and file corruption are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import col

from logwarden.llm.warc import convert_arc_to_warc, read_warc
from tests.support import assert_rows, rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Binary payload containing bytes that resemble ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\nhttp://fake.example/ 192.0.2.9 20010101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def record(version, url, content, date="20010203040506", content_type="text/html"):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_records(version, *captures):
    version_block = record(
        version, "filedesc://crawl.arc", f"{version} 0 Test\nURL IP-address\n".encode()
    )
    return [version_block, *(record(version, *capture) for capture in captures)]


@pytest.fixture
def convert(spark, tmp_path):
    def write_and_convert(files, **options):
        source_dir = tmp_path / "old crawl"
        target_dir = tmp_path / "new crawl"
        source_dir.mkdir(exist_ok=True)
        for name, content in files.items():
            (source_dir / name).parent.mkdir(exist_ok=True)
            (source_dir / name).write_bytes(content)
        report_df = convert_arc_to_warc(
            spark, str(source_dir), str(target_dir), **options
        )
        return report_df, read_warc(spark, str(target_dir))

    return write_and_convert


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("name", ["a é%.arc", "a.arc.gz"])
def test_conversion_preserves_record_type_date_and_payload(convert, version, name):
    captures = make_arc_records(
        version,
        (
            "http://a.example/a b",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
            "19991231235959",
            "text/html; charset=x",
        ),
        ("http://a.example/empty", HTTP_HEADERS, "200102030405"),
        ("ftp://a.example/big", b"x" * 3_000_000, "20011399000000"),
    )
    report_df, warc_df = convert(
        {
            name: b"".join(
                map(gzip.compress, captures) if name.endswith("gz") else captures
            )
        }
    )
    assert_rows(
        report_df.select("n_records", "n_revisits", "n_skipped_bytes", "damage"),
        [(4, 0, 0, None)],
    )
    expected = [
        (
            "warcinfo",
            None,
            "2001-02-03 04:05:06",
            f"{version} 0 Test\nURL IP-address\n".encode(),
        ),
        (
            "response",
            "http://a.example/a%20b",
            "1999-12-31 23:59:59",
            HEADER_LIKE_PAYLOAD,
        ),
        ("response", "http://a.example/empty", "2001-02-03 04:05:00", b""),
        ("resource", "ftp://a.example/big", "1970-01-01 00:00:00", b"x" * 3_000_000),
    ]
    assert_rows(
        warc_df.filter("is_intact").selectExpr(
            "record_type", "url", "string(date)", "payload"
        ),
        expected,
    )


def test_writes_each_record_as_deterministic_gzip_member_in_standard_layout(
    convert, tmp_path
):
    def convert_to_bytes():
        convert(
            {
                "a.arc": b"".join(
                    make_arc_records(1, ("http://a.example/", HTTP_HEADERS + b"body"))
                )
            }
        )
        return (tmp_path / "new crawl" / "a.arc.warc.gz").read_bytes()

    def digest(data):
        return b"sha1:" + base64.b32encode(hashlib.sha1(data).digest())

    decompressor = zlib.decompressobj(31)
    assert decompressor.decompress(content := convert_to_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert re.sub(
        rb"uuid:[-0-9a-f]{36}", b"uuid:ID", gzip.decompress(decompressor.unused_data)
    ).split(b"\r\n", 11) == [
        b"WARC/1.1",
        b"WARC-Type: response",
        b"WARC-Record-ID: <urn:uuid:ID>",
        b"WARC-Date: 2001-02-03T04:05:06Z",
        b"WARC-Target-URI: http://a.example/",
        b"WARC-Payload-Digest: " + digest(b"body"),
        b"WARC-IP-Address: 192.0.2.1",
        b"WARC-Block-Digest: " + digest(HTTP_HEADERS + b"body"),
        b"Content-Type: application/http; msgtype=response",
        b"Content-Length: 37",
        b"",
        HTTP_HEADERS + b"body\r\n\r\n",
    ]
    assert convert_to_bytes() == content


@pytest.mark.parametrize(
    ("options", "revisits"),
    [
        (
            lambda: {},
            [("a:late", "b:early"), ("b:tie", "b:early"), ("b:empty", "a:empty")],
        ),
        (
            lambda: {"min_revisit_bytes": 1, "precedence": col("url")},
            [("b:early", "a:late"), ("b:tie", "a:late")],
        ),
    ],
    ids=["by date", "by url"],
)
def test_deduplicates_payloads_across_files_as_revisit_records(
    convert, options, revisits
):
    response = HTTP_HEADERS + b"same"
    files = {
        "1/crawl.arc": make_arc_records(
            1, ("a:late", response, "20020101"), ("a:empty", HTTP_HEADERS)
        ),
        "2/crawl.arc": make_arc_records(
            2,
            ("b:early", response),
            ("b:tie", response),
            ("b:empty", HTTP_HEADERS),
            ("b:other", response + b"!"),
        ),
    }
    _, warc_df = convert(
        {name: b"".join(captures) for name, captures in files.items()}, **options()
    )
    url_by_id = dict(rows(warc_df.select("record_id", "url")))
    revisit_rows = rows(
        warc_df.filter("record_type = 'revisit'").select(
            "url", "refers_to", "payload", "http_headers"
        )
    )
    assert len(url_by_id) == 8
    assert sorted(
        (url, url_by_id[original_id]) for url, original_id, *_ in revisit_rows
    ) == sorted(revisits)
    assert {row[2:] for row in revisit_rows} == {(b"", HTTP_HEADERS.decode())}


def test_reports_corruption_and_recovers_surrounding_records(convert):
    version_block, first, second = make_arc_records(
        1, ("a:1", HTTP_HEADERS + b"first"), ("a:2", HTTP_HEADERS + b"second")
    )
    files = {
        "junk.arc": version_block + b"no header\n" + first + second[:-4],
        "cut.arc.gz": gzip.compress(version_block) + gzip.compress(second)[:30],
        "joined.arc": b"".join(
            make_arc_records(2, ("b:1", b"two")) + make_arc_records(1, ("b:2", b"one"))
        ),
        "ignored.txt": first,
    }
    report_df, warc_df = convert(files)
    summary_df = report_df.selectExpr(
        "substring_index(arc_file, '/', -1)",
        "n_records",
        "n_skipped_bytes",
        "isnull(damage)",
    )
    assert_rows(
        summary_df,
        [
            ("junk.arc", 3, 10, True),
            ("cut.arc.gz", 1, 0, False),
            ("joined.arc", 4, 0, True),
        ],
    )
    expected = [
        ("a:1", b"first", False),
        ("a:2", b"sec", True),
        ("b:1", b"two", False),
        ("b:2", b"one", False),
    ]
    assert_rows(
        warc_df.dropna(subset=["url"]).select("url", "payload", "is_truncated"),
        expected,
    )


def test_empty_input_returns_no_rows(convert):
    assert all(df.isEmpty() for df in convert({"empty.arc": b""}))
