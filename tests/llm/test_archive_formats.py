"""Tests for reading third-party and corrupt archives. All content is synthetic."""

import base64
import hashlib
import io

import pytest

from logwarden.llm.archive_formats import ArcReader, is_digest_mismatch
from logwarden.llm.warc import batch_records


@pytest.mark.parametrize(
    ("label", "algorithm"), [("sha1", "sha1"), ("SHA-256", "sha256"), ("md5", "md5")]
)
def test_verifies_base32_and_hex_digests(label, algorithm):
    digest = hashlib.new(algorithm, b"content").digest()
    base32 = base64.b32encode(digest).decode()
    for encoded_digest in (base32, base32.lower().rstrip("="), digest.hex()):
        assert not is_digest_mismatch(f"{label}:{encoded_digest}", b"content")
        assert is_digest_mismatch(f"{label}:{encoded_digest}", b"other content")


def test_missing_or_unsupported_digest_is_not_a_mismatch():
    assert not is_digest_mismatch("", b"content")
    assert not is_digest_mismatch("crc32:1234", b"content")


def test_arc_reader_skips_long_malformed_numeric_line():
    malformed_line = b"20010203 " * 100_000 + b"end\n"
    reader = ArcReader(
        io.BytesIO(
            malformed_line
            + b"http://example.com/a b 192.0.2.1 20010203 text/plain 2\nok\n"
        ),
        "a.arc",
    )
    assert [(record.url, record.payload) for record in reader] == [
        ("http://example.com/a%20b", b"ok")
    ]
    assert reader.n_skipped_bytes == len(malformed_line)


def test_batches_records_by_payload_size():
    records = [
        {"http_headers": "", "payload": payload}
        for payload in (b"a" * 60, b"b" * 60, b"c" * 500, None, b"")
    ]
    assert list(batch_records(records, max_bytes=100)) == [
        records[:2],
        records[2:3],
        records[3:],
    ]
