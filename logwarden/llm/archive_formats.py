"""Web archive record formats: read ARC versions 1 and 2, and read and write WARC 1.1."""

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from gzip import BadGzipFile
from typing import BinaryIO

# ARC record header patterns by version. Real-world files have spaces in URLs and content types.
# The atomic group tries only the first candidate date, so a long line of numbers is rejected in linear time.
_ARC_FIELDS = r"(?>(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,14}) )(?P<content_type>.*?)"
_ARC_V2_FIELDS = r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_ARC_HEADER_PATTERNS = {
    1: re.compile(rf"{_ARC_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
    2: re.compile(
        rf"{_ARC_FIELDS} {_ARC_V2_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII
    ),
}
_VERSION_BLOCK_URL = "filedesc:"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_SUPPORTED_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_CHUNK_BYTES = 2**20


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:`` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(declared: str, data: bytes) -> bool:
    """Return whether a declared base32 or hex digest differs from the data's. False for unsupported algorithms."""
    label, _, value = declared.partition(":")
    if (
        algorithm := label.lower().replace("-", "")
    ) not in _SUPPORTED_DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    return value.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt declared length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record's header fields and content, with its byte ``offset`` in the uncompressed ``file``."""

    file: str
    offset: int
    fields: Mapping[str, str]
    http_headers: bytes
    payload: bytes

    @property
    def url(self) -> str:
        """The URL, with spaces and control characters percent-encoded for use in a header."""
        return re.sub(
            r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", self.fields["url"]
        )

    @property
    def date(self) -> str:
        """The archive date in ISO 8601. Missing time digits are zero-filled; invalid dates default to the epoch."""
        digits = self.fields["date"].ljust(14, "0")
        try:
            return (
                datetime.datetime.fromisoformat(
                    f"{digits[:8]}T{digits[8:]}"
                ).isoformat()
                + "Z"
            )
        except ValueError:
            return _UNKNOWN_DATE

    @property
    def record_type(self) -> str:
        """``warcinfo`` for a version block, ``response`` for an HTTP response, and otherwise ``resource``."""
        if self.fields["url"].startswith(_VERSION_BLOCK_URL):
            return "warcinfo"
        return "response" if self.http_headers else "resource"

    @property
    def is_truncated(self) -> bool:
        """Whether the file ended before the declared length."""
        return len(self.http_headers) + len(self.payload) < int(self.fields["length"])

    @cached_property
    def payload_digest(self) -> str:
        """The digest of the content after any HTTP headers."""
        return sha1_digest(self.payload)

    @property
    def record_id(self) -> str:
        """A name-based UUID, so that the identifier is stable across retries and runs."""
        name = f"{self.file} {self.offset} {self.fields['url']} {self.fields['date']} {self.payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def to_warc(self, original: Mapping[str, str] | None = None) -> bytes:
        """Serialize to WARC, as a revisit record if ``original`` (``record_id``, ``url``, ``date``) is given."""
        block = self.http_headers if original else self.http_headers + self.payload
        headers = {
            "WARC-Type": "revisit" if original else self.record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if self.record_type != "warcinfo":
            headers |= {
                "WARC-Target-URI": self.url,
                "WARC-Payload-Digest": self.payload_digest,
            }
            if self.fields["ip"] not in ("-", "0", "0.0.0.0"):
                headers["WARC-IP-Address"] = self.fields["ip"]
        if original:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
        if self.is_truncated:
            headers["WARC-Truncated"] = "unspecified"
        content_type = (
            " ".join(self.fields["content_type"].split()) or "application/octet-stream"
        )
        headers |= {
            "WARC-Block-Digest": sha1_digest(block),
            "Content-Type": (
                "application/http; msgtype=response"
                if self.http_headers
                else content_type
            ),
            "Content-Length": len(block),
        }
        header_lines = "".join(
            f"{name}: {value}\r\n" for name, value in headers.items()
        )
        return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


class ArcReader:
    """Iterates over the records of an ARC file, using the version declared by the most recent version block.

    Lines that fail to parse where a header is expected are counted in ``n_skipped_bytes``. If the compressed
    stream is corrupt, records up to that point are yielded and ``damage`` holds the error message.
    """

    def __init__(self, stream: BinaryIO, file: str) -> None:
        self._stream, self._file = stream, file
        self.n_skipped_bytes = 0
        self.damage: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        try:
            while line := self._stream.readline(_READ_CHUNK_BYTES):
                text, content = line.decode(errors="backslashreplace"), b""
                is_version_block = text.startswith(_VERSION_BLOCK_URL)
                # The v1 pattern also matches v2 headers, so it can parse a block whose version is not yet known.
                if header := _ARC_HEADER_PATTERNS[
                    1 if is_version_block else version
                ].fullmatch(text):
                    fields = header.groupdict()
                    content = _read_up_to(self._stream, int(fields["length"]))
                    if is_version_block:
                        version, fields["content_type"] = (
                            2 if content.startswith(b"2 ") else 1
                        ), "text/plain"
                    yield ArcRecord(self._file, offset, fields, *split_http(content))
                elif line.strip():
                    self.n_skipped_bytes += len(line)
                offset += len(line) + len(content)
        except (EOFError, zlib.error, BadGzipFile) as error:
            self.damage = str(error)


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block. Raise on a malformed or truncated record."""
    while line := stream.readline(_READ_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was due, not {line[:80]!r}")
        headers, name = {}, ""
        while (field := stream.readline().decode(errors="replace")).strip("\r\n"):
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        block = _read_up_to(stream, length := int(headers["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"the file ends within the record {headers.get('warc-record-id')}"
            )
        yield headers, block
