"""Column expressions for formatting and parsing access log lines.

A line is well-formed if it fully matches
``IP - - [dd/Mon/yyyy HH:mm:ss] "METHOD TARGET HTTP/1.1" NNN`` with a valid timestamp. TARGET is
client-controlled and may contain spaces, quotes or a forged line suffix. Fields are therefore located
relative to the start and end of the line, and every pattern here runs in time linear in the line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    try_element_at,
    try_to_timestamp,
    url_decode,
    when,
)

# The service's price endpoint and access log format.
PRICE_PATH = "/api/cryptos"
SYMBOL_PARAM = "symbol"
PROTOCOL = " HTTP/1.1"
LOG_TIME_FORMAT = "dd/MMM/yyyy HH:mm:ss"
ATTACK_MARKER = "\N{SYRINGE}"

_TIMESTAMP_PREFIX = " - - ["
_TIMESTAMP_SUFFIX = '] "'
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_LINE_SUFFIX_PATTERN = r'HTTP/1\.1" \d{3}\z'
_LINE_SUFFIX_LENGTH = len(' HTTP/1.1" 200')
_LINE_PREFIX_PATTERN = rf'\A\S++ - - \[\d\d/{_MONTH_PATTERN}/(?!0000)\d{{4}} \d\d:\d\d:\d\d\] "\S++ (?!{_LINE_SUFFIX_PATTERN})'


def _byte_substring(text: Column, start: Column | int, length: Column | int) -> Column:
    """Extract a substring by byte position to avoid the cost of counting characters."""
    return substring(text.cast("binary"), start, length).cast("string")


def format_access_log(
    ip: Column,
    ts: Column,
    method: Column,
    path: Column,
    query: Column,
    status: Column | int = 200,
) -> Column:
    """Format a request as a log line, using ``-`` for a null IP and an empty string for a null query."""
    return concat(
        coalesce(ip, lit("-")),
        lit(_TIMESTAMP_PREFIX),
        date_format(ts, LOG_TIME_FORMAT),
        lit(_TIMESTAMP_SUFFIX),
        method,
        lit(" "),
        path,
        lit("?"),
        coalesce(query, lit("")),
        lit(f'{PROTOCOL}" '),
        lit(status).cast("string"),
    )


def extract_ip(line: Column) -> Column:
    """Extract the client IP address from a well-formed line."""
    return substring_index(line, " ", 1)


def extract_timestamp(line: Column) -> Column:
    """Extract the timestamp, returning null if and only if the line is not well-formed."""
    matches_format = line.rlike(_LINE_PREFIX_PATTERN) & _byte_substring(
        line, -_LINE_SUFFIX_LENGTH, _LINE_SUFFIX_LENGTH
    ).rlike(rf"\A {_LINE_SUFFIX_PATTERN}")
    ts_text = _byte_substring(
        line,
        octet_length(extract_ip(line)) + (len(_TIMESTAMP_PREFIX) + 1),
        len(LOG_TIME_FORMAT),
    )
    return when(matches_format, try_to_timestamp(ts_text, lit(LOG_TIME_FORMAT)))


def extract_request(line: Column) -> Column:
    """Extract ``METHOD TARGET HTTP/1.1`` from a well-formed line."""
    prefix_length = octet_length(extract_ip(line)) + len(
        _TIMESTAMP_PREFIX + LOG_TIME_FORMAT + _TIMESTAMP_SUFFIX
    )
    return _byte_substring(
        line, prefix_length + 1, octet_length(line) - prefix_length - len('" 200')
    )


def extract_status(line: Column) -> Column:
    """Extract the HTTP status code from a well-formed line."""
    return substring_index(line, " ", -1).try_cast("int")


def extract_symbol_regex(
    line: Column, path: str = PRICE_PATH, param: str = SYMBOL_PARAM
) -> Column:
    """Extract the ASCII alphanumeric prefix of a GET request's first parameter value, or ``""`` if absent."""
    return regexp_extract(line, rf"\QGET {path}?{param}=\E([A-Za-z0-9]+)", 1)


def extract_symbol_delimited(
    line: Column, path: str = PRICE_PATH, param: str = SYMBOL_PARAM
) -> Column:
    """Extract the text from the first parameter value to the next space, for any HTTP method, or null if absent."""
    marker = f"{path}?{param}="
    return when(line.contains(marker), regexp_extract(line, rf"\Q{marker}\E([^ ]*)", 1))


def percent_decode(text: Column) -> Column:
    """Percent-decode once as UTF-8. Invalid bytes become U+FFFD; ``+`` and malformed escapes are preserved.

    Spark's decoder treats ``+`` as a space and fails on a malformed ``%`` escape, which would let an
    attacker evade the classifier, so both are escaped first.
    """
    escaped = replace(
        regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    # The JVM replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    escaped = regexp_replace(escaped, "%[Ee][Dd](?=%[ABab])", "%FF")
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def extract_payload(decoded: Column, param: str = SYMBOL_PARAM) -> Column:
    """Extract the text between the first ``symbol=`` and the last `` HTTP/1.1`` after it, or null if absent."""
    marker = f"{param}="
    # If a delimiter is missing, the prefix or suffix spans the whole string, so the payload length is negative.
    prefix_length = octet_length(substring_index(decoded, marker, 1)) + len(
        marker.encode()
    )
    suffix_length = octet_length(substring_index(decoded, PROTOCOL, -1)) + len(PROTOCOL)
    payload_length = octet_length(decoded) - prefix_length - suffix_length
    return when(
        payload_length >= 0, _byte_substring(decoded, prefix_length + 1, payload_length)
    )


def strip_protocol(text: Column) -> Column:
    """Remove the trailing `` HTTP/1.1``. The input must end with this suffix."""
    return _byte_substring(text, 1, octet_length(text) - len(PROTOCOL))


def query_parameter(query: Column, param: str = SYMBOL_PARAM) -> Column:
    """Return the last value of a query parameter, form-decoded, to match web framework behavior."""
    values = regexp_extract_all(query, lit(rf"(?:\A|&){re.escape(param)}=([^&]*)"), 1)
    return percent_decode(replace(try_element_at(values, lit(-1)), lit("+"), lit(" ")))


def annotate_attack(decoded: Column, attack_type: Column) -> Column:
    """Build the operator alert message: the decoded line followed by its highlighted attack type."""
    return concat(
        decoded,
        lit(f" {ATTACK_MARKER} Type of attack: "),
        attack_type,
        lit(f" {ATTACK_MARKER}"),
    )


def escape_line_breaks(text: Column) -> Column:
    """Percent-encode CR and LF to prevent log injection through decoded requests."""
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
