"""Parse raw log lines in the ``line`` column into typed fields. Malformed lines never raise errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    length,
    lit,
    regexp_extract,
    split,
    substr,
    substring_index,
    when,
)

from logwarden.functions.logs import (
    strip_protocol,
    extract_payload,
    extract_ip,
    extract_request,
    extract_status,
    extract_timestamp,
    percent_decode,
)
from logwarden.operators.frames import with_column_once


def _with_timestamp(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "ts", extract_timestamp(col("line")))


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Keep the well-formed lines and add their ``ts`` and ``ip``."""
    return (
        _with_timestamp(lines)
        .filter(col("ts").isNotNull())
        .withColumn("ip", extract_ip(col("line")))
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed fields, which are all null for a malformed line.

    The fields are ``ts``, ``ip``, ``request``, ``status_code``, ``http_method``, ``url_path`` and
    ``url_query``. Values are not decoded, trimmed or case-normalized.
    """
    is_valid = col("ts").isNotNull()
    valid_line = when(is_valid, col("line"))
    request = col("request")
    method = substring_index(request, " ", 1)
    target = strip_protocol(substr(request, length(method) + 2))
    path = substring_index(substring_index("_target", "?", 1), " ", 1)
    suffix = substr("_target", length(path) + 1)
    query = when(suffix.startswith("?"), substr(suffix, lit(2))).otherwise(suffix)
    return (
        _with_timestamp(lines)
        .withColumns(
            {
                "is_valid": is_valid,
                "ip": extract_ip(valid_line),
                "request": extract_request(valid_line),
                "status_code": extract_status(valid_line),
            }
        )
        .withColumns({"http_method": method, "_target": target})
        .withColumns({"url_path": path, "url_query": query})
        .drop("_target")
    )


def parse_suspect_log(lines: DataFrame) -> DataFrame:
    """Parse the client IP, timestamp, request and status code from each quarantined line."""
    return parse_access_log(lines).select(
        "line",
        "is_valid",
        col("ip").alias("ip_address"),
        "ts",
        "request",
        "status_code",
    )


def split_log_fields(lines: DataFrame) -> DataFrame:
    """Split each line on spaces and add fields by position.

    This schema exists for compatibility with consumers that expect it. Spaces in a payload shift the fields,
    so the status is correct only if the payload has exactly one. ``parse_access_log`` has no such limitation.
    """
    tokens = split("line", " ", limit=11)

    def join_tokens(first: int, last: int) -> Column:
        return array_join(F.slice(tokens, first + 1, last - first + 1), " ")

    status = regexp_extract(get(tokens, 9), r"(?U)\A\s*([+-]?[0-9]+)\s*\z", 1)
    return lines.withColumns(
        {
            "ip_address": join_tokens(0, 0),
            "time_text": join_tokens(3, 4),
            "request": join_tokens(5, 8),
            "status_code": when(status != "", status.try_cast("int")),
        }
    )


def decode_payloads(lines: DataFrame) -> DataFrame:
    """Add ``decoded``, the percent-decoded line, and its ``payload``, which may be null."""
    decoded = lines.withColumn("decoded", percent_decode(col("line")))
    return with_column_once(decoded, "payload", extract_payload(col("decoded")))


def extract_logged_payloads(lines: DataFrame) -> DataFrame:
    """Add ``decoded`` and ``payload``, keeping lines with a non-null (possibly empty) payload."""
    return decode_payloads(lines).filter(col("payload").isNotNull())


def extract_quarantined_payloads(lines: DataFrame) -> DataFrame:
    """Extract ``payload`` from an already decoded log, keeping well-formed lines where it is non-empty."""
    with_payload = with_column_once(
        filter_well_formed(lines), "payload", extract_payload(col("line"))
    )
    return with_payload.filter(col("payload") != "")
