"""Pseudonymize PII (identifiers, dates and addresses) with format-preserving encryption.

Each candidate is validated (check digits, calendar, ranges), ranked among the values of its format, and
encrypted with a Feistel permutation. The pseudonym preserves the original's length and validity and
depends only on the value and the key. Equal values therefore remain linkable across documents without a
shuffle or mapping table, and anyone with the key can restore them.
"""

import datetime
import ipaddress
import re
from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, size

from logwarden.llm.documents import annotate, sanitized_text
from logwarden.llm.feistel import FormatPreservingCipher
from logwarden.llm.spans import to_struct_array
from logwarden.llm.tasks import text_udf

# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PART_RANGES = ((*range(1, 666), *range(667, 900)), range(1, 100), range(1, 10_000))
_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
# Supported date formats. For ambiguous dates such as 03/04/2020, the first matching format takes precedence.
_DATE_FORMATS = (
    *(
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d-%m-%Y",
        "%m-%d-%Y",
    ),
    *("%d %b %Y", "%d/%b/%Y", "%d-%b-%Y", "%b %d, %Y", "%d %B %Y", "%B %d, %Y"),
)
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_NUMERIC_DATE_PATTERN = r"\d{4}[-/]\d\d?[-/]\d\d?|(?<!\d\.)\d\d?[./-]\d\d?[./-]\d{4}"
_TEXTUAL_DATE_PATTERN = (
    rf"\d\d?[ /-]{_MONTH_PATTERN}[ /-]\d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}"
)


def _fill_template(template: str, alphabet: str, replacements: Sequence[str]) -> str:
    """Replace each template character that is in ``alphabet`` with the next item of ``replacements``."""
    replacement_iter = iter(replacements)
    return "".join(
        next(replacement_iter) if char in alphabet else char for char in template
    )


def _encrypt_characters(
    value: str, cycle: FormatPreservingCipher, *alphabets: str
) -> str:
    """Encrypt each character within its own alphabet, leaving characters outside ``alphabets`` unchanged."""
    char_domains = [
        (char, alphabet) for char in value for alphabet in alphabets if char in alphabet
    ]
    return _fill_template(
        value, "".join(alphabets), cycle.move_all(*zip(*char_domains, strict=True))
    )


def _pseudonymize_email(value: str, cycle: FormatPreservingCipher) -> str:
    prefix, dot, tld = value.rpartition(".")
    encrypted = _encrypt_characters(prefix.lower(), cycle, digits, ascii_lowercase)
    cased_chars = (
        new.upper() if old.isupper() else new
        for old, new in zip(prefix, encrypted, strict=True)
    )
    return "".join(cased_chars) + dot + tld


def _pseudonymize_hex(value: str, cycle: FormatPreservingCipher) -> str:
    return _encrypt_characters(value, cycle, digits, "abcdef", "ABCDEF")


def _iban_remainder(iban: str) -> int:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
    )


def _pseudonymize_iban(value: str, cycle: FormatPreservingCipher) -> str | None:
    if _iban_remainder(value) != 1:
        return None
    country = value[:2]
    account = _encrypt_characters(value[4:], cycle, digits, ascii_uppercase)
    return f"{country}{98 - _iban_remainder(f'{country}00{account}'):02}{account}"


def _luhn_remainder(number: str) -> int:
    values = [int(char) for char in reversed(number) if char in digits]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _pseudonymize_card(value: str, cycle: FormatPreservingCipher) -> str | None:
    """Pseudonymize a card number, preserving its Luhn remainder.

    Sixteen consecutive digits are replaced even if they fail the Luhn check, since they may be an account
    number or a mistyped card number. In that case the pseudonym also fails the check.
    """
    remainder = _luhn_remainder(value)
    if remainder and not (len(value) == 16 and value.isdecimal()):
        return None
    payload = _encrypt_characters(value[:-1], cycle, digits)
    return f"{payload}{(remainder - _luhn_remainder(payload + '0')) % 10}"


def _pseudonymize_ssn(value: str, cycle: FormatPreservingCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(
        part in valid_range
        for part, valid_range in zip(parts, _SSN_PART_RANGES, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cycle.move_all(parts, _SSN_PART_RANGES))


def _pseudonymize_phone(value: str, cycle: FormatPreservingCipher) -> str:
    """Pseudonymize a phone number, preserving the zone digit after a leading plus sign.

    This keeps a North American number linkable with and without its +1 prefix.
    """
    prefix_length = 2 if value.startswith("+") else 0
    return value[:prefix_length] + _encrypt_characters(
        value[prefix_length:], cycle, digits
    )


def _pseudonymize_ipv4(value: str, cycle: FormatPreservingCipher) -> str | None:
    octets, valid_ranges = zip(
        *((int(part), _OCTETS[len(part)]) for part in value.split(".")), strict=True
    )
    if not all(
        octet in valid_range
        for octet, valid_range in zip(octets, valid_ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cycle.move_all(octets, valid_ranges)))


def _pseudonymize_ipv6(value: str, cycle: FormatPreservingCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group because it only identifies the address type."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _pseudonymize_hex(value[4:], cycle)


def _parse_date(value: str) -> tuple[int, str] | None:
    """Return the ordinal and format of a date string, or None if it is invalid or out of range."""
    for date_format in _DATE_FORMATS:
        try:
            ordinal = datetime.datetime.strptime(value, date_format).toordinal()
        except ValueError:
            continue
        return (ordinal, date_format) if ordinal in _DATE_ORDINALS else None
    return None


def _pseudonymize_date(value: str, cycle: FormatPreservingCipher) -> str | None:
    """Cycle-walk to the next date that fits the original field widths and round-trips in the same format."""
    if not (parsed := _parse_date(value)):
        return None
    ordinal, date_format = parsed
    widths = [len(field) for field in re.findall(r"\w+|\W+", value)]
    while True:
        (ordinal,) = cycle.move_all([ordinal], [_DATE_ORDINALS])
        padded = zip(
            re.findall(
                r"\w+|\W+", datetime.date.fromordinal(ordinal).strftime(date_format)
            ),
            widths,
            strict=True,
        )
        fields = [
            field.lstrip("0").zfill(width) if field.isdecimal() else field
            for field, width in padded
        ]
        if list(map(len, fields)) == widths and _parse_date(
            formatted := "".join(fields)
        ) == (ordinal, date_format):
            return formatted


# Maps each PII type to its regex and pseudonymizer. A pseudonymizer returns None for an invalid value.
_PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "hex_key": (r"[0-9A-Fa-f]{32,128}", _pseudonymize_hex),
    "iban": (
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ .-]?\d){7,14}",
        _pseudonymize_phone,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "ipv6": (
        r"(?i:(?:[23][0-9a-f]{3}|fe80)(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})(?!\.\d)",
        _pseudonymize_ipv6,
    ),
    "date": (f"{_NUMERIC_DATE_PATTERN}|{_TEXTUAL_DATE_PATTERN}", _pseudonymize_date),
}
_ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items()
)
# A match must not be adjacent to an ASCII letter or digit, except for the T separator in an ISO 8601 timestamp.
_PII_CANDIDATE_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_ANY_PII_PATTERN})(?:(?![A-Za-z0-9])|(?=T\d\d:))", re.ASCII
)
# Every supported format contains a match for this pattern, and none spans a newline.
_PII_PREFILTER_PATTERN = r"[0-9@]|[A-Fa-f]{32}"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REPLACEMENT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>"
)


def _iter_pii_replacements(
    line: str, key: bytes, step: int
) -> Iterator[tuple[re.Match, str]]:
    """Yield each PII match in a line together with its pseudonym.

    A candidate may fail validation only because the regex also consumed an adjacent number or word.
    It is therefore retried without its trailing groups, and then the search resumes from inside it.
    """
    position = 0
    while match := _PII_CANDIDATE_PATTERN.search(line, position):
        position = match.start() + 1
        while match:
            _, pseudonymizer = _PII_FORMATS[match.lastgroup]
            if pseudonym := pseudonymizer(
                match[0], FormatPreservingCipher(key, match.lastgroup, step)
            ):
                yield match, pseudonym
                position = match.end()
                break
            match = _PII_CANDIDATE_PATTERN.match(
                line, match.start(), line.rfind(" ", *match.span())
            )


def _replace_pii_in_line(
    line: str, key: bytes, step: int
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, position = [], [], 0
    for match, pseudonym in _iter_pii_replacements(line, key, step):
        parts += [line[position : match.start()], pseudonym]
        spans.append((match.lastgroup, *match.span()))
        position = match.end()
    return "".join([*parts, line[position:]]), spans


def _replace_pii_in_texts(texts: pa.Array, key: bytes, step: int) -> pa.StructArray:
    """Return the updated text and replaced spans for each input. The text is null if nothing was replaced."""
    new_texts = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)):
        lines = texts[row].as_py().split("\n")
        offsets = np.cumsum([0, *(len(line) + 1 for line in lines)])
        for line_no in np.flatnonzero(
            pc.match_substring_regex(lines, _PII_PREFILTER_PATTERN)
        ):
            lines[line_no], line_spans = _replace_pii_in_line(lines[line_no], key, step)
            spans[row] += [
                (kind, offsets[line_no] + start, offsets[line_no] + end)
                for kind, start, end in line_spans
            ]
        if spans[row]:
            new_texts[row] = "\n".join(lines)
    return to_struct_array(
        text=pa.array(new_texts, pa.string()),
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )


def _replace_pii_in_documents(docs: DataFrame, key: bytes, step: int) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")

    def build_output_columns(pii: Column) -> dict[str, Column]:
        return {
            "text": coalesce(pii["text"], "text"),
            "n_pii": size(pii["spans"]),
            "pii_spans": pii["spans"],
        }

    replace_udf = text_udf(
        docs.sparkSession,
        partial(_replace_pii_in_texts, key=key, step=step),
        _REPLACEMENT_SCHEMA,
    )
    return annotate(docs, replace_udf(sanitized_text()), build_output_columns)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text``, and add ``n_pii`` and ``pii_spans`` (``kind``, ``start``, ``end``).

    Covers card numbers, IBANs, US Social Security numbers, phone numbers, IP addresses, dates from 1900
    to 2099 (numeric or with English month names), long hexadecimal keys and the ASCII part of email
    addresses. Separators are preserved and do not affect linkability. A date is linkable across all
    formats that can represent every day. Dates in other formats, such as ``3/5/2020``, ``25/12/2020`` or
    ``5 March 2020``, are linkable within the same format and still reveal their field widths.

    Invalid candidates, null texts and texts without PII are left unchanged. Span offsets are valid for
    both the original and the pseudonymized text.
    """
    return _replace_pii_in_documents(docs, key, 1)


def restore_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key, and add the same columns.

    The round trip is exact unless a pseudonym and an adjacent number or word happen to form a valid PII value.
    """
    return _replace_pii_in_documents(docs, key, -1)
