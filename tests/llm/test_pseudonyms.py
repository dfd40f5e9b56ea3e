"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII and keys are synthetic."""

import datetime
import ipaddress
import re

import pytest

from logwarden.llm import reports
from logwarden.llm.feistel import FormatPreservingCipher
from logwarden.llm.pseudonyms import pseudonymize, restore_pseudonyms
from logwarden.session import settings
from tests.llm.support import make_documents_df
from tests.support import assert_rows, collect_column, rows

KEY = b"made-up key"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_iban_check(iban):
    return (
        int(
            "".join(str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4])
        )
        % 97
        == 1
    )


VALUES = [
    ("card", "4111 1111 1111 1111", passes_luhn),
    ("card", "378282246310005", passes_luhn),
    ("card", "1234567812345678", lambda number: not passes_luhn(number)),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_iban_check),
    (
        "ssn",
        "078-05-1120",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    ("phone", "+1 (202) 555-0143", lambda number: number.startswith("+1 (")),
    ("phone", "+44 20 7946 0958", lambda number: number.startswith("+4")),
    ("ipv4", "192.0.2.255", ipaddress.ip_address),
    ("ipv6", "2001:db8::8a2e:370:7334", ipaddress.ip_address),
    ("date", "2024-02-29", datetime.date.fromisoformat),
    (
        "date",
        "25/12/2020",
        lambda date: datetime.datetime.strptime(date, "%d/%m/%Y").day > 12,
    ),
    ("date", "3/15/1987", lambda date: datetime.datetime.strptime(date, "%m/%d/%Y")),
    ("date", "30/Dec/2024", lambda date: datetime.datetime.strptime(date, "%d/%b/%Y")),
    (
        "date",
        "March 5, 1961",
        lambda date: datetime.datetime.strptime(date, "%B %d, %Y"),
    ),
    ("email", "Jo.Doe7@mail.example.com", lambda address: address.endswith(".com")),
    ("hex_key", "0123456789abcdef" * 2, lambda key: int(key, 16)),
]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def pseudonymize_texts(spark, texts, key=KEY):
    return collect_column(
        pseudonymize(make_documents_df(spark, texts), key), "text", "doc_id"
    )


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_invertible_permutation_without_fixed_points(size):
    encrypted = [
        FormatPreservingCipher(KEY, "test").move(value, size) for value in range(size)
    ]
    assert sorted(encrypted) == list(range(size))
    assert all(
        ciphertext != plaintext for plaintext, ciphertext in enumerate(encrypted)
    )
    assert [
        FormatPreservingCipher(KEY, "test", -1).move(value, size) for value in encrypted
    ] == list(range(size))


def test_preserves_format_and_validity_for_each_pii_type(spark):
    result_df = pseudonymize(
        make_documents_df(spark, [f"é😀\nsee {value}." for _, value, _ in VALUES]), KEY
    )
    actual = rows(result_df.orderBy("doc_id").select("text", "pii_spans"))
    for (kind, value, is_valid), (text, spans) in zip(VALUES, actual, strict=True):
        pseudonym = text.removeprefix("é😀\nsee ").removesuffix(".")
        assert spans == [{"kind": kind, "start": 7, "end": 7 + len(value)}]
        assert pseudonym != value
        assert shape(pseudonym) == shape(value)
        assert is_valid(pseudonym)


def test_invalid_candidates_and_non_pii_numbers_are_unchanged(spark):
    texts = [
        "2023-02-29",
        "256.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "2019 2020 2021 2022",
        "GB00WEST12345698765432",
    ]
    texts += [
        "1700000000001 ms",
        "version 2.0 of 1999",
        "31 June 2020",
        "Mayor 5, 2020",
        "2020:10:30:15",
        "",
        None,
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_pseudonyms_match_across_formats_and_differ_across_keys(spark):
    texts = [
        "4111-1111-1111-1111",
        "4111111111111111",
        "(202) 555-0143",
        "+1 202.555.0143",
        "1999-12-31",
        "31.12.1999",
    ]
    digit_groups = [
        re.findall(r"\d+", text) for text in pseudonymize_texts(spark, texts)
    ]
    assert ["".join(digit_groups[0])] == digit_groups[1]
    assert ["1", *digit_groups[2]] == digit_groups[3]
    assert digit_groups[4] == digit_groups[5][::-1]
    assert not set(pseudonymize_texts(spark, texts)) & set(
        pseudonymize_texts(spark, texts, b"another made-up key")
    )


def test_date_pseudonyms_are_unique_and_reversible_across_formats(spark):
    formats = [
        "{0:%d/%m/%Y}",
        "{0:%m-%d-%Y}",
        "{0.day}.{0.month}.{0.year}",
        "{0.day} {0:%B %Y}",
        "{0:%b %d, %Y}",
    ]
    dates = [
        datetime.date(2000, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    texts = [fmt.format(date) for fmt in formats for date in dates]
    pseudonyms = pseudonymize_texts(spark, texts)
    assert all(
        after != before and shape(after) == shape(before)
        for before, after in zip(texts, pseudonyms, strict=True)
    )
    assert len(set(pseudonyms)) == len(set(texts))
    assert (
        collect_column(
            restore_pseudonyms(make_documents_df(spark, pseudonyms), KEY),
            "text",
            "doc_id",
        )
        == texts
    )


def test_detects_pii_adjacent_to_numbers_and_words(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    templates = [
        "in 2020 {card}",
        "AB12 {card}",
        "{iban} FROM",
        "{iban} 100 EUR",
        "{iban} {card}",
    ]
    texts = [template.format(card=card, iban=iban) for template in templates]
    card_pseudonym, iban_pseudonym, *actual = pseudonymize_texts(
        spark, [card, iban, *texts]
    )
    assert actual == [
        template.format(card=card_pseudonym, iban=iban_pseudonym)
        for template in templates
    ]


def test_sample_corpus_pii_is_replaced_and_restored_exactly(spark, medium_archive):
    original_rows = rows(
        reports.read_corpus_table(spark, medium_archive).select("doc_id", "text")
    )
    with settings(spark, {reports.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result_df = reports.pseudonymized_texts(spark, medium_archive)

    def extract_pii(records):
        pattern = r"\d{16}|@mail\d\.example|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
        return {value for _, text in records for value in re.findall(pattern, text)}

    assert extract_pii(original_rows)
    assert not extract_pii(original_rows) & extract_pii(
        rows(result_df.select("doc_id", "text"))
    )
    assert_rows(
        restore_pseudonyms(result_df, KEY).select("doc_id", "text"), original_rows
    )


def test_warns_when_key_is_missing(spark, small_archive):
    with pytest.warns(UserWarning, match="anyone can restore"):
        reports.pseudonymized_texts(spark, small_archive)
