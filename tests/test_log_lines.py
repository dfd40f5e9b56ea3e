"""Tests for formatting, parsing and decoding log lines. All adversarial and malformed lines are synthetic."""

import time
import urllib.parse

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from logwarden.functions import logs
from logwarden.functions.text import (
    WORD_AND_PUNCTUATION_TOKEN_PATTERN,
    punctuation_shape,
    text_key,
    tokenize_payload,
)
from logwarden.operators.access_log import (
    decode_payloads,
    parse_access_log,
    split_log_fields,
)
from logwarden.operators.symbols import (
    count_by_symbol,
    popular_symbol,
    requested_symbols,
    verbatim_symbols,
)
from tests.support import (
    apply_column_function,
    assert_rows,
    at,
    collect_column,
    make_log_lines_df,
    log_line,
)

ESCAPED_BYTES = st.integers(0, 255).flatmap(
    lambda byte: st.sampled_from([f"%{byte:02x}", f"%{byte:02X}"])
)
URL_TEXT_FRAGMENTS = st.one_of(
    ESCAPED_BYTES,
    st.sampled_from(["%", "+", "%2", "%ED", "%A0", "%F0%9F", "é"]),
    st.text(max_size=3),
)


def test_symbol_extractors_differ_on_http_method_delimiters_and_empty_values(spark):
    lines = [
        log_line("eth-2&x=1"),
        log_line(""),
        "other",
        log_line("eth", method="POST"),
        "/api/cryptos?symbol=cut",
    ]
    assert apply_column_function(spark, logs.extract_symbol_regex, lines) == [
        "eth",
        "",
        "",
        "",
        "",
    ]
    assert apply_column_function(spark, logs.extract_symbol_delimited, lines) == [
        "eth-2&x=1",
        "",
        None,
        "eth",
        "cut",
    ]
    assert collect_column(
        requested_symbols(make_log_lines_df(spark, lines)), "symbol"
    ) == ["eth"]
    assert collect_column(
        verbatim_symbols(make_log_lines_df(spark, lines)), "symbol"
    ) == ["eth-2&x=1", "", "eth", "cut"]


def test_endpoint_and_parameter_are_matched_literally(spark):
    lines = ["GET /v1.0/p?id=ab HTTP/1.1", "GET /v1x0/p?id=ab HTTP/1.1"]
    assert apply_column_function(
        spark, lambda line: logs.extract_symbol_regex(line, "/v1.0/p", "id"), lines
    ) == ["ab", ""]


def test_popular_symbol_breaks_ties_lexicographically(spark):
    lines_df = make_log_lines_df(spark, [log_line("eth"), log_line("ETH")])
    assert_rows(popular_symbol(lines_df), [("ETH", 1)])
    assert_rows(
        count_by_symbol(requested_symbols(lines_df), fold_case=True), [("eth", 2)]
    )


def test_percent_decode_decodes_once_and_preserves_plus_and_malformed_escapes(spark):
    texts = ["a+b", "5%", "%zz%41", "%2527", "%FF", "%ED%A0%80", "%-1+%20", None]
    expected = ["a+b", "5%", "%zzA", "%27", "\ufffd", "\ufffd" * 3, "%-1+ ", None]
    assert apply_column_function(spark, logs.percent_decode, texts) == expected


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(URL_TEXT_FRAGMENTS, max_size=8).map("".join), min_size=30, max_size=60
    )
)
def test_percent_decode_matches_urllib_unquote(spark, texts):
    assert apply_column_function(spark, logs.percent_decode, texts) == [
        urllib.parse.unquote(text) for text in texts
    ]


def test_extracts_payload_between_first_marker_and_last_protocol_token(spark):
    cases = {
        log_line("a HTTP/1.1 <b>"): "a HTTP/1.1 <b>",
        log_line("é\n&symbol=2"): "é\n&symbol=2",
        log_line(""): "",
        "symbol=cut": None,
        " HTTP/1.1 symbol=late": None,
        "GET / HTTP/1.1": None,
    }
    assert apply_column_function(spark, logs.extract_payload, list(cases)) == list(
        cases.values()
    )


def test_query_parameter_returns_last_value_form_decoded(spark):
    queries = ["symbol=a&symbol=b+c%2B", "asymbol=a", "x=1&symbol=", None]
    assert apply_column_function(spark, logs.query_parameter, queries) == [
        "b c+",
        None,
        "",
        None,
    ]


def test_access_log_format_and_parse_round_trip(spark):
    requests = [
        ("::1", at(0), "GET", "/api/cryptos", 'symbol=a b" HTTP/1.1" 404', 200),
        ("10.0.0.é", at(86_399), "POST", "/", "", 404),
        ("-", at(-86_400 * 400), "X", "", "?世界", 500),
    ]
    columns = ["ip", "ts", "http_method", "url_path", "url_query", "status_code"]
    lines_df = spark.createDataFrame(requests, columns).select(
        logs.format_access_log(*map(col, columns)).alias("line")
    )
    assert_rows(parse_access_log(lines_df).select(*columns), requests)


def test_malformed_lines_parse_to_null_fields(spark):
    line = log_line()
    malformed = [
        "",
        line[:30],
        line + " ",
        line.replace("05/Jan", "30/Feb"),
        line.replace("/api/cryptos?symbol=eth ", ""),
    ]
    parsed_df = parse_access_log(make_log_lines_df(spark, malformed)).drop(
        "seq", "host", "line"
    )
    assert_rows(parsed_df.drop("is_valid").distinct(), [(None,) * 7])
    assert_rows(parsed_df.select("is_valid").distinct(), [(False,)])


def test_spaces_shift_positional_fields_but_not_parsed_fields(spark):
    lines_df = make_log_lines_df(
        spark, [log_line("a"), log_line("a b"), log_line("a b c")]
    )
    assert collect_column(split_log_fields(lines_df), "status_code") == [
        None,
        200,
        None,
    ]
    assert collect_column(parse_access_log(lines_df), "status_code") == [200, 200, 200]


def test_megabyte_lines_are_parsed_in_linear_time_without_truncation(spark):
    payload = "symbol=%41 HTTP/1." * 100_000
    lines_df = make_log_lines_df(spark, [log_line(payload), payload])
    start_time = time.monotonic()
    lengths = collect_column(
        decode_payloads(parse_access_log(lines_df)).withColumn("n", length("payload")),
        "n",
    )
    assert lengths == [len(urllib.parse.unquote(payload)), None]
    assert time.monotonic() - start_time < 60


def test_tokenization_and_punctuation_shape(spark):
    assert apply_column_function(spark, tokenize_payload, ["' OR 2=2 #", "ÀÉ_1 x"]) == [
        ["or"],
        ["àé_1"],
    ]
    tokens = apply_column_function(
        spark,
        lambda text: tokenize_payload(text, WORD_AND_PUNCTUATION_TOKEN_PATTERN),
        ["' OR _ 2=2 «"],
    )
    assert tokens == [["'", "or", "="]]
    assert apply_column_function(spark, punctuation_shape, ["ab' OR 2=2"]) == [
        "w' w w=w"
    ]


def test_text_key_distinguishes_long_strings_differing_in_last_character(spark):
    short_key, *hashed_keys = apply_column_function(
        spark, text_key, ["eth", "x" * 5_000 + "a", "x" * 5_000 + "b"]
    )
    assert short_key == "eth"
    assert len(set(hashed_keys)) == 2
    assert {len(key) for key in hashed_keys} == {64}


def test_annotate_attack_appends_attack_type(spark):
    annotated_lines = apply_column_function(
        spark, lambda line: logs.annotate_attack(line, lit("xss")), ["line"]
    )
    assert annotated_lines == ["line \U0001f489 Type of attack: xss \U0001f489"]
