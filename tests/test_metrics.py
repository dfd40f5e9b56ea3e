"""Tests for metric rules, metric lines, window means and JSON request bodies. Malformed inputs are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import lit

from logwarden.functions.metrics import (
    CPU_NORMAL_RANGE,
    NormalRange,
    label_activity,
    request_latency,
)
from logwarden.operators.activity import window_means
from logwarden.operators.cpu import cpu_alerts
from logwarden.operators.markets import parse_market_replies, top_markets
from logwarden.operators.messages import (
    build_anomaly_messages,
    ingest_anomaly_json,
    ingest_prediction_json,
)
from logwarden.operators.metric_lines import (
    CPU_CSV,
    classify_lines,
    format_metric_lines,
    infer_layout,
    parse_sample_time,
)
from logwarden.sources.archive import SCHEMAS
from tests.hostile_archive import MARKET_QUOTES
from tests.support import (
    apply_column_function,
    assert_rows,
    at,
    collect_column,
    make_cpu_lines_df,
    rows,
)

DAY = 86_400


def cpu_samples(spark, samples):
    return spark.createDataFrame(
        [(seq, "web", *sample) for seq, sample in enumerate(samples)],
        SCHEMAS["cpu_samples"],
    )


def make_posts_df(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "seq int, body string")


def test_range_bounds_and_non_finite_values_do_not_trigger_alerts(spark):
    values = [2.9, 3.0, 50.0, 50.1, None, math.nan, math.inf]
    assert apply_column_function(
        spark, CPU_NORMAL_RANGE.excludes, values, "double"
    ) == [True, False, False, True, None, False, False]


def test_normal_range_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="low end"):
        NormalRange(low=60, high=50)


def test_activity_at_threshold_is_labelled_high(spark):
    assert apply_column_function(
        spark, label_activity, [29.99, 30.0, None], "double"
    ) == ["low", "high", None]


def test_latency_rounds_half_away_from_zero(spark):
    end_times = [at(2.675), at(-0.005), at(0.004999), None]
    assert apply_column_function(
        spark, lambda end: request_latency(lit(at(0)), end), end_times, "timestamp"
    ) == [2.68, -0.01, 0.0, None]


def test_alerts_are_deduplicated_by_second_and_value(spark):
    samples_df = cpu_samples(
        spark, [(at(1), 90.0), (at(1.5), 90.0), (at(1), 91.0), (None, 92.0)]
    )
    assert_rows(
        cpu_alerts(samples_df), [("web", at(1), 90.0, 0), ("web", at(1), 91.0, 2)]
    )


def test_new_normal_sample_does_not_retrigger_old_alert(spark):
    assert cpu_alerts(
        cpu_samples(spark, [(at(1), 90.0), (at(2), 10.0)]), after_seq=0
    ).isEmpty()


def test_classifies_header_blank_sample_and_malformed_lines(spark):
    cases = {
        "Cpu_data,time": "header",
        "  ": "blank",
        " 41.5 ,  10:00:03 ": "sample",
        "7,2025-01-05 10:00:00": "sample",
        "7, 24:00": "bad",
        "7., 10:00": "bad",
        "7, 10:00, 8": "bad",
        "\t": "bad",
    }
    assert collect_column(
        classify_lines(make_cpu_lines_df(spark, list(cases)), CPU_CSV), "line_kind"
    ) == list(cases.values())


def test_midnight_rollover_requires_time_only_samples_to_go_back_over_twelve_hours(
    spark,
):
    cases = {
        "23:59": at(DAY - 60),
        "2025-01-01 05:00:00": at(-4 * DAY + 5 * 3_600),
        "00:00": at(DAY),
        "13:00:00": at(DAY + 13 * 3_600),
        "01:00:00": at(DAY + 3_600),
        "13:00:01": at(DAY + 13 * 3_600 + 1),
        "01:00": at(2 * DAY + 3_600),
    }
    lines_df = make_cpu_lines_df(
        spark, [line for time in cases for line in (f"5, {time}", "n/a, 00:00")]
    )
    assert collect_column(parse_sample_time(lines_df, CPU_CSV), "ts") == list(
        cases.values()
    )


def test_infers_value_type(spark):
    assert (
        infer_layout(
            make_cpu_lines_df(spark, ["7, 10:00", "n/a, 10:00"]), CPU_CSV
        ).value_type
        == "int"
    )
    assert (
        infer_layout(
            make_cpu_lines_df(spark, ["7, 10:00", "7.5, 10:00"]), CPU_CSV
        ).value_type
        == "double"
    )


def test_format_metric_lines_rounds_values_and_truncates_times(spark):
    samples_df = cpu_samples(
        spark,
        [
            (at(3.9), 0.15),
            (at(3), -2.25),
            (at(3), 100.0),
            (at(3), 1e40),
            (at(3), math.nan),
        ],
    )
    expected = [
        f"{value}, 00:00:03" for value in ("0.2", "-2.3", "100.0", f"1{'0' * 40}.0")
    ]
    assert collect_column(format_metric_lines(samples_df, CPU_CSV), "line") == expected


def test_trailing_mean_excludes_and_leading_mean_includes_current_second(spark):
    points = [(0, 10), (0, 20), (60, 30), (300, 40), (601, 50)]
    samples = [
        (seq, "web", at(3_500 + second), users)
        for seq, (second, users) in enumerate(points)
    ]
    means_df = window_means(spark.createDataFrame(samples, SCHEMAS["online_samples"]))
    assert collect_column(means_df, "avg_last") == [None, None, 15, 20, None]
    assert collect_column(means_df, "avg_next") == [25, 25, 35, 40, 50]


def test_prediction_level_requires_string_value_and_valid_json_body(spark):
    cases = {
        '{"prediction": "maybe", "x": 1}': "maybe",
        '{"prediction": 1, "prediction": "\\u00f6"}\n': "ö",
        "{}": None,
        '{"prediction": 1}': None,
        "{'prediction': 'low'}": None,
        '{"prediction": "low"} trailing': None,
        '{"prediction": "low"}]': None,
        '{"prediction": "low"}, 0': None,
    }
    assert collect_column(
        ingest_prediction_json(make_posts_df(spark, cases)), "level"
    ) == list(cases.values())


def test_invalid_array_element_does_not_affect_other_elements(spark):
    bodies = [
        '[7, {"time": "2025-01-05 00:00:03", "Cpu_data": "1"}, {"time": "00:03", "Cpu_data": 71}]',
        "[]",
        "[1",
    ]
    elements = [
        (0, None, 0, None, None),
        (0, None, 1, at(3), None),
        (0, None, 2, None, 71.0),
    ]
    assert_rows(
        ingest_anomaly_json(make_posts_df(spark, bodies)),
        [*elements, (2, "[1", None, None, None)],
    )


def test_rejected_responses_and_elements_include_reason(spark):
    parsed_df = parse_market_replies(
        make_posts_df(
            spark,
            ['[{"asset_id": 1.5}, {"asset_id": 2, "price_usd": "n/a"}]', "<html>"],
        )
    )
    assert_rows(
        parsed_df.select("pos", "asset_id", "refusal", "refused_text"),
        [
            (0, None, "no_asset_id", '{"asset_id":1.5}'),
            (1, 2, None, None),
            (None, None, "not_an_array", "<html>"),
        ],
    )


def test_top_markets_ranks_continue_across_pages(spark):
    quotes_df = spark.createDataFrame(MARKET_QUOTES, SCHEMAS["market_quotes"])
    assert_rows(
        top_markets(quotes_df, per_page=2, page=2).select("place", "asset_id"),
        [(3, 3), (4, 1)],
    )
    assert top_markets(quotes_df, page=3).isEmpty()
    with pytest.raises(ValueError, match="start at 1"):
        top_markets(quotes_df, page=0)


def test_anomaly_messages_respect_max_alerts_and_are_never_empty(spark):
    alerts_df = cpu_samples(spark, [(at(second), 90.0) for second in range(7)])
    bodies = [
        json.loads(body)
        for (body,) in rows(
            build_anomaly_messages(alerts_df, max_alerts=3).select("body")
        )
    ]
    assert sorted(map(len, bodies)) == [1, 3, 3]
    assert list(bodies[0][0]) == ["time", "Cpu_data", "alert_id"]
    assert build_anomaly_messages(alerts_df.limit(0)).isEmpty()
