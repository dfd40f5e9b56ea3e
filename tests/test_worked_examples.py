"""Tests that compare reports on small inputs with hand-computed results. All rows are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logwarden.plans import (
    activity,
    cpu,
    detection,
    markets,
    operations,
    requests,
    suspects,
    traffic,
)
from tests.hostile_archive import write_archive
from tests.support import assert_rows, at, log_line, rows

HOUR, DAY = 3_600, 86_400
ANN, BOB, CAT = "10.0.0.1", "10.0.0.2", "10.0.0.3"
FIRST_DAY = at(0).date()
SECOND_DAY = at(DAY).date()


def add_sequence_numbers(*records):
    return [(seq, *record) for seq, record in enumerate(records, 1)]


def make_price_response(*prices):
    return (
        "["
        + ", ".join(
            f'{{"asset_id": 1, "symbol": "ETH", "price_usd": {price}}}'
            for price in prices
        )
        + "]"
    )


TABLES = {
    "access_log": add_sequence_numbers(
        ("a", log_line("eth", 0, ANN)),
        ("b", log_line("ETH", 59, ANN)),
        ("a", log_line("eth", 1_859, ANN)),
        ("a", log_line("%3Calert%3E", 60, BOB)),
        ("b", log_line("%3Calert%3E", HOUR + 60, BOB)),
        ("b", log_line("btc", HOUR + 120, BOB)),
        ("a", log_line("eth", HOUR + 60, ANN)),
        ("a", "cut"),
    ),
    "suspect_log": add_sequence_numbers(
        ("a", log_line("<alert>", 60, BOB)),
        ("a", log_line("<alert>", 99, CAT)),
        ("b", log_line("<img>", 70, ANN)),
    ),
    "payload_corpus": add_sequence_numbers(
        ("eth", "normal_request"),
        ("sol", "normal_request"),
        ("alert alert alert", "xss"),
    ),
    "api_requests": add_sequence_numbers(
        ("a", ANN, "GET", "/api/cryptos", "symbol=E%54H", at(160), at(161)),
        ("a", ANN, "GET", "/api/cryptos", "symbol=btc", at(161), at(164)),
        ("a", ANN, "POST", "/api/cryptos", "symbol=eth", at(170), None),
    ),
    "cpu_samples": add_sequence_numbers(
        ("a", at(100), 60.0),
        ("a", at(400), 70.0),
        ("a", at(DAY), 1.0),
        ("a", at(701), 50.0),
    ),
    "online_samples": add_sequence_numbers(
        ("a", at(0), 20), ("a", at(300), 40), ("a", at(HOUR), 5)
    ),
    "anomaly_posts": add_sequence_numbers(
        ("a", at(0), '[{"time": "2025-01-05 00:01:40", "Cpu_data": 60}]')
    ),
    "prediction_posts": add_sequence_numbers(
        *(("a", at(second), '{"prediction": "low"}') for second in (0, 301, HOUR))
    ),
    "market_quotes": [
        (1, "ETH", "First", 2.0, 5),
        (2, "eth", "Second", 1.0, 3),
        (3, "sol", "Third", 9.0, 8),
    ],
    "market_snapshots": add_sequence_numbers(
        (at(50), make_price_response(4, 1)),
        (at(HOUR), make_price_response(3)),
        (at(10), make_price_response(2)),
    ),
}

EXPECTED = {
    traffic.symbol_counts_folded: [("eth", 4, 2, "eth"), ("btc", 1, 1, "btc")],
    traffic.symbol_daily_top: [
        (FIRST_DAY, 1, "eth", 4, 1, 0.8),
        (FIRST_DAY, 2, "btc", 1, 1, 0.2),
    ],
    traffic.symbol_trends: [(at(0), 1, "eth", 3, 0, 3), (at(HOUR), 1, "btc", 1, 0, 1)],
    traffic.client_peak_rate: [(ANN, 4, 2, at(59)), (BOB, 3, 1, at(60))],
    traffic.client_sessions: [
        (ANN, at(0), at(1_859), 3, 1, 2),
        (ANN, at(HOUR + 60), at(HOUR + 60), 1, 1, 1),
        (BOB, at(60), at(60), 1, 0, 1),
        (BOB, at(HOUR + 60), at(HOUR + 120), 2, 1, 1),
    ],
    detection.attacker_profiles: [(BOB, 3, 2, 2, at(60), at(HOUR + 60), "xss")],
    detection.attack_timeline: [
        (at(0), "normal_request", 3, 1, 3 / 4),
        (at(0), "xss", 1, 1, 1 / 4),
        (at(HOUR), "normal_request", 2, 2, 2 / 3),
        (at(HOUR), "xss", 1, 1, 1 / 3),
    ],
    detection.classifier_blind_spots: [("btc", "unknown_tokens", 1, 1, 6)],
    detection.quarantine_audit: [("a", "xss", 2, 1.0), ("b", "normal_request", 1, 1.0)],
    detection.quarantine_merge: [(log_line("<alert>", HOUR + 60, BOB), "xss", 5, "b")],
    suspects.blocklist_impact: [
        (ANN, 1, at(70), 4, 2, 1),
        (BOB, 1, at(60), 3, 2, 1),
        (CAT, 1, at(99), 0, 0, 0),
    ],
    suspects.attack_campaigns: [(ANN, ANN, 1, 1), (BOB, BOB, 2, 1), (CAT, BOB, 2, 1)],
    suspects.suspect_payload_shapes: [("<w>", 3, 2, 3, at(60), at(99), "<alert>")],
    cpu.cpu_alert_episodes: [
        ("a", 1, "high", at(100), at(400), 2, 70.0),
        ("a", 2, "low", at(DAY), at(DAY), 1, 1.0),
    ],
    cpu.cpu_alert_traffic: [
        ("a", at(100), 60.0, 2, 2),
        ("a", at(400), 70.0, 0, 0),
        ("a", at(DAY), 1.0, 0, 0),
    ],
    cpu.cpu_alerts_unsent: [("a", at(400), 70.0, 2), ("a", at(DAY), 1.0, 3)],
    cpu.cpu_learned_band: [
        ("a", FIRST_DAY, 0, 3.0, 50.0, 3, 2, 2),
        ("a", SECOND_DAY, 3, 3.0, 50.0, 1, 1, 1),
    ],
    requests.latency_percentiles: [("a", FIRST_DAY, 2, 1.0, 3.0, 3.0, 3.0)],
    requests.latency_by_cpu_state: [
        ("a", "high", 1, 1.0, 1.0),
        ("a", "unknown", 1, 3.0, 3.0),
    ],
    activity.maintenance_hours: [
        ("a", 0, 2, 1, 30.0, 40, 0.5, 2),
        ("a", 1, 1, 1, 5.0, 5, 1.0, 1),
    ],
    activity.published_level_audit: [
        ("a", "low", actual, 1) for actual in ("high", "unknown", "low")
    ],
    markets.quote_lookup: [
        (1, "eth", 200, 1, "First", 2.0, 5),
        (2, "btc", 404, None, None, None, None),
    ],
    markets.symbol_demand_vs_market: [
        ("eth", 4, 1, 1, 5, 2),
        ("btc", 1, 2, None, None, None),
    ],
    markets.market_price_bars: [
        (1, at(0), 3, 2.0, 4.0, 1.0, 1.0, None),
        (1, at(HOUR), 1, 3.0, 3.0, 3.0, 3.0, 1.0),
    ],
    markets.quote_at_request_time: [
        (1, "eth", at(0), None, None, None),
        (2, "eth", at(59), 1, 4.0, 9),
        (3, "eth", at(1_859), 1, 4.0, 1_809),
        (6, "btc", at(HOUR + 120), None, None, None),
        (7, "eth", at(HOUR + 60), 1, 3.0, 60),
    ],
    operations.latest_readings: [("a", at(DAY), 1.0, at(HOUR), 5)],
    operations.sample_gaps: [
        ("cpu", "a", at(400), at(701), 301),
        ("cpu", "a", at(701), at(DAY), DAY - 701),
        ("online", "a", at(300), at(HOUR), 3_300),
    ],
    operations.host_health_panel: [
        ("a", at(0), 3, 2.0, 3, 60.0, 2, 2, 30.0),
        ("a", at(HOUR), 0, None, 0, None, 0, 0, 5.0),
        ("a", at(DAY), 0, None, 1, 1.0, 1, 0, None),
        ("b", at(0), 0, None, 0, None, 0, 1, None),
    ],
    operations.raw_line_quality: [
        ("access_log", "a", 5, 1, 0.2),
        ("access_log", "b", 3, 0, 0.0),
        ("suspect_log", "a", 2, 0, 0.0),
        ("suspect_log", "b", 1, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return a future for each report check. Checks run concurrently because each is a series of tiny Spark jobs."""
    archive = write_archive(str(tmp_path_factory.mktemp("worked")), TABLES)

    def check_report(report):
        assert_rows(report(spark, archive), EXPECTED[report])

    with ThreadPoolExecutor(4) as pool:
        return {report: pool.submit(check_report, report) for report in EXPECTED}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(outcomes, report):
    outcomes[report].result()


def test_concatenated_records_are_flagged_and_ranked_after_real_payloads(
    spark, tmp_path
):
    lines = [
        log_line("eth") + log_line("sol"),
        log_line("eth"),
        log_line("%20-%20-%20[x]%20%22"),
    ]
    tables = {
        **TABLES,
        "access_log": add_sequence_numbers(*(("a", line) for line in lines)),
    }
    ranking_df = detection.unusual_payload_ranking(
        spark, write_archive(str(tmp_path), tables)
    ).orderBy("place")
    first, second, last = rows(ranking_df.select("payload", "is_doubled_line"))
    assert [first, second] == [(' - - [x] "', False), ("eth", False)]
    assert last[1]
