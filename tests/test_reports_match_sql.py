"""Test that exact reports match their DuckDB reference SQL on sample data, edge cases and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logwarden.plans import (
    activity,
    activity_sql,
    attack_model,
    attack_model_sql,
    cpu,
    cpu_sql,
    detection,
    detection_sql,
    forecast,
    forecast_sql,
    growing_files,
    growing_files_sql,
    markets,
    markets_sql,
    operations,
    operations_sql,
    requests,
    requests_sql,
    suspects,
    suspects_sql,
    traffic,
    traffic_sql,
)
from logwarden.session import settings
from tests.hostile_archive import write_archive
from tests.support import assert_matches_sql, log_line

SQL_BY_REPORT = {
    traffic.popular_symbol: traffic_sql.POPULAR_SYMBOL,
    traffic.live_symbol_counts: traffic_sql.VERBATIM_SYMBOL_COUNTS,
    traffic.stream_top_symbol: traffic_sql.POPULAR_SYMBOL,
    traffic.stream_symbol_windows: traffic_sql.SYMBOL_SLOT_COUNTS,
    traffic.access_log_ingest: traffic_sql.PARSED_LOG,
    traffic.symbol_counts_folded: traffic_sql.CASE_FOLDED_SYMBOL_COUNTS,
    traffic.symbol_daily_top: traffic_sql.DAILY_TOP_SYMBOLS,
    traffic.symbol_trends: traffic_sql.RISING_SYMBOLS,
    traffic.client_sessions: traffic_sql.CLIENT_SESSIONS,
    traffic.client_peak_rate: traffic_sql.CLIENT_PEAK_RATES,
    traffic.symbol_counts: traffic_sql.SYMBOL_COUNTS,
    requests.request_logging: requests_sql.REQUEST_LOG_LINES,
    requests.request_history_clear: requests_sql.UNCLEARED_REQUESTS,
    requests.request_latencies: requests_sql.ROUNDED_LATENCIES,
    requests.response_time_stats: requests_sql.RESPONSE_TIME_TOTALS,
    requests.stream_response_time_stats: requests_sql.RESPONSE_TIMES_BY_PATH,
    requests.latency_percentiles: requests_sql.LATENCY_PERCENTILES,
    requests.latency_by_cpu_state: requests_sql.LATENCY_BY_CPU_STATE,
    markets.quote_lookup: markets_sql.QUOTE_RESPONSES,
    markets.top_markets: markets_sql.TOP_MARKETS,
    markets.market_snapshot_ingest: markets_sql.QUOTE_HISTORY,
    markets.market_quote_upsert: markets_sql.LATEST_QUOTES,
    markets.symbol_demand_vs_market: markets_sql.DEMAND_VS_MARKET_CAP,
    markets.quote_at_request_time: markets_sql.QUOTES_AT_REQUEST_TIME,
    attack_model.payload_vocabulary: attack_model_sql.VOCABULARY,
    attack_model.corpus_holdout_split: attack_model_sql.HOLDOUT_SPLIT,
    attack_model.attack_model_fit: attack_model_sql.MODEL_PARAMETERS,
    attack_model.attack_holdout_report: attack_model_sql.HOLDOUT_REPORT,
    attack_model.attack_smoothing_search: attack_model_sql.LEAVE_ONE_OUT_RESULTS,
    attack_model.attack_telling_terms: attack_model_sql.DISCRIMINATIVE_TERMS,
    attack_model.stream_attack_model_update: attack_model_sql.SEEN_TERM_WEIGHTS,
    detection.attack_detection: detection_sql.LABELLED_REQUESTS,
    detection.stream_attack_detection: detection_sql.DISTINCT_SUSPECTS,
    detection.detect_and_track: detection_sql.TRACKED_DETECTIONS,
    detection.quarantine_merge: detection_sql.UNKNOWN_SUSPECTS,
    detection.payload_decode: detection_sql.DECODED_PAYLOADS,
    detection.payload_term_counts: detection_sql.PAYLOAD_TERM_COUNTS,
    detection.attack_payload_scores: detection_sql.PAYLOAD_SCORES,
    detection.attack_model_with_punctuation: detection_sql.VERDICTS_WITH_AND_WITHOUT_PUNCTUATION,
    detection.classifier_blind_spots: detection_sql.BLIND_SPOTS,
    detection.attack_timeline: detection_sql.ATTACK_TIMELINE,
    detection.attacker_profiles: detection_sql.ATTACKER_PROFILES,
    detection.distinct_suspects: detection_sql.FIRST_OCCURRENCES,
    detection.quarantine_audit: detection_sql.QUARANTINE_BY_CLASS,
    suspects.suspect_tracking: suspects_sql.TRACKED_SUSPECTS,
    suspects.suspect_token_fields: suspects_sql.POSITIONAL_FIELDS,
    suspects.suspect_payload_shapes: suspects_sql.PAYLOAD_SHAPES,
    suspects.attack_campaigns: suspects_sql.CAMPAIGNS,
    suspects.blocklist_impact: suspects_sql.BLOCKLIST_IMPACT,
    suspects.stream_suspect_bursts: suspects_sql.BURSTS,
    suspects.stream_suspect_cpu_matches: suspects_sql.SUSPECTS_BEFORE_HIGH_LOAD,
    cpu.cpu_alert_monitor: cpu_sql.FILE_ALERTS,
    cpu.stream_cpu_alerts: cpu_sql.SAMPLE_ALERTS,
    cpu.anomaly_inbox: cpu_sql.ANOMALY_HISTORY,
    cpu.cpu_csv_ingest: cpu_sql.CLASSIFIED_LINES,
    cpu.cpu_incremental_load: cpu_sql.LOADED_SAMPLE_COUNTS,
    cpu.cpu_alerts_unsent: cpu_sql.UNSENT_ALERTS,
    cpu.cpu_anomaly_tail: cpu_sql.ANOMALY_TAIL,
    cpu.cpu_alert_episodes: cpu_sql.ALERT_EPISODES,
    cpu.cpu_alert_traffic: cpu_sql.TRAFFIC_BEFORE_ALERTS,
    cpu.cpu_learned_band: cpu_sql.LEARNED_BANDS,
    cpu.cpu_sample_counts: cpu_sql.SAMPLE_COUNTS,
    cpu.cpu_alert_list: cpu_sql.ALERT_LIST,
    activity.online_csv_ingest: activity_sql.CLASSIFIED_LINES,
    activity.online_history_append: activity_sql.COMBINED_HISTORY,
    activity.history_json_export: activity_sql.JSON_HISTORY,
    activity.activity_window_means: activity_sql.WINDOW_MEANS,
    activity.activity_window_means_pooled: activity_sql.POOLED_WINDOW_MEANS,
    activity.maintenance_hours: activity_sql.QUIET_HOURS,
    activity.prediction_inbox: activity_sql.VALIDATED_POSTS,
    activity.stream_latest_prediction: activity_sql.LATEST_LEVELS,
    activity.published_level_audit: activity_sql.LEVEL_AUDIT,
    forecast.activity_forecast: forecast_sql.FILE_FORECASTS,
    forecast.stream_forecast_refresh: forecast_sql.LATEST_FORECASTS,
    forecast.sample_forecast: forecast_sql.SAMPLE_FORECASTS,
    forecast.activity_training_set: forecast_sql.TRAINING_SET,
    forecast.activity_regression_fit: forecast_sql.SITE_REGRESSIONS,
    forecast.activity_holdout_scores: forecast_sql.HOLDOUT_SCORES,
    forecast.activity_forecast_backtest: forecast_sql.BACKTEST,
    operations.host_health_panel: operations_sql.HEALTH_PANEL,
    operations.latest_readings: operations_sql.LATEST_READINGS,
    operations.sample_gaps: operations_sql.SAMPLE_GAPS,
    requests.request_history_service: requests_sql.LISTING_RESPONSES,
    markets.market_price_bars: markets_sql.HOURLY_PRICE_BARS,
    detection.suspect_list_export: detection_sql.SUSPECT_LISTS,
    cpu.cpu_history_retention: cpu_sql.RETAINED_HISTORY,
    growing_files.growing_file_shipping: growing_files_sql.SHIPPED_LINES,
    growing_files.metric_file_monitor: growing_files_sql.DATED_FILE_SAMPLES,
    operations.metric_csv_export: operations_sql.METRIC_CSV_LINES,
    operations.raw_line_quality: operations_sql.LINE_QUALITY,
}


def parametrize_reports(*reports):
    return pytest.mark.parametrize(
        "report", reports, ids=lambda report: report.__name__
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_archive, hostile_archive):
    """Return a future for each selected comparison. They run concurrently, as each is a chain of tiny Spark jobs."""
    archives = {"small": small_archive, "hostile": hostile_archive}

    def compare(report, data):
        assert_matches_sql(
            report(spark, archives[data]), archives[data], SQL_BY_REPORT[report]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["report"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["small", "hostile"])
@parametrize_reports(*SQL_BY_REPORT)
def test_report_matches_reference_sql(comparisons, report, data):
    comparisons[report, data].result()


@parametrize_reports(
    traffic.popular_symbol,
    traffic.stream_top_symbol,
    requests.response_time_stats,
    requests.latency_percentiles,
    attack_model.attack_smoothing_search,
    attack_model.stream_attack_model_update,
    detection.attack_detection,
    suspects.attack_campaigns,
    cpu.cpu_incremental_load,
    cpu.cpu_history_retention,
    growing_files.metric_file_monitor,
    forecast.activity_forecast,
)
def test_report_handles_empty_tables(spark, empty_archive, report):
    assert_matches_sql(
        report(spark, empty_archive), empty_archive, SQL_BY_REPORT[report]
    )


@parametrize_reports(
    attack_model.attack_telling_terms,
    attack_model.attack_smoothing_search,
    detection.attack_detection,
)
def test_report_handles_corpus_with_single_attack_example(spark, tmp_path, report):
    tables = {
        "payload_corpus": [(1, "alert(1)", "xss")],
        "access_log": [(1, "web", log_line())],
    }
    archive = write_archive(str(tmp_path), tables)
    assert_matches_sql(report(spark, archive), archive, SQL_BY_REPORT[report])


@parametrize_reports(
    suspects.stream_suspect_bursts,
    suspects.stream_suspect_cpu_matches,
    forecast.stream_forecast_refresh,
    requests.request_history_service,
    cpu.cpu_history_retention,
)
def test_backfill_is_independent_of_batch_count(spark, hostile_archive, report):
    assert_matches_sql(
        report(spark, hostile_archive, portions=5),
        hostile_archive,
        SQL_BY_REPORT[report],
    )


@parametrize_reports(
    markets.quote_lookup,
    detection.attack_timeline,
    activity.activity_window_means_pooled,
)
def test_report_matches_sql_with_auto_broadcast_disabled(
    spark, hostile_archive, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            report(spark, hostile_archive), hostile_archive, SQL_BY_REPORT[report]
        )
