"""Tests that batch jobs neither duplicate nor lose data, even after a crash. Adversarial inputs are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from logwarden.jobs import histories, ingest
from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.forecaster import Forecaster
from logwarden.jobs.metric_loader import MetricLoader, load_metric_lines
from logwarden.jobs.quarantine import Quarantine
from logwarden.jobs.request_history import RequestHistory
from logwarden.jobs.retention import retain_cpu_samples
from logwarden.operators.metric_lines import CPU_CSV
from logwarden.plans import activity, cpu, detection
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json
from logwarden.sources.archive import SCHEMAS, load_table
from logwarden.sources.files import scan_log_text
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch
from tests.support import (
    assert_rows,
    at,
    collect_column,
    make_cpu_lines_df,
    make_log_lines_df,
    log_line,
    rows,
    stopping_before,
)

DAY = 86_400


def read_table(spark, output, name):
    return open_table(spark, output, name).read()


def make_requests_df(spark, calls):
    records = [
        (number, host, "::1", method, path, "symbol=eth", at(0), at(1))
        for number, host, method, path in calls
    ]
    return spark.createDataFrame(records, SCHEMAS["api_requests"])


def price_call(number, host="a"):
    return (number, host, "GET", "/api/cryptos")


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (ingest.load_access_log, "access_log"),
        (ingest.load_anomaly_posts, "anomaly_posts"),
        (ingest.load_prediction_posts, "prediction_posts"),
        (ingest.load_market_replies, "market_snapshots"),
    ],
)
def test_ingestion_is_idempotent(spark, hostile_archive, output, load, table):
    source_df = load_table(spark, hostile_archive, table)
    assert not any(inserted_df.isEmpty() for inserted_df in load(source_df, output))
    assert all(inserted_df.isEmpty() for inserted_df in load(source_df, output))


def test_loads_late_lines_and_stores_malformed_lines_verbatim(spark, output):
    ingest.load_access_log(
        make_log_lines_df(spark, [log_line(second=5), log_line(second=DAY)]), output
    )
    ingest.load_access_log(
        make_log_lines_df(spark, [log_line(second=1), " cut "], first_seq=2), output
    )
    assert collect_column(read_table(spark, output, "requests"), "ts") == [
        at(5),
        at(DAY),
        at(1),
    ]
    assert_rows(read_table(spark, output, "rejected_log_lines"), [(3, "web", " cut ")])


def test_requests_are_written_to_log_folder_exactly_once_after_crash(
    spark, output, tmp_path
):
    log_folder = tmp_path / "text"
    history = RequestHistory(spark, output, str(log_folder))
    history.log(make_requests_df(spark, [price_call(1)]))
    original_files = {path: path.read_bytes() for path in log_folder.rglob("part-*")}
    with stopping_before("text"):
        history.log(make_requests_df(spark, [price_call(2)]))
    history.log(make_requests_df(spark, map(price_call, [1, 2, 3])))
    assert_rows(scan_log_text(spark, str(log_folder)), [(log_line(ip="::1"),)] * 3)
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_history_export_excludes_cleared_requests_even_after_redelivery(
    spark, output, tmp_path
):
    def export_request_ids(name):
        exported_df = export_history_json(
            history.table.read(),
            str(tmp_path / name),
            HISTORY_FORMATS["request_history"],
        )
        return collect_column(exported_df, "request_id", "request_id")

    history = RequestHistory(spark, output, str(tmp_path / "text"))
    calls = [price_call(1), price_call(2, "b")]
    history.log(make_requests_df(spark, calls))
    assert export_request_ids("logged") == [1, 2]
    history.clear_all()
    assert export_request_ids("cleared") == []
    assert not list(Path(output, "request_history").rglob("*.parquet"))
    history.log(make_requests_df(spark, [*calls, price_call(3)]))
    assert export_request_ids("shipped again") == [3]
    assert scan_log_text(spark, history.log_folder).count() == 3


def test_only_new_delete_requests_rewrite_files_and_only_in_their_bucket(spark, output):
    def serve_and_list_files(*calls):
        history.serve(make_requests_df(spark, calls))
        return set(history.table.read().inputFiles())

    history = RequestHistory(spark, output)
    delete_call = (4, "a", "DELETE", "/api/logs")
    host_b_files = serve_and_list_files(price_call(1, "b"))
    assert (
        serve_and_list_files(price_call(2), (3, "a", "GET", "/api/logs")) > host_b_files
    )
    with stopping_before("request_history"):
        history.clear(make_requests_df(spark, [delete_call]))
    assert (
        serve_and_list_files(
            price_call(2), (3, "a", "GET", "/api/logs"), (5, "a", "GET", "/api/logs")
        )
        == host_b_files
    )
    assert_rows(history.answers.read().drop("host", "line"), [(3, 1, 2), (5, 0, None)])


def test_response_is_written_once_when_list_request_is_redelivered(spark, output):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        if any(Path(path.removeprefix("file:")).glob("*.parquet")):
            written_df = spark.read.parquet(path)
            row_counts.append(
                written_df.count() if "logged_id" in written_df.columns else 0
            )

    history = RequestHistory(spark, output)
    list_calls = [(number, "a", "GET", "/api/logs") for number in (3, 4)]
    history.log(make_requests_df(spark, [price_call(1), price_call(2)]))
    with mock.patch.object(DataFrameWriter, "parquet", write_and_count):
        history.answer(make_requests_df(spark, list_calls[:1]))
        history.answer(make_requests_df(spark, list_calls))
    assert_rows(
        history.answers.read().drop("host", "line"),
        [(3, 1, 1), (3, 2, 2), (4, 1, 1), (4, 2, 2)],
    )
    assert sum(row_counts) == 4


def test_retention_rolls_up_old_days_once_and_preserves_unaffected_partitions(
    spark, output
):
    records = [
        (1, 60, 10.0),
        (2, DAY, 1.0),
        (3, 2 * DAY, 2.0),
        (4, 3 * DAY, 4.0),
        (5, 5, 70.0),
        (6, 9, None),
    ]
    samples_df = spark.createDataFrame(
        [(seq, "web", at(s), pct) for seq, s, pct in records], SCHEMAS["cpu_samples"]
    )
    retain_cpu_samples(samples_df.filter("seq <= 2"), output)
    retain_cpu_samples(samples_df.filter("seq <= 4"), output)
    unaffected_files = {
        path
        for path in Path(output, "cpu_retained").rglob("*.parquet")
        if "01-05" not in path.parent.name
    }
    with stopping_before("cpu_retained"):
        retain_cpu_samples(samples_df, output)
    for _ in range(2):
        retain_cpu_samples(samples_df, output)

    expected = [
        ("hourly", 1, 2, 1, 40.0),
        ("hourly", 2, 1, 1, 1.0),
        ("raw", 3, 1, 1, 2.0),
        ("raw", 4, 1, 0, 4.0),
    ]
    on_disk_df = spark.read.parquet(f"{output}/cpu_retained", recursiveFileLookup=True)
    assert_rows(
        on_disk_df.select(
            "tier", "first_seq", "n_samples", "n_out_of_band", "mean_pct"
        ),
        expected,
    )
    assert len(unaffected_files) == 3
    assert all(path.exists() for path in unaffected_files)
    assert collect_column(read_table(spark, output, "unusable_cpu_samples"), "seq") == [
        6
    ]


def test_rerun_does_not_duplicate_samples_or_alerts(spark, hostile_archive, output):
    def run_jobs():
        cpu.alert_delivery(spark, hostile_archive, output)
        n_messages = spark.read.text(f"{output}/received").count()
        return (
            n_messages,
            activity.online_history_append(spark, hostile_archive, output).count(),
        )

    first_run_counts = run_jobs()
    assert all(first_run_counts)
    assert run_jobs() == first_run_counts


def test_incremental_load_recovers_from_crash_and_is_noop_without_new_data(
    spark, output
):
    samples_df = spark.createDataFrame(
        [(seq, "web", at(-seq), 9.0) for seq in range(6)], SCHEMAS["cpu_samples"]
    )
    histories.load_new_cpu_samples(samples_df.filter("seq < 2"), output)
    with stopping_before("cpu_samples"):
        histories.load_new_cpu_samples(samples_df.filter("seq < 4"), output)
    histories.load_new_cpu_samples(samples_df, output)
    stored_files = set(Path(output).rglob("*"))
    histories.load_new_cpu_samples(samples_df, output)
    assert collect_column(read_table(spark, output, "cpu_samples"), "seq") == list(
        range(6)
    )
    assert set(Path(output).rglob("*")) == stored_files


def test_upsert_keeps_latest_quote_regardless_of_load_order(spark, output):
    responses = [
        (1, at(9), '[{"asset_id": 1, "price_usd": 2}]'),
        (2, at(5), '[{"asset_id": 1, "price_usd": 1}]'),
    ]
    quotes = [(1, "eth", "First", 9.0, 9), (2, "btc", "Second", 8.0, 8)]
    histories.seed_assets(
        spark.createDataFrame(quotes, SCHEMAS["market_quotes"]), output
    )
    for response in [*responses, *responses]:
        histories.upsert_assets(
            spark.createDataFrame([response], SCHEMAS["market_snapshots"]), output
        )
    assets_df = read_table(spark, output, "assets").select(
        "asset_id", "symbol", "price_usd", "fetched_at"
    )
    assert_rows(assets_df, [(1, None, 2.0, at(9)), (2, "btc", 8.0, None)])


def test_quarantine_escapes_line_breaks_in_text_output(spark, output, tmp_path):
    flagged_df = spark.createDataFrame(
        [(log_line("a\r\nb"), "xss")], ["decoded", "attack_type"]
    )
    quarantine = Quarantine(spark, output, str(tmp_path / "text"))
    with stopping_before("text"):
        quarantine.add(flagged_df)
    assert quarantine.add(flagged_df).isEmpty()
    assert_rows(quarantine.table.read().select(flagged_df.columns), rows(flagged_df))
    assert_rows(scan_log_text(spark, quarantine.text_folder), [(log_line("a%0D%0Ab"),)])


def test_two_quarantines_can_share_a_text_folder(spark, tmp_path):
    for name in ("first", "second"):
        flagged_df = spark.createDataFrame([(name, "xss")], ["decoded", "attack_type"])
        Quarantine(spark, str(tmp_path / name), str(tmp_path / "text")).add(flagged_df)
    assert_rows(scan_log_text(spark, str(tmp_path / "text")), [("first",), ("second",)])


@pytest.mark.parametrize(
    "report", [detection.attack_detection, detection.quarantine_merge]
)
def test_rescan_leaves_quarantine_unchanged(spark, hostile_archive, output, report):
    report(spark, hostile_archive, output)
    first_run_rows = rows(read_table(spark, output, "quarantine"))
    report(spark, hostile_archive, output)
    assert first_run_rows
    assert_rows(read_table(spark, output, "quarantine"), first_run_rows)


@pytest.mark.parametrize("table", ["cpu_history", "cpu_rejects", "cpu_positions"])
def test_metric_load_recovers_from_crash_when_retried_with_more_lines(
    spark, output, table
):
    lines = ["Cpu_data,time", "5, 23:59", "cut", "6, 00:01", "n/a", "7, 00:02"]
    loader = MetricLoader(spark, output, CPU_CSV)
    with stopping_before(table):
        loader.load(make_cpu_lines_df(spark, lines[:3]))
    loader.load(make_cpu_lines_df(spark, lines))
    assert collect_column(loader.history.read(), "ts") == [
        at(DAY - 60),
        at(DAY + 60),
        at(DAY + 120),
    ]
    assert_rows(loader.rejects.read(), [("web", 1, 2, "cut"), ("web", 1, 4, "n/a")])


def test_metric_load_is_idempotent_and_supports_type_inference(spark, output):
    lines_df = make_cpu_lines_df(spark, ["5, 10:00", "cut"])
    assert (
        dict(load_metric_lines(lines_df, output, CPU_CSV, infer_types=True).dtypes)[
            "cpu_pct"
        ]
        == "int"
    )
    assert load_metric_lines(lines_df, output, CPU_CSV).isEmpty()


def test_cpu_monitor_sends_each_alert_once_and_nothing_without_new_anomalies(
    spark, output
):
    first_batch_df = make_cpu_lines_df(spark, ["90, 10:00:00"])
    with stopping_before("outbox"):
        CpuMonitor(spark, output).poll(first_batch_df)
    monitor = CpuMonitor(spark, output)
    monitor.poll(first_batch_df)
    monitor.poll(
        make_cpu_lines_df(spark, ["90.0, 10:00:00", "10, 10:00:03"], first_seq=1)
    )
    [(body,)] = rows(monitor.outbox.pending().select("body"))
    assert body.startswith('[{"time":"2025-01-05 10:00:00","Cpu_data":90.0,')


def test_forecast_cycle_is_published_once_and_skips_sites_without_forecast(
    spark, output
):
    records = [(minute, "busy", at(60 * minute), 40) for minute in range(5)] + [
        (9, "new", at(0), 1)
    ]
    samples_df = spark.createDataFrame(records, SCHEMAS["online_samples"])
    forecaster = Forecaster(spark, output, test=0)
    with stopping_before("outbox"):
        forecaster.refresh_from_samples(samples_df, MicroBatch("test", 0))
    forecaster.refresh_from_samples(samples_df, MicroBatch("test", 0))
    assert_rows(
        forecaster.predictions.read().select("cycle", "site", "n_usable", "level"),
        [(0, "busy", 4, "high")],
    )
    assert_rows(
        forecaster.outbox.pending().select("host", "body"),
        [("busy", '{"prediction":"high"}')],
    )
