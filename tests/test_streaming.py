"""Tests for streaming jobs with restarts and late data. All log lines and payloads are synthetic."""

import json
import shutil
import uuid
from pathlib import Path

import pytest

from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.forecaster import Forecaster
from logwarden.jobs.histories import append_online_samples
from logwarden.models.naive_bayes import NaiveBayesModel, naive_bayes_fit
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json
from logwarden.sources.archive import SCHEMAS
from logwarden.sources.files import stream_parquet_dir, stream_text_dir
from logwarden.storage.catalog import open_table
from logwarden.streaming import incidents, metrics, security, traffic
from logwarden.streaming.runner import sink_console
from tests.support import (
    START,
    assert_rows,
    at,
    collect_column,
    make_cpu_lines_df,
    log_line,
    stopping_before,
)


class StreamInputFolder:
    """A Parquet streaming source directory to which tests append rows of an archive table."""

    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = base_dir / table_name
        self.schema = SCHEMAS[table_name]
        self.folder.mkdir()

    def add(self, *records):
        df = self.spark.createDataFrame(list(records), self.schema)
        df.coalesce(1).write.parquet(str(self.folder / uuid.uuid4().hex))

    def stream(self):
        return stream_parquet_dir(self.spark, str(self.folder), self.schema)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: StreamInputFolder(spark, tmp_path, table_name)


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a job killed after writing its tables."""
    [commits_dir] = Path(output).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "result"),
    [
        (traffic.stream_symbol_counts, "symbol_counts", lambda table: table.read()),
        (
            traffic.stream_top_symbol,
            "symbol_leaders",
            lambda table: table.read_last_load(),
        ),
    ],
    ids=["counts", "leader"],
)
def test_counts_recover_from_failures_before_and_after_write(
    spark, inbox, output, job, table, result
):
    log_source = inbox("access_log")
    log_source.add((1, "web", log_line("eth")))
    with stopping_before(table):
        job(log_source.stream(), output, None).awaitTermination()
    job(log_source.stream(), output, None).awaitTermination()
    delete_last_commit(output)
    log_source.add((2, "web", log_line("eth")))
    job(log_source.stream(), output, None).awaitTermination()
    assert_rows(result(open_table(spark, output, table)), [("eth", 2)])


def test_top_symbol_is_retained_across_batches_until_outranked(spark, inbox, output):
    log_source = inbox("access_log")
    for symbols, expected_top in [("zz", ("z", 2)), ("a", ("z", 2)), ("a", ("a", 2))]:
        log_source.add(*((0, "web", log_line(symbol)) for symbol in symbols))
        traffic.stream_top_symbol(log_source.stream(), output, None).awaitTermination()
        assert_rows(traffic.read_top_symbols(spark, output), [expected_top])


def test_record_redelivered_in_later_batch_is_counted_once(spark, inbox, output):
    request_source = inbox("api_requests")
    first, second = ((n, "web", None, "GET", "/", None, at(0), at(n)) for n in (1, 3))
    for batch in ([first], [first, second]):
        request_source.add(*batch)
        traffic.stream_response_times(
            request_source.stream(), output, None
        ).awaitTermination()
    assert_rows(
        open_table(spark, output, "response_times").read(), [("web", "/", 2, 2.0, 3.0)]
    )


def test_alert_is_raised_once_despite_restarts_and_very_late_duplicates(
    spark, inbox, output
):
    sample_source = inbox("cpu_samples")
    sample_source.add(
        (1, "web", at(0), 0.0), (2, "web", at(0.5), 0.0), (3, "web", at(900_000), 90.0)
    )
    with stopping_before("sample_alerts"):
        metrics.stream_cpu_alerts(
            sample_source.stream(), output, None
        ).awaitTermination()
    metrics.stream_cpu_alerts(sample_source.stream(), output, None).awaitTermination()
    delete_last_commit(output)
    sample_source.add((4, "web", at(0), -0.0), (5, "web", at(0), 1.0))
    metrics.stream_cpu_alerts(sample_source.stream(), output, None).awaitTermination()
    alerts_df = open_table(spark, output, "sample_alerts").read()
    assert_rows(
        alerts_df.drop("host"), [(at(0), 0.0), (at(0), 1.0), (at(900_000), 90.0)]
    )


def test_watermark_bounds_state_without_duplicating_alerts(spark, inbox, output):
    sample_source = inbox("cpu_samples")
    for seconds in ([0, 5, 7_200], [0, 3_600, 3_601, 7_200]):
        sample_source.add(*((0, "web", at(second), 90.0) for second in seconds))
        query = metrics.stream_cpu_alerts(
            sample_source.stream(), output, None, lateness="1 hour"
        )
        query.awaitTermination()
    assert_rows(
        open_table(spark, output, "sample_alerts").read().select("ts"),
        zip(map(at, [0, 5, 3_601, 7_200])),
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_skipped_existing_lines_are_still_used_to_infer_later_dates(
    spark, inbox, output
):
    line_source = inbox("cpu_csv_lines")
    monitor = CpuMonitor(spark, output)
    for seq, line in enumerate(["90, 23:59:00", "91, 00:01:00"]):
        line_source.add((seq, 1, "web", START.date(), line))
        metrics.stream_cpu_monitor(
            line_source.stream(), monitor, None, skip_existing=True
        ).awaitTermination()
    assert_rows(monitor.alerts(), [("web", at(86_460), 91.0)])


def copy_without_checkpoints(output):
    return shutil.copytree(
        output, f"{output}-copy", ignore=shutil.ignore_patterns("checkpoints")
    )


def test_no_alert_is_lost_or_duplicated_after_backfill_or_checkpoint_loss(
    spark, inbox, output
):
    line_source = inbox("cpu_csv_lines")
    CpuMonitor(spark, output).loader.load(make_cpu_lines_df(spark, ["90, 10:00"]))
    line_source.add((1, 1, "web", START.date(), "91, 10:01"))
    metrics.stream_cpu_monitor(
        line_source.stream(), CpuMonitor(spark, output), None
    ).awaitTermination()
    monitor = CpuMonitor(spark, copy_without_checkpoints(output))
    line_source.add((2, 1, "web", START.date(), "92, 10:02"))
    metrics.stream_cpu_monitor(line_source.stream(), monitor, None).awaitTermination()
    assert (
        collect_column(monitor.alerts(), "cpu_pct", "ts")
        == collect_column(monitor.loader.history.read(), "cpu_pct")
        == [90, 91, 92]
    )
    assert (
        sum(
            body.count("alert_id")
            for body in collect_column(monitor.outbox.pending(), "body", "body")
        )
        == 3
    )


def test_forecast_deduplicates_backfilled_and_streamed_samples(spark, inbox, output):
    sample_source = inbox("online_samples")
    records = [(minute, "web", at(60 * minute), 40) for minute in range(6)]
    append_online_samples(
        spark.createDataFrame(records[:3], sample_source.schema), output, "typed"
    )
    sample_source.add(*records[2:])
    forecaster = Forecaster(spark, output, test=0)
    metrics.stream_forecast_refresh(
        sample_source.stream(), forecaster, None
    ).awaitTermination()
    assert_rows(forecaster.latest().select("n_usable", "level"), [(5, "high")])


def test_non_idempotent_job_rejects_existing_tables_without_checkpoint(inbox, output):
    log_source = inbox("access_log")
    log_source.add((1, "web", log_line()))
    traffic.stream_symbol_counts(log_source.stream(), output, None).awaitTermination()
    with pytest.raises(RuntimeError, match="not its checkpoint"):
        traffic.stream_symbol_counts(
            log_source.stream(), copy_without_checkpoints(output), None
        )


def test_late_suspect_is_exported_under_its_host_in_arrival_order(
    spark, tmp_path, output
):
    corpus_df = spark.createDataFrame(
        [(1, "alert", "xss"), (2, "eth", "normal_request")], SCHEMAS["payload_corpus"]
    )
    naive_bayes_fit(corpus_df, str(tmp_path / "model"))
    (host_dir := tmp_path / "log" / "host=web-1").mkdir(parents=True)
    suspects = [log_line("alert", second) for second in (500, 100, 900, -90_000)]
    for file_name, lines in {
        "z.txt": suspects[:3],
        "a.txt": [suspects[3], log_line("eth"), suspects[0]],
    }.items():
        (host_dir / file_name).write_text("\n".join(lines))
        stream_df = stream_text_dir(spark, str(host_dir.parent), with_origin=True)
        security.stream_attack_detection(
            stream_df, str(tmp_path / "model"), output, None
        ).awaitTermination()
    quarantine_df = open_table(spark, output, "quarantine").read_numbered()
    exported_df = export_history_json(
        quarantine_df, str(tmp_path / "json"), HISTORY_FORMATS["quarantine"]
    )
    notices = [f"{line} \U0001f489 Type of attack: xss \U0001f489" for line in suspects]
    assert_rows(
        exported_df.select("host", "position", "record"),
        [("web-1", *row) for row in enumerate(notices, 1)],
    )


def test_late_line_merges_two_bursts(spark, inbox, output):
    log_source = inbox("suspect_log")
    log_source.add(
        (1, "a", log_line(second=0)),
        (2, "b", log_line(second=600)),
        (3, "a", log_line(second=901)),
    )
    incidents.stream_suspect_bursts(
        log_source.stream(), output, None
    ).awaitTermination()
    log_source.add((4, "a", log_line(second=300)))
    with stopping_before("burst_spans"):
        incidents.stream_suspect_bursts(
            log_source.stream(), output, None
        ).awaitTermination()
    incidents.stream_suspect_bursts(
        log_source.stream(), output, None
    ).awaitTermination()
    delete_last_commit(output)
    incidents.stream_suspect_bursts(
        log_source.stream(), output, None
    ).awaitTermination()
    bursts_df = open_table(spark, output, "suspect_bursts").read()
    assert_rows(
        bursts_df.drop("ip"), [(at(0), at(600), 3, 2), (at(901), at(901), 1, 1)]
    )


def test_stream_join_matches_when_either_side_arrives_first(spark, inbox, output):
    log_source = inbox("suspect_log")
    sample_source = inbox("cpu_samples")
    log_source.add((1, "web", log_line(second=59)))
    sample_source.add((1, "web", at(59), 60.0), (2, "web", at(9_060), 70.0))
    incidents.stream_load_matches(
        log_source.stream(), sample_source.stream(), output, None
    ).awaitTermination()
    log_source.add((2, "web", log_line(second=9_000)))
    sample_source.add(
        (3, "web", at(59.5), 60.0), (4, "web", at(119), 80.0), (5, "web", at(120), 99.0)
    )
    incidents.stream_load_matches(
        log_source.stream(), sample_source.stream(), output, None
    ).awaitTermination()
    matches_df = open_table(spark, output, "load_matches").read()
    assert_rows(
        matches_df.select("seq", "n_high", "peak_pct"), [(1, 2, 80.0), (2, 1, 70.0)]
    )


def test_restart_does_not_double_count_training_examples(spark, inbox, output):
    corpus_source = inbox("payload_corpus")
    corpus_source.add((1, "aa aa", "xss"))
    security.stream_model_updates(
        corpus_source.stream(), output, None
    ).awaitTermination()
    delete_last_commit(output)
    corpus_source.add((2, "aa bb", "xss"), (3, None, "xss"))
    security.stream_model_updates(
        corpus_source.stream(), output, None
    ).awaitTermination()
    model = NaiveBayesModel.load(spark, security.latest_model_path(spark, output))
    assert_rows(
        model.parameters().select("term", "n", "class_rows"),
        [("aa", 3, 2), ("bb", 1, 2)],
    )


def test_tracker_reads_one_file_per_batch_and_prints_every_row(
    spark, tmp_path, output, capsys
):
    quarantine_dir = tmp_path / "quarantine"
    quarantine_dir.mkdir()
    lines = [log_line(f"\x1b[2J {i}") for i in range(5_000)]
    (quarantine_dir / "first.txt").write_text("\n".join(lines))
    (quarantine_dir / "second.txt").write_text("cut\n")
    security.stream_suspect_fields(
        stream_text_dir(spark, str(quarantine_dir)), output, None
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert sorted(
        json.loads(row)["line"] for row in stdout.split("suspect ")[1:]
    ) == sorted([*lines, "cut"])
    assert "\x1b" not in stdout
    assert open_table(spark, output, "tracked_suspects").next_load() == 2


def test_console_sink_prints_stream_rows(inbox, output, capsys):
    log_source = inbox("access_log")
    log_source.add((1, "web", "shown"))
    sink_console(log_source.stream(), output, None).awaitTermination()
    assert "shown" in capsys.readouterr().out
