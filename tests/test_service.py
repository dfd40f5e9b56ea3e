"""End-to-end tests for the monitoring service and CLI, from raw files to results. All inputs are synthetic."""

import json
from pathlib import Path

import pytest

from logwarden.cli import main
from logwarden.plans import (
    cpu_sql,
    detection_sql,
    forecast_sql,
    operations,
    traffic_sql,
)
from logwarden.sources.archive import table_path
from logwarden.storage.catalog import open_table
from logwarden.streaming.feeds import Feed
from logwarden.streaming.service import MonitoringService, ServiceConfig
from logwarden.streaming.supervisor import SupervisedJob, Supervisor
from tests.support import assert_rows, at, log_line, sql_rows


def read_received_bodies(folder):
    return [
        json.loads(json.loads(line)["body"])
        for path in folder.iterdir()
        for line in path.read_text().splitlines()
    ]


def test_service_keeps_trigger_intervals_restarts_jobs_and_matches_sql(
    spark, hostile_archive, output
):
    status = {
        row.job: row
        for row in operations.monitoring_service_run(
            spark, hostile_archive, output
        ).collect()
    }
    assert not spark.streams.active
    assert len({row.interval_s for row in status.values()}) == 4
    assert {job for job, row in status.items() if row.n_starts > 1} == {
        "live_counts",
        "cpu_alerts",
    }

    tables = {
        job: open_table(spark, f"{output}/{job}", row.result_table)
        for job, row in status.items()
    }
    suspects_sql = f"(SELECT decoded, attack_type FROM ({detection_sql.LABELLED_REQUESTS}) WHERE notice IS NOT NULL)"
    levels_sql = f"SELECT site, ts, prediction, level FROM ({forecast_sql.FILE_FORECASTS}) WHERE level IS NOT NULL"
    escape_newlines_expr = "replace(replace(decoded, chr(13), '%0D'), chr(10), '%0A')"
    tracked_sql = f"SELECT {escape_newlines_expr} FROM {suspects_sql} UNION ALL SELECT line FROM suspect_log"
    for result, sql in [
        (tables["live_counts"].read(), traffic_sql.VERBATIM_SYMBOL_COUNTS),
        (tables["popularity"].read_last_load(), traffic_sql.POPULAR_SYMBOL),
        (tables["cpu_alerts"].read().drop("second"), cpu_sql.FILE_ALERTS),
        (
            tables["forecast"]
            .read_last_load()
            .select("site", "ts", "prediction", "level"),
            levels_sql,
        ),
        (tables["detection"].read().select("decoded", "attack_type"), suspects_sql),
        (tables["tracking"].read().select("line"), tracked_sql),
    ]:
        assert_rows(result, sql_rows(hostile_archive, sql))


def test_stopped_jobs_restart_and_resume_tailing_file(spark, tmp_path, output):
    log = tmp_path / "access.txt"
    log.write_text(log_line("eth") + "\n")
    intervals = {"live_counts": 0.2, "shipping": 0.2}
    config = ServiceConfig(
        output,
        Feed(str(log), "growing"),
        jobs=["live_counts"],
        intervals=intervals,
        max_failures=2,
    )
    counts = open_table(spark, f"{output}/live_counts", "symbol_counts")
    remaining_polls = iter(range(120, -1, -1))
    with MonitoringService(spark, config) as service:
        service.run(until=service.has_caught_up)
        for job in service.jobs.values():
            job.query.stop()
        with log.open("a") as file:
            file.write(log_line("eth") + "\n")
        service.run(
            until=lambda: not counts.read().filter("n > 1").isEmpty()
            or not next(remaining_polls)
        )
    assert [job.n_starts for job in service.jobs.values()] == [2, 2]
    assert_rows(counts.read(), [("eth", 2)])


def test_supervisor_raises_after_max_consecutive_start_failures():
    def start(_interval):
        raise OSError("no such folder")

    job = SupervisedJob(start, interval_s=1)
    with pytest.raises(RuntimeError, match="2 times in a row"):
        Supervisor({"broken": job}, max_failures=2).run(check_s=0.05)
    assert job.n_starts == 2


def test_example_config_defines_all_jobs(spark):
    config = ServiceConfig.from_toml(
        str(Path(__file__).parents[1] / "examples" / "service.toml")
    )
    main_jobs = [
        name
        for name, job in MonitoringService(spark, config).jobs.items()
        if not job.is_timer
    ]
    assert sorted(main_jobs) == [
        "cpu_alerts",
        "detection",
        "forecast",
        "live_counts",
        "popularity",
        "tracking",
    ]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"jobs": ["typo"]}, "unknown jobs"),
        ({"cpu_files": Feed("cpu", "text")}, "order"),
        ({}, "no job"),
    ],
)
def test_invalid_config_is_rejected(spark, output, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        MonitoringService(spark, ServiceConfig(output, **settings))


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_popular_symbol_prints_top_symbol_or_empty_log_message(
        self, tmp_path, capsys
    ):
        assert main(["popular-symbol", str(tmp_path)]) == 0
        (tmp_path / "access.txt").write_text(
            "\n".join(map(log_line, ["eth", "btc", "eth"]))
        )
        assert main(["popular-symbol", str(tmp_path)]) == 0
        assert capsys.readouterr().out.splitlines() == [
            "No symbol was requested.",
            "eth: 2 requests",
        ]

    def test_detected_attack_is_tracked(
        self, tmp_path, hostile_archive, output, capsys
    ):
        log = tmp_path / "access.txt"
        quarantine = str(tmp_path / "quarantine")
        log.write_text(
            "\n".join(
                [log_line("eth"), log_line("%3Cscript%3Ealert(7)", ip="10.6.6.6")]
            )
        )
        corpus = table_path(hostile_archive, "payload_corpus")
        main(
            [
                "screen",
                str(log),
                "--corpus",
                corpus,
                "--output",
                output,
                "--quarantine",
                quarantine,
            ]
        )
        main(["tracking", quarantine, "--output", output, "--once"])
        stdout = capsys.readouterr().out
        assert "1 new suspects" in stdout
        assert '"ip_address":"10.6.6.6"' in stdout

    def test_cpu_alerts_are_delivered_to_receiver(self, tmp_path, output):
        file = tmp_path / "cpu.txt"
        receiver = tmp_path / "receiver"
        file.write_text("Cpu_data,time\n\n60.0, 23:59:58\n90.5, 00:00:01\n")
        options = [
            "--base-date",
            "2025-01-05",
            "--high",
            "80",
            "--receiver",
            str(receiver),
            "--once",
        ]
        main(["cpu-alerts", str(file), "--output", output, *options])
        [[alert]] = read_received_bodies(receiver)
        assert (alert["time"], alert["Cpu_data"]) == ("2025-01-06 00:00:01", 90.5)

    def test_forecast_is_queued_in_outbox_until_delivered(self, tmp_path, output):
        file = tmp_path / "online.txt"
        receiver = tmp_path / "receiver"
        file.write_text(
            "time,online\n"
            + "".join(f"10:{minute:02d}, 20\n" * 3 for minute in range(60))
        )
        main(["forecast", str(file), "--output", output, "--threshold", "15", "--once"])
        assert main(["deliver", f"{output}/forecast", str(receiver)]) == 0
        assert read_received_bodies(receiver) == [{"prediction": "high"}]

    def test_report_persists_tables_for_show_and_export(
        self, tmp_path, small_archive, output, capsys
    ):
        main(
            [
                "report",
                "request_latencies",
                small_archive,
                "--output",
                output,
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        main(["show", output, "latencies", "--rows", "1"])
        main(["export", output, "latencies", str(tmp_path / "json")])
        assert "latency_s" in capsys.readouterr().out
        assert list(tmp_path.glob("saved/part-*"))
        assert list(tmp_path.glob("json/part-*"))

    def test_raw_files_can_be_previewed_and_loaded(
        self, spark, tmp_path, output, capsys
    ):
        file_contents = {
            "online": "23:59, 57\n00:00, 58\n",
            "replies": '[{"asset_id": 1}, 2]',
            "log": log_line(),
        }
        for name, text in file_contents.items():
            (tmp_path / name).mkdir()
            (tmp_path / name / "file.txt").write_text(text)
        main(["tail", str(tmp_path / "log"), "--once"])
        main(["preview-metrics", "online", str(tmp_path / "online"), "--no-header"])
        main(
            [
                "load-metrics",
                "online",
                str(tmp_path / "online"),
                "--output",
                output,
                "--base-date",
                "2025-01-04",
            ]
        )
        main(["load-quotes", str(tmp_path / "replies"), "--output", output])
        stdout = capsys.readouterr().out
        assert all(
            part in stdout
            for part in (
                '"url_query":"symbol=eth"',
                "|23:59|",
                "1 new quotes, 1 refused",
            )
        )
        history = open_table(spark, output, "online_history").read()
        assert_rows(history.select("ts", "online"), [(at(-60), 57), (at(0), 58)])

    def test_ships_lines_by_feed_and_applies_history_retention(
        self, tmp_path, small_archive, output, capsys
    ):
        for feed in ("cpu", "access"):
            (tmp_path / "raw" / f"feed={feed}").mkdir(parents=True)
            (tmp_path / "raw" / f"feed={feed}" / "file.txt").write_text("whole\nhalf")
        main(["ship", str(tmp_path / "raw"), "--output", output, "--once"])
        shipped_dir = Path(output, "shipping", "shipped_lines")
        assert sorted(path.name for path in shipped_dir.iterdir()) == [
            "feed-access",
            "feed-cpu",
        ]

        main(
            [
                "retain",
                table_path(small_archive, "cpu_samples"),
                "--output",
                output,
                "--recent-days",
                "1",
            ]
        )
        main(["superseded", output])
        assert len(list(Path(output).glob("cpu_retained/*/part=raw_*"))) == 1
        assert capsys.readouterr().out == ""
