"""Tests for reading and writing raw files. All file contents are synthetic."""

import json
import os
from functools import partial
from pathlib import Path

import pytest

from logwarden.jobs.shipper import LineShipper
from logwarden.operators.markets import extract_quotes
from logwarden.operators.metric_lines import CPU_CSV, ONLINE_CSV, parse_sample_time
from logwarden.session import settings
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json, sink_metric_csv
from logwarden.sources import files
from logwarden.sources.archive import SCHEMAS
from logwarden.sources.replay import FileStateReplay
from logwarden.storage.catalog import TABLES
from tests.support import assert_rows, at, collect_column, stopping_before


def test_metric_csv_supports_schema_inference_and_optional_header(spark, tmp_path):
    (tmp_path / "cpu.txt").write_text(
        "Cpu_data,time\n\n41.5, 10:00:03\nn/a, 10:00:06\n"
    )
    (tmp_path / "online.txt").write_text("10:30, 57\n")
    assert_rows(
        files.scan_cpu_csv(spark, str(tmp_path / "cpu.txt")),
        [(41.5, "10:00:03"), (None, "10:00:06")],
    )
    assert_rows(
        files.scan_online_csv(spark, str(tmp_path / "online.txt"), header=False),
        [("10:30", 57)],
    )
    inferred_df = files.scan_online_csv(
        spark, str(tmp_path / "online.txt"), header=False, infer=True
    )
    assert dict(inferred_df.dtypes)["online"] == "int"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"líne {number}" if number % 9 else "" for number in range(1, 400)]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        numbered_df = files.scan_numbered_lines(spark, str(tmp_path))
        assert_rows(numbered_df.select("seq", "line"), enumerate(lines, 1))


@pytest.mark.parametrize(
    ("layout", "value"), [(CPU_CSV, 41.5), (ONLINE_CSV, 57)], ids=["cpu", "online"]
)
def test_metric_csv_round_trip_preserves_host_and_date(spark, tmp_path, layout, value):
    samples = [
        (host, at(second), value)
        for host in ("web-1", "a b/c=%+")
        for second in (86_340, 60, 86_400)
    ]
    df = spark.createDataFrame(
        [(i, *s) for i, s in enumerate(samples)], SCHEMAS[f"{layout.metric}_samples"]
    )
    for _ in range(2):
        sink_metric_csv(df, str(tmp_path), layout)
    parsed_df = parse_sample_time(files.scan_metric_lines(spark, str(tmp_path)), layout)
    assert_rows(parsed_df.select("host", "ts", layout.value), samples * 2)
    for path in tmp_path.rglob("part-*"):
        header, *lines = path.read_text().splitlines()
        assert header == layout.header
        assert all(line.count(", ") == 1 for line in lines)


@pytest.mark.parametrize(
    ("table", "history", "records"),
    [
        (
            "request_history",
            [(2, "web", None, None, None, "new"), (1, "web", None, None, None, "old")],
            ["old", "new"],
        ),
        ("latencies", [(1, "web", 0.21), (2, "web", None)], [0.21, None]),
        (
            "online_samples",
            [("typed", 1, "web", at(60), None, 60)],
            [{"time": "00:01", "users_online": None}],
        ),
        (
            "anomalies",
            [(1, 1, "web", None, 2.0), (1, 0, "web", at(3), 71.5)],
            [
                {"time": "2025-01-05 00:00:03", "Cpu_data": 71.5},
                {"time": None, "Cpu_data": 2.0},
            ],
        ),
    ],
)
def test_history_export_preserves_order(spark, tmp_path, table, history, records):
    df = spark.createDataFrame(history, TABLES[table].schema)
    export_history_json(df, str(tmp_path / "json"), HISTORY_FORMATS[table])
    exported = [
        json.loads(line)
        for path in tmp_path.glob("json/part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert [
        row["record"] for row in sorted(exported, key=lambda row: row["position"])
    ] == records


def test_labelled_corpus_supports_custom_columns_and_format(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text('n,text,kind\n1,"a ""b""\nc",xss\n')
    corpus_df = files.scan_labelled_corpus(
        spark, str(tmp_path), "text", "kind", "n", file_format="csv"
    )
    assert corpus_df.columns == ["example_id", "payload", "class_label"]
    assert_rows(corpus_df, [(1, 'a "b"\nc', "xss")])


def test_each_response_file_is_one_snapshot(spark, tmp_path):
    (tmp_path / "reply.json").write_text(
        json.dumps([{"asset_id": 1, "name": "One"}, {"asset_id": 2}], indent=1)
    )
    (tmp_path / "error.json").write_text("<html>")
    quotes_df = extract_quotes(files.scan_market_json(spark, str(tmp_path)))
    assert_rows(quotes_df.select("asset_id", "asset_name"), [(1, "One"), (2, None)])


def test_overwritten_response_file_is_a_new_snapshot(spark, tmp_path):
    sequence_numbers = set()
    for second in (0, 60):
        write_with_mtime(tmp_path / "reply.json", "[]", second)
        sequence_numbers.update(
            collect_column(files.scan_market_json(spark, str(tmp_path)), "seq")
        )
    assert len(sequence_numbers) == 2


def write_with_mtime(path, text, offset_seconds):
    path.write_text(text)
    os.utime(path, (0, at(offset_seconds).timestamp()))


@pytest.mark.parametrize(
    ("text", "last_write", "seconds"),
    [
        ("23:59, 6\n00:01, 7\n", 60, [-60, 60]),
        ("23:58, 6\n23:59, 7\n", 60, [-120, -60]),
        ("00:02, 6\n00:01, 7\n", 120, [120, 60]),
        ("00:03, 6\n00:01, 7\n", 120, [180 - 86_400, 60]),
    ],
)
def test_missing_dates_are_inferred_backwards_from_file_mtime(
    spark, tmp_path, text, last_write, seconds
):
    write_with_mtime(tmp_path / "online.txt", text, last_write)
    parsed_df = parse_sample_time(
        files.scan_metric_lines(spark, str(tmp_path)), ONLINE_CSV
    )
    assert collect_column(parsed_df, "ts") == list(map(at, seconds))


@pytest.fixture
def watched(tmp_path):
    (tmp_path / "raw dätä").mkdir()
    return tmp_path / "raw dätä"


def test_replayed_lines_use_archived_time_instead_of_file_mtime(spark, output):
    states = [
        (1, 7, "web", 0, at(10), "cpu", "a\n"),
        (2, 8, "web", 0, at(20.5), "cpu", "b\n"),
        (3, 7, "web", 1, at(30), "cpu", "a\nc\n"),
    ]
    replay = FileStateReplay(spark.createDataFrame(states, SCHEMAS["file_states"]))
    shipper = LineShipper(spark, replay.folder.path, output, opens_all=True)
    for poll_no in replay.polls:
        replay.deliver(poll_no)
        shipper.ship(partial(replay.describe, poll_no=poll_no), poll_no)
    assert_rows(
        shipper.shipped().select("line", "modified_at"),
        [("a", at(10)), ("b", at(20.5)), ("c", at(30))],
    )


def test_file_rotation_loses_no_lines_regardless_of_new_file_size(
    spark, watched, output
):
    shipper = LineShipper(spark, str(watched), output)
    new_files = {
        "short [1]": ["head"],
        "equal": ["head", "new"],
        "long": ["head", "new", "newer"],
    }
    for name in new_files:
        write_with_mtime(watched / name, "head\nold\n", 0)
    shipper.ship()
    for name, lines in new_files.items():
        write_with_mtime(watched / name, "\n".join(lines) + "\n", 1)
    shipper.ship()
    expected = [
        (2, *numbered_line)
        for lines in new_files.values()
        for numbered_line in enumerate(lines, 1)
    ]
    assert_rows(
        shipper.shipped().select("generation", "seq", "line"),
        expected + [(1, 1, "head"), (1, 2, "old")] * 3,
    )
    assert shipper.shipped().select("file_id").distinct().count() == 6


@pytest.mark.parametrize("stopped_at", ["last_poll", "shipped_lines", "shipped_files"])
def test_ships_complete_lines_exactly_once_after_partial_write_and_crash(
    spark, watched, output, stopped_at
):
    shipper = LineShipper(spark, str(watched), output)
    write_with_mtime(watched / "online.txt", "10:29, 4\n10:30, 5", 0)
    with stopping_before(stopped_at):
        shipper.ship()
    write_with_mtime(watched / "online.txt", "10:29, 4\n10:30, 571\r\n", 86_400)
    shipper.ship()
    stored_files = set(Path(output).rglob("*"))
    shipper.ship()
    assert collect_column(shipper.shipped(), "line") == ["10:29, 4", "10:30, 571"]
    assert set(Path(output).rglob("*")) == stored_files
