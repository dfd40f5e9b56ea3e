"""Test physical plan properties that determine performance at scale."""

import re
from unittest import mock

import pytest

from logwarden.models.naive_bayes import naive_bayes_fit
from logwarden.plans import activity, cpu, detection, markets, requests, traffic
from logwarden.session import settings
from logwarden.sources.archive import load_examples, load_table
from logwarden.sources.files import stream_text_dir
from logwarden.sources.replay import restore_log_files
from logwarden.streaming.security import stream_attack_detection
from tests.support import physical_plan


def get_plan_nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_archive):
    plan = physical_plan(requests.response_time_stats(spark, small_archive))
    assert "PushedFilters: [IsNotNull(ended_at)]" in plan
    assert (
        "ReadSchema: struct<request_id:bigint,started_at:timestamp,ended_at:timestamp>"
        in plan
    )


def test_threshold_and_seq_filters_are_pushed_down(spark, small_archive):
    [filters] = re.findall(
        "PushedFilters: .*",
        physical_plan(cpu.cpu_alert_list(spark, small_archive, after_seq=7)),
    )
    assert "GreaterThan(seq,7)" in filters
    assert "Or(LessThan(cpu_pct,3.0),GreaterThan(cpu_pct,50.0))" in filters


def test_log_line_is_parsed_only_once(spark, small_archive):
    assert (
        physical_plan(traffic.client_peak_rate(spark, small_archive)).count(
            "gettimestamp("
        )
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_archive):
    plan = get_plan_nodes(cpu.cpu_anomaly_tail(spark, small_archive))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_readings_are_deduplicated_before_join_with_sent_alerts(spark, small_archive):
    plan = get_plan_nodes(cpu.cpu_alerts_unsent(spark, small_archive))
    [join] = [node for node in plan if node.endswith("Join")]
    assert "HashAggregate" not in plan[plan.index(join) :]


@pytest.mark.parametrize(
    "report",
    [markets.top_markets, detection.payload_decode],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_shuffle_python_udf_or_cross_join(spark, small_archive, report):
    plan = get_plan_nodes(report(spark, small_archive))
    assert "Exchange" not in plan
    assert not [
        node for node in plan if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]


def test_pooled_window_avoids_single_partition(spark, small_archive):
    plan = physical_plan(activity.activity_window_means_pooled(spark, small_archive))
    assert "Window" in plan
    assert "SinglePartition" not in plan


@pytest.fixture(params=["10m", -1], ids=["with broadcasts", "without"])
def any_broadcast_threshold(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.mark.usefixtures("any_broadcast_threshold")
def test_attack_detection_scans_log_once_across_all_jobs(spark, hostile_archive):
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = detection.scan_log_text

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def scan_and_count(*args, **options):
        lines = original_scan(*args, **options)
        return lines.mapInArrow(count_rows, lines.schema)

    with mock.patch.object(detection, "scan_log_text", scan_and_count):
        assert detection.attack_detection(spark, hostile_archive).collect()
    assert rows_read.value == load_table(spark, hostile_archive, "access_log").count()


@pytest.mark.usefixtures("any_broadcast_threshold")
def test_streaming_detection_scans_each_micro_batch_once(
    spark, hostile_archive, output
):
    log = load_table(spark, hostile_archive, "access_log")
    naive_bayes_fit(load_examples(spark, hostile_archive), f"{output}/model")
    lines = stream_text_dir(
        spark, restore_log_files(log.repartition(2)), with_origin=True
    )
    query = stream_attack_detection(lines, f"{output}/model", output, every=None)
    query.awaitTermination()
    # Spark adds to numInputRows on every scan of a micro-batch, so a rescan would inflate the total.
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == log.count()
    )
