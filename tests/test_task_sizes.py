"""Tests that attack detection avoids partition skew on frequent payloads. The log lines are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from logwarden.jobs.appending import filter_new_rows
from logwarden.jobs.quarantine import Quarantine
from logwarden.models.detection import deduplicate_classified, deduplicate_suspects
from logwarden.models.naive_bayes import Classifier, naive_bayes_fit
from logwarden.operators import joins, sizing
from logwarden.plans import detection, detection_sql
from logwarden.session import settings
from logwarden.sources.archive import load_table, table_path
from logwarden.sources.files import scan_log_text
from logwarden.sources.replay import Replay, restore_log_files
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.storage.tables import Table
from logwarden.streaming.feeds import Feed
from logwarden.streaming.service import MonitoringService, ServiceConfig
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_log_lines_df,
    log_line,
    physical_plan,
    rows,
)


@pytest.fixture
def suspect_plans(spark):
    """Capture the physical plans passed to Quarantine.add when there are too many predictions to broadcast them all."""
    plans, original_add = [], Quarantine.add

    def record_plan_and_add(quarantine, suspects):
        plans.append(physical_plan(suspects))
        return original_add(quarantine, suspects)

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        mock.patch.object(joins, "MAX_BROADCAST_ENTRIES", 16),
        mock.patch.object(Quarantine, "add", record_plan_and_add),
    ):
        yield plans


def get_partition_sizes(df):
    return [n for _, n in rows(df.groupBy(spark_partition_id()).count())]


def assert_no_sort_merge_join(plans):
    assert plans
    assert not [plan for plan in plans if "SortMergeJoin" in plan]


@pytest.mark.parametrize(("limit", "n_shuffled"), [(1, 120), (4, 20), (21, 0)])
def test_skew_aware_lookup_join_shuffles_only_infrequent_keys(spark, limit, n_shuffled):
    keys = [0] * 100 + [None] * 50 + list(range(1, 21))
    facts_df = spark.createDataFrame([(key,) for key in keys], "key int")
    lookup_df = (
        facts_df.dropna()
        .groupBy("key")
        .count()
        .withColumn("answer", when(col("key") % 2 == 1, "odd"))
    )
    with (
        mock.patch.object(joins, "MAX_BROADCAST_ENTRIES", limit),
        mock.patch.object(joins, "deal_out", wraps=sizing.deal_out) as repartition_spy,
    ):
        joined_df = joins.skew_aware_lookup_join(
            facts_df, lookup_df, "key", weight="count"
        )
    assert_rows(joined_df, [(key, "odd" if key and key % 2 else None) for key in keys])
    shuffled_dfs = [call.args[0] for call in repartition_spy.call_args_list]
    assert (
        sum(df.count() for df in shuffled_dfs if df.columns == facts_df.columns)
        == n_shuffled
    )


def test_deduplicate_classified_scales_partitions_with_data_size(spark):
    line_counts = {log_line(second=second): 1 for second in range(2000)} | {
        log_line("btc"): 1000,
        log_line("sol"): 2,
    }
    lines = [
        (line, "eth", "normal_request")
        for line, n in line_counts.items()
        for _ in range(n)
    ]
    classified_df = spark.createDataFrame(
        lines, "decoded string, payload string, attack_type string"
    )
    with mock.patch.object(sizing, "BYTES_PER_TASK", 25_000):
        labelled_df = deduplicate_classified(classified_df)
    assert_rows(labelled_df.select("decoded", "n_lines"), line_counts.items())
    assert (
        max(n for _, n in rows(labelled_df.groupBy(spark_partition_id()).count()))
        <= 100
    )


def test_batch_detection_avoids_sort_merge_join(spark, hostile_archive, suspect_plans):
    labelled_df = detection.attack_detection(spark, hostile_archive)
    assert_no_sort_merge_join([*suspect_plans, physical_plan(labelled_df)])
    assert_matches_sql(labelled_df, hostile_archive, detection_sql.LABELLED_REQUESTS)


def test_service_detection_avoids_sort_merge_join(
    spark, hostile_archive, output, suspect_plans
):
    log_feed = Feed(restore_log_files(load_table(spark, hostile_archive, "access_log")))
    config = ServiceConfig(
        output,
        log_feed,
        corpus=table_path(hostile_archive, "payload_corpus"),
        jobs=["detection"],
    )
    with MonitoringService(spark, config) as service:
        service.run_once()
    assert_no_sort_merge_join(suspect_plans)
    quarantined_df = (
        open_table(spark, f"{output}/detection", "quarantine")
        .read()
        .select("decoded", "attack_type")
    )
    suspects_sql = f"SELECT decoded, attack_type FROM ({detection_sql.LABELLED_REQUESTS}) WHERE notice IS NOT NULL"
    assert_matches_sql(quarantined_df, hostile_archive, suspects_sql)


def test_replay_avoids_partitioned_write_and_delivers_no_file_for_empty_batch(spark):
    lines = [log_line("eth"), log_line("btc")]
    with mock.patch.object(
        DataFrameWriter,
        "partitionBy",
        side_effect=AssertionError("this write sorts its rows"),
    ):
        replay = Replay(make_log_lines_df(spark, lines), portions=3, as_text=True)
    replay.deliver(0)
    assert not replay.inbox.names()
    for batch_index in (1, 2):
        replay.deliver(batch_index)
        assert_rows(
            scan_log_text(spark, replay.inbox.path),
            [(line,) for line in lines[:batch_index]],
        )


def test_streaming_detection_avoids_sort_merge_join(
    spark, hostile_archive, suspect_plans
):
    quarantined_df = detection.stream_attack_detection(spark, hostile_archive)
    assert_no_sort_merge_join(suspect_plans)
    assert_matches_sql(quarantined_df, hostile_archive, detection_sql.DISTINCT_SUSPECTS)


def test_tracker_receives_suspects_with_common_and_rare_payloads(
    spark, hostile_archive, suspect_plans
):
    tracked_df = detection.detect_and_track(spark, hostile_archive)
    assert_no_sort_merge_join(suspect_plans)
    assert_matches_sql(tracked_df, hostile_archive, detection_sql.TRACKED_DETECTIONS)


def test_row_bytes_includes_strings_nested_in_structs(spark):
    lines = [("abc", ("/logs/a", 0)), ("abc", None)]
    df = spark.createDataFrame(
        lines, "line string, origin struct<file_path: string, first_byte: bigint>"
    )
    [(bytes_without_origin,), (bytes_with_origin,)] = sorted(
        rows(df.select(sizing.row_bytes(df)))
    )
    assert bytes_with_origin - bytes_without_origin == len("/logs/a")


def test_deduplicate_suspects_scales_partitions_with_data_size(spark):
    lines = [log_line(second=second) for second in range(2000)] * 2 + [
        log_line("btc")
    ] * 1000
    records = [(line, "xss", -i, f"web-{i % 7}") for i, line in enumerate(lines)]
    classified_df = spark.createDataFrame(
        [*records, (log_line("sol"), "normal_request", 1, "web-0")],
        "decoded string, attack_type string, seq bigint, host string",
    )
    with mock.patch.object(sizing, "BYTES_PER_TASK", 25_000):
        deduplicated_df = deduplicate_suspects(classified_df)
    assert_rows(deduplicated_df, {record[0]: record for record in records}.values())
    assert max(get_partition_sizes(deduplicated_df)) <= 100


@pytest.mark.parametrize(("n_stored", "n_new"), [(10, 3000), (3000, 300)])
def test_filter_new_rows_scales_partitions_with_size_of_both_inputs(
    spark, output, n_stored, n_new
):
    schema = "host string, seq bigint"
    table = Table(Folder(spark, output), schema)
    stored_rows = [("web-1", seq) for seq in range(n_stored)]
    table.append(
        spark.createDataFrame([*stored_rows, stored_rows[0], (None, 1)], schema)
    )
    new_rows = [
        *(("web-2", seq) for seq in range(n_new)),
        ("web-2", 0),
        (None, 1),
        ("web-1", None),
    ]
    incoming_df = spark.createDataFrame(
        [*new_rows, stored_rows[0], stored_rows[0], stored_rows[-1]], schema
    )
    with mock.patch.object(sizing, "BYTES_PER_TASK", 10_000):
        new_df = filter_new_rows(
            table, incoming_df, ["host", "seq"], clustered_by="seq"
        )
    assert_rows(new_df, new_rows)
    assert len(get_partition_sizes(new_df)) >= 45


@pytest.fixture
def quarantine_loads():
    """Capture the per-partition row counts of each quarantine append, with a small BYTES_PER_TASK."""
    partition_sizes = []
    original_append = Table.append

    def record_sizes_and_append(table, df, cycle=None):
        if "line_key" in df.columns:
            partition_sizes.append(get_partition_sizes(df))
        return original_append(table, df, cycle)

    with (
        mock.patch.object(sizing, "BYTES_PER_TASK", 25_000),
        mock.patch.object(Table, "append", record_sizes_and_append),
    ):
        yield partition_sizes


@pytest.fixture
def flood(spark, tmp_path):
    """Return an archive path and its 3,000 distinct attacks. The log's second half duplicates half of the first."""
    attacks = [log_line("<script>", second=second) for second in range(3000)]
    make_log_lines_df(spark, attacks[:2000] + attacks[1000:]).write.parquet(
        table_path(str(tmp_path), "access_log")
    )
    examples = [(1, "eth", "normal_request"), (2, "<script>", "xss")]
    corpus_df = spark.createDataFrame(
        examples, "example_id bigint, payload string, class_label string"
    )
    corpus_df.write.parquet(table_path(str(tmp_path), "payload_corpus"))
    return str(tmp_path), attacks


def test_streaming_detection_quarantines_attack_flood_in_small_partitions(
    spark, flood, quarantine_loads
):
    archive, attacks = flood
    assert_rows(
        detection.stream_attack_detection(spark, archive),
        [(line, "<script>", "xss") for line in attacks],
    )
    assert [max(sizes) <= 100 for sizes in quarantine_loads] == [True, True]


def test_detect_and_track_deduplicates_attack_flood_in_small_partitions(
    spark, flood, quarantine_loads
):
    archive, attacks = flood
    expected = [
        (line, "10.0.0.1", at(second), 200) for second, line in enumerate(attacks)
    ]
    assert_rows(detection.detect_and_track(spark, archive), expected)
    assert [max(sizes) <= 100 for sizes in quarantine_loads] == [True, True]


@pytest.mark.parametrize("broadcast_limit", [8, 1000])
def test_payload_scoring_scales_partitions_with_token_volume(spark, broadcast_limit):
    tags = [f"tag{i}" for i in range(20)]
    examples = [("eth " * 20, "normal_request")] * 2 + [
        (" ".join(["script", *tags] * 2), "xss")
    ]
    classifier = Classifier(
        naive_bayes_fit(
            spark.createDataFrame(examples, "payload string, class_label string")
        )
    )
    expected = [
        *((f"script id{i}", True, "xss") for i in range(500)),
        *((f"unknown id{i}", False, "normal_request") for i in range(500)),
        *((tag, True, "xss") for tag in tags),
        ("eth script", True, "normal_request"),
        ("eth" + " script tag0" * 3, True, "xss"),
        ("", False, "normal_request"),
        (None, False, "normal_request"),
    ]
    payloads_df = spark.createDataFrame([row[:1] for row in expected], "payload string")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        mock.patch.object(joins, "MAX_BROADCAST_ENTRIES", broadcast_limit),
        mock.patch.object(sizing, "BYTES_PER_TASK", 15_000),
    ):
        predictions_df = classifier.verdicts(payloads_df)
        assert_rows(
            predictions_df.select("payload_key", "is_informed", "attack_type"), expected
        )
        assert max(get_partition_sizes(predictions_df)) <= 100
        assert_no_sort_merge_join([physical_plan(predictions_df)])
