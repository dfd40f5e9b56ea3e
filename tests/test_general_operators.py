"""Tests that skew-aware operators return the same results as their naive, single-task equivalents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from logwarden.operators import ordering
from logwarden.operators.as_of import as_of_join, bounded_as_of_join
from logwarden.operators.graph import connected_components
from logwarden.operators.joins import lookup_join, salted_join
from logwarden.operators.neighbourhood import Neighbourhood
from logwarden.operators.ranking import latest_row, tail_rows, with_descending_rank
from logwarden.operators.windows import range_sum, with_range_windows, with_run_bounds
from logwarden.session import settings
from tests.support import assert_rows, at, physical_plan, rows


@pytest.fixture(scope="module")
def series():
    """Return (seq, value) rows by key, with one hot key and a heavily skewed seq distribution."""
    rng = random.Random(1)
    rows_by_key = defaultdict(list)
    for i in range(600):
        key = rng.choices(["hot", "warm", "cold"], [80, 19, 1])[0]
        rows_by_key[key].append((i**5, rng.choice([None, *range(9)])))
    return rows_by_key


@pytest.fixture(scope="module")
def frame(spark, series):
    records = [(key, *row) for key, key_rows in series.items() for row in key_rows]
    random.Random(2).shuffle(records)
    return spark.createDataFrame(records, "key string, seq bigint, value bigint")


@pytest.fixture(scope="module", params=["many blocks", "one block"])
def block(frame, request):
    return ordering.quantile_block(
        frame if request.param == "many blocks" else frame.limit(1), col("seq")
    )


def test_quantile_blocks_are_balanced_and_ordered(frame):
    block = ordering.quantile_block(frame, col("seq"))
    block_ids = [block_id for _, block_id in sorted(rows(frame.select("seq", block)))]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) <= len(block_ids) / 8


def test_running_totals(frame, series, block):
    totals_df = ordering.running_total(
        frame.fillna(0), ["key"], ["seq"], block, {"total": col("value")}
    )
    expected = [
        (key, seq, total)
        for key, key_rows in series.items()
        for (seq, _), total in zip(
            key_rows, accumulate(value or 0 for _, value in key_rows), strict=True
        )
    ]
    assert_rows(totals_df.drop("value"), expected)


def test_running_break_count_spans_blocks_and_skips_nulls(frame, series, block):
    expected = []
    for key, key_rows in series.items():
        previous, n_decreases = None, 0
        for seq, value in key_rows:
            if value is not None:
                n_decreases += previous is not None and value < previous
                previous = value
            expected.append((key, seq, value, n_decreases))
    df = ordering.running_break_count(
        frame, ["key"], ["seq"], block, col("value"), lambda a, b: b < a, "falls"
    )
    assert_rows(df, expected)


def test_percentiles_are_exact(frame, series, block):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    expected = [
        (
            key,
            len(key_rows),
            *(
                key_rows[(p * len(key_rows) + 99) // 100 - 1][0]
                for p in percentiles.values()
            ),
        )
        for key, key_rows in series.items()
    ]
    assert_rows(
        ordering.exact_percentiles(frame, ["key"], "seq", block, percentiles), expected
    )


def test_global_row_number_orders_strings_by_code_point_across_partitions(spark):
    terms = [f"same_prefix_{i}" for i in range(300)] + [
        "Z",
        "é",
        "\uffff",
        "\U0001f600",
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.with_global_row_number(
            spark.createDataFrame(zip(terms), ["term"]), ["term"], "place"
        )
    assert_rows(
        numbered_df,
        [(term, row_number) for row_number, term in enumerate(sorted(terms), 1)],
    )


def test_descending_rank_gives_ties_equal_rank_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(900,), (5,), (900,), (None,), (-3,), (0,)], "value bigint"
    )
    assert_rows(
        with_descending_rank(df, "value", "rank"),
        [(900, 1), (900, 1), (5, 3), (0, 4), (-3, 5), (None, None)],
    )


def test_latest_rows_with_and_without_keys(frame, series):
    assert_rows(
        latest_row(frame, ["key"], ["seq"]),
        [(key, *key_rows[-1]) for key, key_rows in series.items()],
    )
    assert_rows(tail_rows(frame, 2).select("seq", "place"), [(599**5, 1), (598**5, 2)])
    assert latest_row(frame.limit(0), order=["seq"]).isEmpty()


def test_range_sum_spans_bucket_boundaries(spark):
    rng = random.Random(3)
    amounts = {
        second: rng.randrange(9) for second in rng.sample(range(-4_000, 8_000), 700)
    }
    sums_df = with_range_windows(
        spark.createDataFrame(list(amounts.items()), "second bigint, amount bigint"),
        [],
        lambda window: {"near": range_sum("amount", window, -300, 60)},
        back=300,
        ahead=60,
    )
    expected = {
        t: sum(amount for s, amount in amounts.items() if t - 300 <= s <= t + 60)
        for t in amounts
    }
    assert_rows(sums_df.drop("amount"), expected.items())


def test_long_interval_extends_run_across_time_buckets(spark):
    intervals = [(0, 1_000), (400, 400), (1_300, 1_300), (1_601, 1_700)]
    runs_df = with_run_bounds(
        spark.createDataFrame(intervals, "first_second bigint, last_second bigint"),
        [],
        gap=300,
    )
    assert_rows(
        runs_df,
        [(*interval, 0, 1_300) for interval in intervals[:3]]
        + [(1_601, 1_700, 1_601, 1_700)],
    )


def test_neighbourhood_selects_affected_rows_and_their_dependencies(spark):
    history_df = spark.createDataFrame(
        [(key, 10 * bucket) for key in "ab" for bucket in range(12)], ["key", "second"]
    )
    neighbourhood = Neighbourhood(
        spark.createDataFrame([("a", 55)], ["key", "second"]),
        ["key"],
        10,
        back=2,
        ahead=1,
    )
    assert_rows(
        neighbourhood.affected(history_df),
        [("a", second) for second in range(40, 80, 10)],
    )
    assert_rows(
        neighbourhood.needed(history_df),
        [("a", second) for second in range(20, 90, 10)],
    )
    assert (
        Neighbourhood(history_df.limit(0), ["key"], 10, back=1, ahead=1)
        .needed(history_df)
        .isEmpty()
    )


@pytest.mark.parametrize("max_age", [None, 900])
def test_as_of_joins(spark, max_age):
    rng = random.Random(4)
    probes = {(rng.choice("aab"), 100 * rng.randrange(400)) for _ in range(300)} | {
        ("no events", 5)
    }
    events = {(rng.choice("aab"), 100 * rng.randrange(400)) for _ in range(25)}
    probes_df, events_df = (
        spark.createDataFrame(list(pairs), ["key", "second"])
        for pairs in (probes, events)
    )
    events_df = events_df.withColumn("value", col("second"))
    if max_age is None:
        joined_df = as_of_join(probes_df, events_df, ["key"], "value")
    else:
        timestamped_dfs = [
            df.withColumn("ts", timestamp_seconds("second"))
            for df in (probes_df, events_df)
        ]
        joined_df = bounded_as_of_join(
            *timestamped_dfs,
            ["key"],
            "value",
            max_age,
            cuts=[i * 400e6 for i in range(100)],
        )

    def get_latest_event_time(key, second):
        return max(
            (
                s
                for k, s in events
                if k == key and 0 <= second - s <= (max_age or second)
            ),
            default=None,
        )

    assert_rows(
        joined_df.select("key", "second", "value"),
        [(*probe, get_latest_event_time(*probe)) for probe in probes],
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one key and some keys are null."""
    key = when(col("id") % 3 == 0, 8).when(col("id") % 100 != 1, col("id"))
    return spark.range(6_000, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def entries(spark):
    return (
        spark.range(0, 20_000, 2)
        .groupBy((col("id") % 9_000).alias("key"))
        .agg(F.min("id").alias("answer"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(
    spark, facts, entries, how
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(facts, entries, ["key"], how)
        assert Counter(joined_df.collect()) == Counter(
            facts.join(entries, "key", how).collect()
        )
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(facts, entries, how):
    assert_rows(
        salted_join(facts, entries, ["key"], "id", how),
        rows(facts.join(entries, "key", how)),
    )


def test_lookup_join_avoids_shuffle_for_small_lookup_table(spark):
    joined_df = lookup_join(
        spark.range(100), spark.range(5).withColumn("answer", lit(at(0))), ["id"]
    )
    assert ") Exchange" not in physical_plan(joined_df)


def test_connected_components_handles_long_chains_and_hubs_with_small_batches(spark):
    chain = [f"chain {i:04d}" for i in range(700)]
    leaves = [f"leaf {i}" for i in range(300)]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in leaves),
        ("loop", "loop"),
        ("a", "b"),
        ("b", "a"),
    ]
    random.Random(5).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        labels = rows(
            connected_components(spark.createDataFrame(edges, ["source", "target"]))
        )
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        [chain, sorted([*leaves, "hub"]), ["loop"], ["a", "b"]]
    )


def test_connected_components_distinguishes_nodes_differing_after_null_byte(spark):
    edges_df = spark.createDataFrame(
        [("a", "x\0one"), ("b", "x\0two")], ["source", "target"]
    )
    assert_rows(
        connected_components(edges_df).groupBy("component").count().drop("component"),
        [(2,), (2,)],
    )
