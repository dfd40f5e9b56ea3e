"""Test that approximate and model-based reports meet their documented guarantees."""

import math
import urllib.parse

import numpy as np
import pytest

from logwarden.plans import (
    cpu,
    cpu_sql,
    detection,
    forecast,
    forecast_sql,
    requests,
    requests_sql,
    traffic,
    traffic_sql,
)
from tests.hostile_archive import write_archive
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    log_line,
    rows,
    run_sql,
    sql_rows,
)

on_real_and_hostile_data = pytest.mark.parametrize(
    "archive", ["medium", "hostile"], indirect=True
)


@on_real_and_hostile_data
def test_approx_distinct_clients_are_within_tolerance(spark, archive):
    exact = {
        (host, period): rest
        for host, period, *rest in sql_rows(archive, traffic_sql.EXACT_DISTINCT_CLIENTS)
    }
    estimates = rows(traffic.approx_distinct_clients(spark, archive))
    assert len(estimates) == len(exact)
    for host, period, n_requests, n_clients in estimates:
        true_requests, true_clients = exact[host, period]
        assert n_requests == true_requests
        assert abs(n_clients - true_clients) <= 0.05 * true_clients


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {"eth": 9_000, "": 700, "edge": 301, "light": 150} | {
        f"made{i}": 1 for i in range(49_849)
    }
    symbols = [symbol for symbol, n in counts.items() for _ in range(n)]
    archive = write_archive(
        str(tmp_path),
        {"access_log": [(i, "web", log_line(s)) for i, s in enumerate(symbols)]},
    )
    heavy_hitters = rows(traffic.approx_heavy_symbols(spark, archive))
    assert {symbol for symbol, _, _ in heavy_hitters} == {"eth", "", "edge"}
    for symbol, n_estimate, n_total in heavy_hitters:
        assert n_total == 60_000
        assert 0 <= n_estimate - counts[symbol] <= 30


@on_real_and_hostile_data
def test_approx_latency_quantiles_are_within_rank_error(spark, archive):
    exact = {
        (path, day): values
        for path, day, values in sql_rows(
            archive, requests_sql.SORTED_LATENCIES_BY_PATH
        )
    }
    estimates = rows(requests.approx_latency_quantiles(spark, archive))
    assert len(estimates) == len(exact)
    for path, day, n, *quantiles in estimates:
        values = exact[path, day]
        assert n == len(values)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.001) * n), 1)
            max_rank = min(math.ceil((q + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@on_real_and_hostile_data
def test_bounded_state_drops_only_late_alerts(spark, archive):
    on_time_sql = """
        SELECT DISTINCT host, date_trunc('second', ts), cpu_pct
        FROM (SELECT *, max(date_trunc('second', ts)) OVER (ORDER BY seq) AS newest FROM cpu_samples)
        WHERE isfinite(cpu_pct) AND cpu_pct NOT BETWEEN 3 AND 50 AND epoch(newest - date_trunc('second', ts)) < 3600"""
    emitted = rows(cpu.stream_cpu_alerts_bounded_state(spark, archive, portions=3))
    assert len(emitted) == len(set(emitted))
    assert (
        set(sql_rows(archive, on_time_sql))
        <= set(emitted)
        <= set(sql_rows(archive, cpu_sql.SAMPLE_ALERTS))
    )


def test_all_alerts_are_delivered_with_stable_ids_despite_outage(
    spark, hostile_archive
):
    expected_sql = (
        f"SELECT host, ts::VARCHAR AS time_text, cpu_pct FROM ({cpu_sql.SAMPLE_ALERTS})"
    )
    received = cpu.alert_delivery(spark, hostile_archive)
    assert_matches_sql(received.drop("alert_id"), hostile_archive, expected_sql)
    assert received.select("alert_id").distinct().count() == received.count()
    assert_rows(cpu.alert_delivery(spark, hostile_archive), rows(received))


@on_real_and_hostile_data
def test_load_regimes_are_converged_ordered_and_no_worse_than_tertiles(spark, archive):
    regimes = cpu.cpu_load_regimes(spark, archive)
    assert_matches_sql(regimes.drop("regime"), archive, cpu_sql.HOURLY_LOAD)
    data = np.array(rows(regimes.select("min_pct", "mean_pct", "max_pct", "regime")))
    points = data[:, :3]
    labels = data[:, 3].astype(int)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    tertiles = np.array_split(points[points[:, 1].argsort()], 3)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.995
    assert ((points - centroids[labels]) ** 2).sum() <= sum(
        ((t - t.mean(axis=0)) ** 2).sum() for t in tertiles
    )


def min_pinball_loss(x, y, quantile=0.9):
    """Compute the minimum mean pinball loss of a linear fit by brute force.

    At least one optimal line passes through two of the points, or is horizontal through one.
    """
    points = np.unique(np.column_stack([x, y]), axis=0)
    min_loss = math.inf
    for anchor_x, anchor_y in points:
        right_points = points[points[:, 0] > anchor_x]
        slopes = np.append(
            (right_points[:, 1] - anchor_y) / (right_points[:, 0] - anchor_x), 0
        )
        residuals = y - anchor_y - slopes[:, None] * (x - anchor_x)
        min_loss = min(
            min_loss,
            np.maximum(quantile * residuals, (quantile - 1) * residuals)
            .mean(axis=1)
            .min(),
        )
    return min_loss


@pytest.mark.parametrize("archive", ["small", "hostile"], indirect=True)
def test_upper_bound_fit_has_near_optimal_pinball_loss(spark, archive):
    samples = run_sql(
        archive, f"SELECT site, avg_last, avg_next FROM {forecast_sql.USABLE_SAMPLES}"
    ).to_pandas()
    fits = rows(forecast.activity_upper_bound_fit(spark, archive))
    assert sorted(site for site, *_ in fits) == sorted(samples.site.unique())
    for site, n, slope, intercept, mean_loss in fits:
        x, y = samples[samples.site == site][["avg_last", "avg_next"]].to_numpy().T
        residuals = y - (intercept + slope * x)
        assert n == len(x)
        assert mean_loss == pytest.approx(
            np.maximum(0.9 * residuals, -0.1 * residuals).mean(), abs=1e-9
        )
        assert mean_loss <= 1.015 * min_pinball_loss(x, y) + 0.0005 + 1e-9


def test_richer_forecast_beats_naive_baseline_on_holdout_day(
    spark, medium_archive, tmp_path
):
    last_day_sql = f"""
        SELECT seq, site, avg_last, avg_next FROM {forecast_sql.USABLE_SAMPLES}
        QUALIFY ts::DATE = max(ts::DATE) OVER ()"""
    forecasts = forecast.activity_forecast_richer(spark, medium_archive, str(tmp_path))
    assert_matches_sql(
        forecasts.drop("prediction", "level"), medium_archive, last_day_sql
    )
    forecasts_pdf = forecasts.toPandas()

    def relative_error(predictions):
        return (
            (predictions - forecasts_pdf.avg_next).abs()
            / (forecasts_pdf.avg_next.abs() + 1)
        ).mean()

    assert relative_error(forecasts_pdf.prediction) < 0.9 * relative_error(
        forecasts_pdf.avg_last
    )
    assert ((forecasts_pdf.level == "high") == (forecasts_pdf.prediction >= 30)).all()
    assert (tmp_path / "trend_model" / "metadata").is_dir()


def test_unseen_attack_types_rank_above_unseen_symbols(spark, tmp_path):
    # These synthetic probes share no tokens with the corpus, so the classifier labels them all as normal.
    probes = [
        "../../etc/hosts",
        "${lookup:a}",
        "{{7*7}}",
        "$(id)",
        "'",
        "%253Cb%253E",
        "a" * 60 + ";id|sh",
    ]
    benign = [
        "newcoin",
        "ZZZ",
        "qq7",
        "averyveryverylongbutharmlesssymbolname",
        "coin3",
    ]
    corpus = [
        (f"{stem}{i % 10}" if i % 3 else stem, "normal_request")
        for i in range(30)
        for stem in ("coin", "ETH")
    ]
    corpus += [("<script>alert(1)</script>", "xss")] * 5
    payloads = [*probes, *benign, "<script>alert(2)</script>"]
    tables = {
        "payload_corpus": [(i, *example) for i, example in enumerate(corpus)],
        "access_log": [
            (i, "web", log_line(urllib.parse.quote(text)))
            for i, text in enumerate(payloads)
        ],
    }
    ranking = detection.unusual_payload_ranking(
        spark, write_archive(str(tmp_path), tables)
    )
    ranked = collect_column(ranking, "payload", order="place")
    assert set(ranked[: len(probes)]) == set(probes)
    assert set(ranked[len(probes) :]) == set(benign)


@pytest.mark.parametrize(
    "report",
    [
        traffic.approx_heavy_symbols,
        cpu.alert_delivery,
        cpu.cpu_load_regimes,
        forecast.activity_forecast_richer,
        forecast.activity_upper_bound_fit,
    ],
    ids=lambda report: report.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_archive, report):
    assert report(spark, empty_archive).isEmpty()
