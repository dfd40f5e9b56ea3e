"""DuckDB SQL for the results of ``logwarden.plans.forecast``."""

from logwarden.plans.shared_sql import (
    ONLINE_LINES,
    ONLINE_SAMPLES,
    level,
    with_rolling_means,
)


def _usable_samples_sql(samples: str, id_columns: str) -> str:
    is_test = f"md5(concat_ws(':', 42, {id_columns})) < '33333333'"
    return f"(SELECT *, {is_test} AS is_test FROM {with_rolling_means(samples)} WHERE avg_last IS NOT NULL)"


_REGRESSION_AGGREGATES = """count(*) AS n, if(min(avg_last) = max(avg_last), 0, regr_slope(avg_next, avg_last)) AS slope,
           avg(avg_next) - slope * avg(avg_last) AS intercept"""
_LATEST_AGGREGATES = (
    "date_trunc('second', max(ts)) AS ts, arg_max(avg_last, t) AS avg_last"
)

USABLE_SAMPLES = _usable_samples_sql(ONLINE_SAMPLES, "seq")

TRAINING_SET = (
    f"SELECT seq, site, [avg_last] AS features, avg_next, is_test FROM {USABLE_SAMPLES}"
)

SITE_REGRESSIONS = (
    f"SELECT site, {_REGRESSION_AGGREGATES} FROM {USABLE_SAMPLES} GROUP BY site"
)

HOLDOUT_SCORES = f"""
SELECT seq, site, avg_last, avg_next, is_test, if(is_test, intercept + slope * avg_last, NULL) AS prediction,
       {level("prediction")} AS level
FROM {USABLE_SAMPLES}
LEFT JOIN (SELECT site, {_REGRESSION_AGGREGATES} FROM {USABLE_SAMPLES} WHERE NOT is_test GROUP BY site) USING (site)
"""

_HOLDOUT_FORECASTS = f"""
forecasts AS (
    SELECT site, slope, intercept, ts, avg_last, intercept + slope * avg_last AS prediction
    FROM (SELECT site, {_REGRESSION_AGGREGATES} FROM usable WHERE NOT is_test GROUP BY site)
    JOIN (SELECT site, {_LATEST_AGGREGATES} FROM usable WHERE is_test GROUP BY site) USING (site))
SELECT *, {level("prediction")} AS level
FROM (SELECT site, count(*) AS n_usable FROM usable GROUP BY site) LEFT JOIN forecasts USING (site)
"""

FILE_FORECASTS = f"WITH usable AS MATERIALIZED {_usable_samples_sql(ONLINE_LINES, 'file_id, seq')}, {_HOLDOUT_FORECASTS}"

SAMPLE_FORECASTS = f"WITH usable AS MATERIALIZED {USABLE_SAMPLES}, {_HOLDOUT_FORECASTS}"

LATEST_FORECASTS = f"""
SELECT site, n AS n_usable, ts, avg_last, intercept + slope * avg_last AS prediction, {level("prediction")} AS level
FROM ({SITE_REGRESSIONS}) JOIN (SELECT site, {_LATEST_AGGREGATES} FROM {USABLE_SAMPLES} GROUP BY site) USING (site)
"""

BACKTEST = f"""
WITH usable AS MATERIALIZED (SELECT *, ts::DATE AS test_date FROM {USABLE_SAMPLES}),
lines AS (
    SELECT today.site, today.test_date, {_REGRESSION_AGGREGATES}
    FROM (SELECT DISTINCT site, test_date FROM usable) today
    JOIN usable past ON past.site = today.site AND past.t < epoch(today.test_date) - 300
    GROUP BY today.site, today.test_date)
SELECT site, test_date, n AS n_train, count(*) AS n_test,
       avg(abs(intercept + slope * avg_last - avg_next)) AS model_mae,
       avg(abs(avg_last - avg_next)) AS naive_mae,
       count(*) FILTER ((intercept + slope * avg_last >= 30) = (avg_next >= 30)) AS n_level_right
FROM usable JOIN lines USING (site, test_date) GROUP BY site, test_date, n
"""
