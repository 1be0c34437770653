"""DuckDB SQL reference implementations of the deterministic models' predictions."""

from collections.abc import Sequence

from epipanel.queries.common_sql import null_safe_corr
from epipanel.queries.descriptive_sql import AREA_WEEKS_WITH_EXCESS
from epipanel.queries.features_sql import (
    DATED_WEEKLY_MEANS,
    FEATURES,
    RESAMPLE_MONTHLY,
    STANDARDIZE_FEATURES,
    TEMPORAL_SPLIT,
    per_capita,
    screening_ctes,
    split_by_year,
    gram_schmidt,
)
from epipanel.queries.panels_sql import WEEKLY_PANEL, whole_week_panel


def _least_squares(splits_sql: str, feature_cols: Sequence[str]) -> str:
    """Build SQL that predicts each test row as its target minus the residual after projecting out the features."""
    zero_filled_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in feature_cols
    )
    design_sql = f"""
SELECT frequency, split, state, period, 1::DOUBLE AS unit, {zero_filled_exprs}, deaths100k AS actual, deaths100k AS rest
FROM ({splits_sql})"""
    return f"""
SELECT frequency, state, period, actual, actual - rest AS predicted
FROM ({gram_schmidt(design_sql, "frequency", ["unit", *feature_cols], ["rest"], "split = 'train'")})
WHERE split = 'test' AND unit_share > 0"""


def _screened_least_squares(splits_sql: str) -> str:
    return screening_ctes(splits_sql) + _least_squares("FROM kept", FEATURES)


def linear_backtest(test_year: int) -> str:
    """Build SQL that predicts ``test_year`` with the monthly linear model trained on all earlier years."""
    return _screened_least_squares(f"""
SELECT 'Monthly' AS frequency, if(epi_year < {test_year}, 'train', 'test') AS split, month AS period, *
FROM ({RESAMPLE_MONTHLY}) WHERE epi_year <= {test_year} AND COLUMNS(*) IS NOT NULL""")


LINEAR_REGRESSION = _screened_least_squares(TEMPORAL_SPLIT)

LINEAR_REGRESSION_ON_FEEDS = _screened_least_squares(
    split_by_year(per_capita(WEEKLY_PANEL))
)

_TRAINING_SNAPSHOT = f"FROM ({whole_week_panel("received_at < TIMESTAMP '2022-01-16'")}) WHERE epi_year = 2021"
_SNAPSHOTS_BY_DELAY = " UNION ALL ".join(
    f"SELECT *, {delay_days} AS wait_days FROM ({whole_week_panel(f'received_at::DATE <= week_end + {delay_days}')})"
    for delay_days in (7, 14, 28)
)
# To reuse the fit's (state, period) key, replay rows use state_full as state and encode week and delay in period.
_REPLAY_ROWS = f"""
SELECT * REPLACE (state_full AS state, 100 * (week_end - DATE '2022-01-01') + wait_days AS epi_week)
FROM ({_SNAPSHOTS_BY_DELAY}) WHERE epi_year = 2022 AND state IS NOT NULL AND population <> 0"""
_REPLAY_SPLITS = f"""
FROM ({split_by_year(per_capita(_TRAINING_SNAPSHOT))}) WHERE frequency = 'Weekly'
UNION ALL SELECT 'Weekly', 'test', state, epi_week, {", ".join(FEATURES)}, deaths100k FROM ({per_capita(_REPLAY_ROWS)})"""

POINT_IN_TIME_REPLAY = f"""
SELECT p.state AS state_full, r.week_end, (p.period % 100)::INT AS wait_days, r.cases100k, r.hosp100k, p.predicted,
       complete.covid_death_rate AS actual
FROM ({_screened_least_squares(_REPLAY_SPLITS)}) p
JOIN ({per_capita(_REPLAY_ROWS)}) r ON r.state = p.state AND r.epi_week = p.period
JOIN ({whole_week_panel()}) complete ON complete.state_full = p.state AND complete.week_end = r.week_end"""

EXCESS_RATE_MODEL = f"""
SELECT state, period AS month, actual, predicted
FROM ({_screened_least_squares(split_by_year(per_capita(AREA_WEEKS_WITH_EXCESS, "excess_deaths")))})
WHERE frequency = 'Monthly'"""

_LAGS = (1, 2, 3, 4)
_LAGGED = {
    f"{signal}_{lag}": f"back{lag}.{signal}"
    for signal in ("cases100k", "hosp100k")
    for lag in _LAGS
}
_LAG_JOINS = " ".join(
    f"JOIN weekly back{lag} ON back{lag}.state = w.state AND back{lag}.week_end = w.week_end - {7 * lag}"
    for lag in _LAGS
)

LAGGED_REGRESSION = f"""
WITH weekly AS MATERIALIZED ({DATED_WEEKLY_MEANS}),
lagged AS (
    SELECT 'Weekly' AS frequency, if(w.epi_year = 2021, 'train', 'test') AS split, w.state, w.epi_week AS period,
           w.deaths100k, {", ".join(f"{source} AS {name}" for name, source in _LAGGED.items())}
    FROM weekly w {_LAG_JOINS}
    WHERE w.epi_year IN (2021, 2022) AND w.deaths100k + {" + ".join(_LAGGED.values())} IS NOT NULL)
SELECT state, period AS epi_week, actual, predicted FROM ({_least_squares("FROM lagged", list(_LAGGED))})"""

LINEAR_FIT_BY_AREA = f"""
WITH weekly AS MATERIALIZED (
    SELECT split, state, cases100k AS c, hosp100k AS h, deaths100k AS y
    FROM ({TEMPORAL_SPLIT}) WHERE frequency = 'Weekly'),
parts AS (
    SELECT state, count(*) AS n_train, avg(c) AS mean_c, avg(h) AS mean_h, avg(y) AS mean_y,
           if(count(*) >= 3 AND pow({null_safe_corr("c", "h")}, 2) <= 0.999999, 1 - pow(corr(c, h), 2), NULL) AS apart,
           regr_slope(y, c) - regr_slope(y, h) * regr_slope(h, c) AS own_c,
           regr_slope(y, h) - regr_slope(y, c) * regr_slope(c, h) AS own_h
    FROM weekly WHERE split = 'train' GROUP BY state),
fits AS (
    SELECT state, n_train, mean_y - (own_c * mean_c + own_h * mean_h) / apart AS intercept,
           own_c / apart AS cases_slope, own_h / apart AS hosp_slope
    FROM parts)
SELECT state, n_train, count(y) AS n_test, intercept, cases_slope, hosp_slope,
       sqrt(avg(pow(intercept + cases_slope * c + hosp_slope * h - y, 2))) AS test_rmse
FROM fits LEFT JOIN (FROM weekly WHERE split = 'test') USING (state)
GROUP BY state, n_train, intercept, cases_slope, hosp_slope"""

ALL_DISTANCES = f"""
WITH scaled AS MATERIALIZED ({STANDARDIZE_FEATURES})
SELECT frequency, q.state, q.period, q.deaths100k AS actual,
       t.state AS neighbour_state, t.period AS neighbour_period, t.deaths100k AS neighbour_deaths100k,
       {" + ".join(f"coalesce((q.{x} - t.{x}) * (q.{x} - t.{x}), 0)" for x in FEATURES)} AS squared
FROM scaled q JOIN scaled t USING (frequency) WHERE q.split = 'test' AND t.split = 'train'"""


def knn_regression(k: int) -> str:
    """Build SQL for KNN predictions with ``k`` neighbours, including ties."""
    return f"""
SELECT frequency, state, period, actual, avg(neighbour_deaths100k) AS predicted, count(*) AS neighbours
FROM (
    FROM ({ALL_DISTANCES})
    QUALIFY rank() OVER (PARTITION BY frequency, state, period ORDER BY round(squared, 9)) <= {k})
GROUP BY ALL"""


KNN_REGRESSION = knn_regression(5)

KNN_NEIGHBOURS = f"""
SELECT state, period AS month, (row_number() OVER nearest)::INT AS position, neighbour_state,
       neighbour_period AS neighbour_month, sqrt(squared) AS distance, neighbour_deaths100k
FROM ({ALL_DISTANCES}) WHERE frequency = 'Monthly'
WINDOW nearest AS (PARTITION BY state, period ORDER BY round(squared, 9), neighbour_state, neighbour_period)
QUALIFY row_number() OVER nearest <= 5"""

# Score the feature vectors in ``positions`` with a saved single-layer forest by traversing each tree to a leaf.
FOREST_WALK = """
WITH RECURSIVE nodes AS (
    SELECT node AS tree, generate_subscripts(mean, 1) - 1 AS place, unnest(feature) AS feature,
           unnest(threshold) AS threshold, unnest("left") AS lower_child, unnest(mean) AS mean
    FROM subtrees),
walk AS (
    SELECT id, position, nodes.* FROM positions JOIN nodes ON place = 0
    UNION ALL
    SELECT id, position, nodes.*
    FROM walk JOIN nodes
      ON nodes.tree = walk.tree AND nodes.place = walk.lower_child + (position[walk.feature + 1] > walk.threshold)::INT
    WHERE walk.feature >= 0)
SELECT id, avg(mean) AS predicted FROM walk WHERE feature < 0 GROUP BY id"""
