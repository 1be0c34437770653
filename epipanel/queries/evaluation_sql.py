"""DuckDB SQL reference implementations of the evaluation reports for the linear and KNN (k=5) models."""

from epipanel.queries.common_sql import WEEK_SPINE, null_safe_corr
from epipanel.queries.models_sql import KNN_REGRESSION, LINEAR_REGRESSION

_WITH_ERRORS = f"""
WITH errors AS MATERIALIZED (
    SELECT *, predicted - actual AS e
    FROM (
        SELECT 'LM' AS model, * FROM ({LINEAR_REGRESSION})
        UNION ALL SELECT 'KNN5', * EXCLUDE (neighbours) FROM ({KNN_REGRESSION})))"""

REGRESSION_METRICS = f"""{_WITH_ERRORS}
SELECT frequency, model, coalesce(period, 0) AS period, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(bool_or(actual = 0 AND predicted <> 0), 'Infinity'::DOUBLE, 100 * avg(abs(e / nullif(actual, 0)))) AS mape,
       100 * avg(abs(e / nullif(actual, 0))) AS mape_nonzero,
       if(min(actual) < max(actual), 1 - sum(e * e) / (count(*) * var_pop(actual)), NULL) AS r2
FROM errors GROUP BY GROUPING SETS ((frequency, model, period), (frequency, model))"""

FIT_SUMMARY = f"""{_WITH_ERRORS}
SELECT model, count(*) AS n, round_even(pow({null_safe_corr("actual", "predicted")}, 2), 2) AS r2_corr,
       round_even(sqrt(avg(e * e)), 2) AS rmse
FROM errors WHERE frequency = 'Monthly' GROUP BY model"""

ERROR_BOX_SUMMARY = f"""{_WITH_ERRORS},
boxes AS (
    SELECT frequency, model, quantile_cont(abs(e), 0.25) AS q1, median(abs(e)) AS median,
           quantile_cont(abs(e), 0.75) AS q3
    FROM errors GROUP BY ALL),
fenced AS (
    SELECT *, abs(e) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM errors JOIN boxes USING (frequency, model))
SELECT frequency, model, count(*) AS n, q1, median, q3, min(abs(e)) FILTER (inside) AS whisker_low,
       max(abs(e)) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL"""


def _kernel_density(residuals_sql: str, group_col: str) -> str:
    iqr = "(quantile_cont(e, 0.75) - quantile_cont(e, 0.25))"
    return f"""
WITH residuals AS MATERIALIZED ({residuals_sql}),
frames AS (
    SELECT {group_col}, count(*) AS n, min(e) AS low, max(e) AS high,
           if(min(e) < max(e), 0.9 * least(stddev_samp(e), nullif({iqr}, 0) / 1.34) * pow(count(*), -0.2), NULL)
           AS bandwidth
    FROM residuals GROUP BY ALL),
grid AS (SELECT *, low + (high - low) * point / 511 AS x FROM frames CROSS JOIN range(512) points(point))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT {group_col}, point::INT AS point, n, x, bandwidth,
           avg(exp(-pow((x - e) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN residuals USING ({group_col}) GROUP BY ALL)"""


_MONTHLY_RESIDUALS = (
    f"{_WITH_ERRORS} SELECT model, e FROM errors WHERE frequency = 'Monthly'"
)

RESIDUAL_DENSITY = (
    f"SELECT * EXCLUDE (n) FROM ({_kernel_density(_MONTHLY_RESIDUALS, 'model')})"
)

# Exact kernel density estimate, used as the reference for the binned approximation.
EXACT_DENSITY_BY_WEEK = _kernel_density(
    f"SELECT period AS epi_week, predicted - actual AS e FROM ({LINEAR_REGRESSION}) WHERE frequency = 'Weekly'",
    "epi_week",
)

MODEL_ERRORS_BY_AREA = f"""{_WITH_ERRORS}
SELECT *, row_number() OVER (PARTITION BY frequency, state ORDER BY round(rmse, 9), model <> 'LM') = 1 AS better,
       rank() OVER (PARTITION BY frequency, model ORDER BY round(rmse, 9) DESC) AS worst_rank
FROM (
    SELECT frequency, model, state, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
    FROM errors GROUP BY ALL)"""

FREQUENCY_COMPARISON = f"""{_WITH_ERRORS},
averaged AS (
    SELECT model, state, month AS period, avg(predicted) AS from_weeks
    FROM errors JOIN ({WEEK_SPINE}) ON epi_year = 2022 AND epi_week = errors.period
    WHERE frequency = 'Weekly' GROUP BY ALL)
SELECT model, count(*) AS n, sqrt(avg(e * e)) AS monthly_fit_rmse,
       sqrt(avg(pow(from_weeks - actual, 2))) AS weekly_fit_rmse
FROM errors JOIN averaged USING (model, state, period) WHERE frequency = 'Monthly' GROUP BY model"""

# Reads a long-format ``predictions`` table, because the tree models' predictions cannot be reproduced in SQL.
PAIRED_ERROR_GAPS = """
WITH ordered AS (
    SELECT *, pow(predicted - actual, 2) AS square, list_position(['LM', 'KNN', 'RF', 'GBT'], model) AS place
    FROM predictions),
paired AS (
    SELECT frequency, a.model AS model_a, b.model AS model_b, state, a.square AS square_a, b.square AS square_b,
           avg(a.square - b.square) OVER (PARTITION BY frequency, a.model, b.model) AS gap
    FROM ordered a JOIN ordered b USING (frequency, state, period) WHERE a.place < b.place),
by_area AS (
    SELECT frequency, model_a, model_b, state, sum(square_a - square_b - gap) AS surplus FROM paired GROUP BY ALL),
spreads AS (
    SELECT frequency, model_a, model_b, count(*) AS areas, sum(surplus * surplus) AS spread FROM by_area GROUP BY ALL),
means AS (
    SELECT frequency, model_a, model_b, count(*) AS n, sqrt(avg(square_a)) AS rmse_a, sqrt(avg(square_b)) AS rmse_b,
           avg(square_a - square_b) AS mse_gap
    FROM paired GROUP BY ALL)
SELECT frequency, model_a, model_b, n, areas, rmse_a, rmse_b, mse_gap,
       sqrt(areas / nullif(areas - 1, 0) * spread) / n AS std_error,
       if(abs(mse_gap) > 1.96 * std_error, if(mse_gap < 0, model_a, model_b), NULL) AS winner
FROM means JOIN spreads USING (frequency, model_a, model_b)"""
