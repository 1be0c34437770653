"""DuckDB SQL for the expected output of each streaming job after all records have been processed."""

from epipanel.queries.common_sql import day, epi_week, number, week_ending_saturday
from epipanel.queries.features_sql import (
    FEATURES,
    PER_CAPITA_FEATURES,
    TEMPORAL_SPLIT,
    screening_ctes,
    gram_schmidt,
)
from epipanel.queries.feeds_sql import (
    COVERAGE_READINGS,
    HOSPITAL_SUMS,
    TYPED_DEATHS,
    TYPED_HOSPITAL,
)
from epipanel.queries.panels_sql import WEEKLY_PANEL_WHOLE_WEEKS

STREAM_WEEKLY_HOSPITAL = f"""
SELECT area AS state, week_end, count(*) AS records, {HOSPITAL_SUMS}
FROM ({TYPED_HOSPITAL}) WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

STREAM_DISTINCT_CASES = f"""
SELECT DISTINCT state, start_date, new_cases, {week_ending_saturday(day("start_date"))} AS week_end, {number("new_cases")} AS cases
FROM case_feed"""

STREAM_PANEL_UPSERT = WEEKLY_PANEL_WHOLE_WEEKS

STREAM_EXCESS_DEATHS = f"""
WITH latest AS (
    SELECT area AS state_full, week_end, total_deaths, if(week_end < DATE '2020-03-07', total_deaths, NULL) AS before
    FROM ({TYPED_DEATHS})
    WHERE area <> 'All Areas' AND total_deaths IS NOT NULL AND week_end BETWEEN '2020-01-25' AND '2023-12-30'
    QUALIFY row_number() OVER (PARTITION BY area, week_end ORDER BY received_at DESC, total_deaths DESC) = 1),
expected AS (
    SELECT state_full, week_end, total_deaths,
           coalesce(max(before) OVER (PARTITION BY state_full, {epi_week("week_end")}),
                    avg(before) OVER (PARTITION BY state_full)) AS expected_deaths
    FROM latest)
SELECT *, round_even(total_deaths - expected_deaths, 0) AS excess_deaths FROM expected"""

STREAM_LATEST_COVERAGE = f"""
SELECT area AS state, day AS as_of, series_complete_pct AS vacc_pct, bivalent_booster_pct AS boost_pct
FROM ({COVERAGE_READINGS})
QUALIFY row_number() OVER (
    PARTITION BY area
    ORDER BY day DESC, received_at DESC, series_complete_pct DESC, bivalent_booster_pct DESC NULLS LAST) = 1"""

_KEPT_OR_ZERO = ", ".join(
    f"if(('Weekly', '{name}', 'kept') IN (SELECT (frequency, feature, verdict) FROM verdicts), {name}, 0) AS {name}"
    for name in FEATURES
)

STREAM_MODEL_SCORING = f"""{screening_ctes(TEMPORAL_SPLIT)},
design AS MATERIALIZED (
    SELECT split, state, week_end, 1::DOUBLE AS unit, {_KEPT_OR_ZERO}, deaths100k AS actual,
           if(split = 'train', deaths100k, 0) AS rest
    FROM (
        SELECT * FROM splits WHERE frequency = 'Weekly' AND split = 'train'
        UNION ALL BY NAME
        SELECT 'new' AS split, * FROM ({PER_CAPITA_FEATURES}) WHERE epi_year >= 2022 AND state IS NOT NULL)),
complete AS (FROM design WHERE {" + ".join(FEATURES)} IS NOT NULL)
SELECT state, week_end, actual, -rest AS predicted, -rest - actual AS residual
FROM ({gram_schmidt("SELECT *, 0 AS pool FROM complete", "pool", ["unit", *FEATURES], ["rest"], "split = 'train'")})
WHERE split = 'new' AND unit_share > 0"""
