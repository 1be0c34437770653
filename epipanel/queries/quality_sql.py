"""The results of the feed quality queries in DuckDB SQL."""

from epipanel.queries.areas_sql import POPULATION_DIMENSION
from epipanel.queries.common_sql import (
    ALL_RECORDS,
    WEEK_SPINE,
    epi_week,
    epi_year,
    week_ending_saturday,
)
from epipanel.queries.feeds_sql import (
    TYPED_CASES,
    TYPED_DEATHS,
    TYPED_HOSPITAL,
    TYPED_VACCINES,
)
from epipanel.queries.panels_sql import PANEL_GRID
from epipanel.sources.feeds import FEEDS

FEED_JSON_SCAN = " UNION ALL ".join(f"""
SELECT '{feed.name}' AS feed, '{field}' AS field, count(*) AS records, count({field}) AS present,
       count(DISTINCT {field}) AS distinct_values, max(length({field}))::INT AS longest
FROM {feed.name}""" for feed in FEEDS for field in feed.text_fields)

EPI_CALENDAR = f"""
SELECT day, {epi_year("day")} AS epi_year, {epi_week("day")} AS epi_week, {week_ending_saturday("day")} AS week_end,
       month(day)::INT AS month, date_trunc('month', day)::DATE AS month_start,
       month({week_ending_saturday("day")}) <> month(day) AS crosses_month, count(*) AS records
FROM ({ALL_RECORDS}) WHERE day IS NOT NULL GROUP BY day"""

FEED_PANEL_RECONCILIATION = f"""
WITH grid AS MATERIALIZED ({PANEL_GRID}),
cells AS MATERIALIZED (
    SELECT false AS by_name, state AS area, epi_year, epi_week, month FROM grid
    UNION SELECT true, state_full, epi_year, epi_week, month FROM grid),
records AS (
    SELECT 'case_feed' AS feed, *, cases AS amount FROM ({TYPED_CASES})
    UNION ALL BY NAME SELECT 'hospital_feed' AS feed, *, new_hosp AS amount FROM ({TYPED_HOSPITAL})
    UNION ALL BY NAME SELECT 'death_feed' AS feed, *, covid_deaths AS amount FROM ({TYPED_DEATHS})
    UNION ALL BY NAME SELECT 'vaccine_feed' AS feed, *, series_complete AS amount FROM ({TYPED_VACCINES})),
fates AS (
    SELECT feed, amount,
           CASE WHEN feed = 'vaccine_feed' AND date_type IS DISTINCT FROM 'Admin' THEN 'not_admin'
                WHEN day IS NULL THEN 'bad_date'
                WHEN known IS NULL THEN 'unknown_area'
                WHEN c.month IS NULL THEN 'no_week'
                WHEN c.month <> r.month THEN 'other_month'
                ELSE 'counted' END AS fate
    FROM (SELECT *, feed = 'death_feed' AS by_name FROM records) r
    LEFT JOIN (SELECT DISTINCT by_name, area, true AS known FROM cells) USING (by_name, area)
    LEFT JOIN cells c USING (by_name, area, epi_year, epi_week))
SELECT feed, fate, count(*) AS records, coalesce(sum(amount), 0) AS amount FROM fates GROUP BY ALL"""

WEEK_NUMBER_MISMATCHES = f"""
WITH stated AS (
    SELECT 'death_feed' AS feed, area, day, epi_year, epi_week AS stated_week FROM ({TYPED_DEATHS})
    UNION ALL SELECT 'vaccine_feed', area, day, epi_year, epi_week FROM ({TYPED_VACCINES}))
SELECT feed, epi_year, {epi_week("day")} AS epi_week, stated_week, count(*) AS records, count(DISTINCT area) AS areas
FROM stated WHERE day IS NOT NULL AND stated_week IS DISTINCT FROM {epi_week("day")} GROUP BY ALL"""

REPEATED_DEATH_WEEKS = f"""
SELECT * EXCLUDE (totals), totals[1] AS first_total, totals[-1] AS last_total, totals[-1] - totals[1] AS revision
FROM (
    SELECT area AS state_full, epi_year, month, epi_week, count(*) AS records,
           count(DISTINCT [covid_deaths, total_deaths]) AS versions,
           list(total_deaths ORDER BY received_at, total_deaths NULLS FIRST) AS totals
    FROM ({TYPED_DEATHS})
    WHERE area <> 'All Areas' AND day IS NOT NULL AND epi_week IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)"""

REPORTING_GAPS = f"""
WITH spine AS ({WEEK_SPINE}),
reported AS (
    SELECT DISTINCT feed, area, week_end FROM ({ALL_RECORDS}) JOIN spine ON week_end = {week_ending_saturday("day")}
    WHERE area IS NOT NULL),
spans AS (SELECT feed, area, min(week_end) AS earliest, max(week_end) AS latest FROM reported GROUP BY ALL),
silent AS (
    SELECT feed, area, week_end FROM spans JOIN spine ON week_end BETWEEN earliest AND latest
    EXCEPT SELECT * FROM reported),
runs AS (
    SELECT *, week_end - 7 * (row_number() OVER (PARTITION BY feed, area ORDER BY week_end))::INT AS run FROM silent)
SELECT feed, area, min(week_end) AS first_week, max(week_end) AS last_week, count(*)::INT AS weeks
FROM runs GROUP BY feed, area, run"""

UNMATCHED_AREAS = f"""
WITH dimension AS ({POPULATION_DIMENSION}),
known AS (SELECT true AS by_name, state_full AS key FROM dimension UNION SELECT false, state FROM dimension),
sent AS (SELECT feed, feed = 'death_feed' AS by_name, area, count(*) AS records FROM ({ALL_RECORDS}) GROUP BY ALL)
SELECT feed, area, records,
       (SELECT min(key) FROM known k
        WHERE k.by_name = s.by_name AND lower(trim(key, ' ')) = lower(trim(s.area, ' '))) AS suggestion
FROM sent s
WHERE NOT EXISTS (FROM known k WHERE k.by_name = s.by_name AND k.key = s.area)"""

# What the sketches estimate.
EXACT_FEED_COVERAGE = f"""
SELECT epi_year, coalesce(epi_week, 0) AS epi_week, count(*) AS records,
       count(DISTINCT site_id) AS sites, count(DISTINCT area) AS areas
FROM ({TYPED_HOSPITAL}) WHERE day IS NOT NULL GROUP BY GROUPING SETS ((epi_year, epi_week), (epi_year))"""

APPROX_REPORTING_DELAY = f"""
SELECT feed, month_start, records, delays[(50 * records + 99) // 100] AS p50, delays[(95 * records + 99) // 100] AS p95,
       delays[(99 * records + 99) // 100] AS p99, delays[-1] AS longest
FROM (
    SELECT feed, date_trunc('month', day)::DATE AS month_start, count(*) AS records,
           list_sort(list((received_at::DATE - day)::INT)) AS delays
    FROM ({ALL_RECORDS}) WHERE day IS NOT NULL GROUP BY ALL)"""
