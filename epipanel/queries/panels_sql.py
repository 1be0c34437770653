"""DuckDB SQL reference implementations of the panel queries."""

from epipanel.queries.areas_sql import POPULATION_GRID
from epipanel.queries.common_sql import KEYED_AREA_WEEKS, MEASURES, rate
from epipanel.queries.feeds_sql import (
    CONFORM_DEATHS,
    HOSPITAL_SUMS,
    TYPED_CASES,
    TYPED_DEATHS,
    TYPED_HOSPITAL,
    TYPED_VACCINES,
    VACCINE_SUMS_AND_MEANS,
    WEEKLY_CASES,
    WEEKLY_HOSPITAL,
    WEEKLY_VACCINATION,
)

PANEL_GRID = f"SELECT * FROM ({POPULATION_GRID}) WHERE state_full NOT IN (SELECT name FROM excluded_areas)"

_ZERO_FILLED = ", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)

WEEKLY_PANEL = f"""
SELECT *, {rate("covid_deaths")} AS covid_death_rate
FROM (
    SELECT week_end, epi_year, epi_week, month, state_full, state, coalesce(population, 0) AS population,
           region, region_name, {_ZERO_FILLED}
    FROM ({PANEL_GRID})
    LEFT JOIN ({WEEKLY_CASES}) USING (state, epi_year, month, epi_week)
    LEFT JOIN ({WEEKLY_HOSPITAL}) USING (state, epi_year, month, epi_week)
    LEFT JOIN ({WEEKLY_VACCINATION}) USING (state, epi_year, month, epi_week)
    LEFT JOIN ({CONFORM_DEATHS}) USING (state_full, epi_year, month, epi_week))"""


def whole_week_panel(record_filter: str = "true") -> str:
    """Build SQL for the panel with one row per area and week, from the feed records matching ``record_filter``."""
    return f"""
WITH one_row AS (
    SELECT * FROM ({PANEL_GRID})
    QUALIFY row_number() OVER (
        PARTITION BY state_full, week_end
        ORDER BY population DESC NULLS LAST, region NULLS LAST, region_name NULLS LAST) = 1),
case_weeks AS (SELECT area AS state, week_end, sum(cases) AS cases FROM ({TYPED_CASES}) WHERE {record_filter} GROUP BY ALL),
hospital_weeks AS (SELECT area AS state, week_end, {HOSPITAL_SUMS} FROM ({TYPED_HOSPITAL}) WHERE {record_filter} GROUP BY ALL),
vaccine_weeks AS (
    SELECT area AS state, week_end, {VACCINE_SUMS_AND_MEANS}
    FROM ({TYPED_VACCINES}) WHERE date_type = 'Admin' AND {record_filter} GROUP BY ALL),
death_weeks AS (
    SELECT area AS state_full, week_end, max(covid_deaths) AS covid_deaths, max(total_deaths) AS total_deaths
    FROM ({TYPED_DEATHS}) WHERE area <> 'All Areas' AND {record_filter} GROUP BY ALL)
SELECT *, {rate("covid_deaths")} AS covid_death_rate
FROM (
    SELECT week_end, epi_year, epi_week, month(week_end - 3)::INT AS month, state_full, state, population,
           region, region_name, {_ZERO_FILLED}
    FROM one_row
    LEFT JOIN case_weeks USING (state, week_end)
    LEFT JOIN hospital_weeks USING (state, week_end)
    LEFT JOIN vaccine_weeks USING (state, week_end)
    LEFT JOIN death_weeks USING (state_full, week_end))"""


WEEKLY_PANEL_WHOLE_WEEKS = whole_week_panel()

PANEL_INCREMENTAL_REFRESH = f"""
WITH coded AS (
    SELECT area, week_end, received_at FROM ({TYPED_CASES})
    UNION ALL SELECT area, week_end, received_at FROM ({TYPED_HOSPITAL})
    UNION ALL SELECT area, week_end, received_at FROM ({TYPED_VACCINES}) WHERE date_type = 'Admin'),
named AS (SELECT area, week_end, received_at FROM ({TYPED_DEATHS}) WHERE area <> 'All Areas')
SELECT p.*,
       CASE WHEN p.week_end >= DATE '2023-07-01' THEN 'inserted'
            WHEN EXISTS (FROM coded r WHERE r.area = p.state AND r.week_end = p.week_end
                                        AND r.received_at >= TIMESTAMP '2023-07-01')
              OR EXISTS (FROM named r WHERE r.area = p.state_full AND r.week_end = p.week_end
                                        AND r.received_at >= TIMESTAMP '2023-07-01') THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({WEEKLY_PANEL_WHOLE_WEEKS}) p"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif(nullif({name}, ''), 'NA') AS {name}"
    for name in ("state_full", "state", "region", "region_name")
)

PANEL_CSV_EXPORT = (
    f"SELECT * REPLACE ({_CSV_ROUND_TRIP_COLUMNS}) FROM ({KEYED_AREA_WEEKS})"
)
