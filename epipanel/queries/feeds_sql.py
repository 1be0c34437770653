"""DuckDB SQL reference implementations of the single-feed queries."""

from epipanel.queries.common_sql import (
    FEED_FIELDS,
    WEEK_SPINE,
    day,
    epi_week,
    epi_year,
    number,
    week_ending_saturday,
    week_number,
)

# Numeric fields of each feed, as a mapping from typed column name to raw field name.
_NUMERIC_FIELDS = {
    "case_feed": {"cases": "new_cases"},
    "hospital_feed": {
        "new_hosp": "new_covid_19_hospital",
        "total_hosp": "total_hospitalized_covid",
        "icu_hosp": "covid_19_icu_bed_occupancy",
    },
    "death_feed": {"covid_deaths": "covid_19_deaths", "total_deaths": "total_deaths"},
    "vaccine_feed": {
        "series_complete": "series_complete_daily",
        "series_complete_pct": "series_complete_pop_pct",
        "booster": "booster_daily",
        "bivalent_booster": "bivalent_booster_cumulative",
        "bivalent_booster_pct": "bivalent_booster_pop_pct",
    },
}
_FEEDS_WITH_WEEK_NUMBER = ("death_feed", "vaccine_feed")


def _typed_feed(feed: str, *extra_cols: str) -> str:
    area_col, date_col = FEED_FIELDS[feed]
    week_expr = (
        week_number("mmwr_week") if feed in _FEEDS_WITH_WEEK_NUMBER else epi_week("day")
    )
    columns = ", ".join(
        [
            *(
                f"{number(field)} AS {name}"
                for name, field in _NUMERIC_FIELDS[feed].items()
            ),
            *extra_cols,
        ]
    )
    return f"""
SELECT {area_col} AS area, day, {week_ending_saturday("day")} AS week_end, {epi_year("day")} AS epi_year, month(day)::INT AS month,
       {week_expr} AS epi_week, {columns}, received_at
FROM (SELECT *, {day(date_col)} AS day FROM {feed})"""


TYPED_CASES = _typed_feed("case_feed")
TYPED_HOSPITAL = _typed_feed("hospital_feed", "site_id")
TYPED_DEATHS = _typed_feed("death_feed")
TYPED_VACCINES = _typed_feed("vaccine_feed", "date_type")

HOSPITAL_SUMS = """coalesce(sum(new_hosp), 0) AS new_hosp, coalesce(sum(total_hosp), 0) AS total_hosp,
       coalesce(sum(icu_hosp), 0) AS icu_hosp"""

VACCINE_SUMS_AND_MEANS = """coalesce(sum(series_complete), 0) AS series_complete,
       avg(series_complete_pct) AS series_complete_pct, coalesce(sum(booster), 0) AS booster,
       coalesce(sum(bivalent_booster), 0) AS bivalent_booster, avg(bivalent_booster_pct) AS bivalent_booster_pct"""

COVERAGE_READINGS = f"""
SELECT * FROM ({TYPED_VACCINES})
WHERE date_type = 'Admin' AND area IS NOT NULL AND day IS NOT NULL AND series_complete_pct IS NOT NULL"""

TYPED_HOSPITAL_RECORDS = f"""
SELECT area AS jurisdiction, site_id, day, epi_year, epi_week, week_end, month, new_hosp, total_hosp, icu_hosp
FROM ({TYPED_HOSPITAL})"""

WEEKLY_CASES = f"""
SELECT area AS state, epi_year, month, epi_week, coalesce(sum(cases), 0) AS cases FROM ({TYPED_CASES}) GROUP BY ALL"""

WEEKLY_HOSPITAL = f"""
SELECT area AS state, epi_year, month, epi_week, {HOSPITAL_SUMS} FROM ({TYPED_HOSPITAL}) GROUP BY ALL"""

WEEKLY_VACCINATION = f"""
SELECT area AS state, epi_year, month, epi_week, {VACCINE_SUMS_AND_MEANS}
FROM ({TYPED_VACCINES}) WHERE date_type = 'Admin' GROUP BY ALL"""

CONFORM_DEATHS = f"""
SELECT area AS state_full, epi_year, month, epi_week, covid_deaths, total_deaths
FROM ({TYPED_DEATHS}) WHERE area <> 'All Areas'"""

VACCINATION_CARRY_FORWARD = f"""
WITH daily AS (SELECT area, day, max(series_complete_pct) AS pct FROM ({COVERAGE_READINGS}) GROUP BY ALL),
grid AS (SELECT area, week_end FROM (SELECT DISTINCT area FROM daily) CROSS JOIN ({WEEK_SPINE}))
SELECT g.area AS state, g.week_end, d.day AS as_of, coalesce(d.pct, 0) AS coverage_pct,
       coalesce(g.week_end - d.day > 6, false) AS carried
FROM grid g ASOF LEFT JOIN daily d ON g.area = d.area AND g.week_end >= d.day"""


def _validation_results(feed: str) -> str:
    area_col, date_col = FEED_FIELDS[feed]
    is_invalid_week = (
        f"{week_number('mmwr_week')} IS NULL"
        if feed in _FEEDS_WITH_WEEK_NUMBER
        else "false"
    )
    has_invalid_number = " OR ".join(
        f"({field} IS NOT NULL AND {number(field)} IS NULL)"
        for field in _NUMERIC_FIELDS[feed].values()
    )
    return f"""
SELECT '{feed}' AS feed, date_trunc('month', received_at)::DATE AS received_month,
       CASE WHEN {area_col} IS NULL OR regexp_full_match({area_col}, ' *') THEN 'no_area'
            WHEN {day(date_col)} IS NULL THEN 'bad_date'
            WHEN {is_invalid_week} THEN 'bad_week'
            WHEN {has_invalid_number} THEN 'bad_number'
            ELSE 'accepted' END AS verdict
FROM {feed}"""


FEED_INGEST = f"SELECT *, count(*) AS records FROM ({' UNION ALL '.join(map(_validation_results, FEED_FIELDS))}) GROUP BY ALL"

LATEST_HOSPITAL_REPORTS = f"""
SELECT area AS jurisdiction, site_id, day, new_hosp, total_hosp, icu_hosp, received_at,
       min(received_at) OVER (PARTITION BY area, site_id, day) AS first_received_at
FROM ({TYPED_HOSPITAL})
WHERE area IS NOT NULL AND site_id IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area, site_id, day
    ORDER BY received_at DESC, new_hosp DESC NULLS LAST, total_hosp DESC NULLS LAST, icu_hosp DESC NULLS LAST) = 1"""
