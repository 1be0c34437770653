"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

The reference queries favour clarity over performance, using cross joins and whole-partition windows that the
Spark plans avoid, and they share no code with those plans. The library never runs them.
"""

# Maps each feed to its area and date columns.
FEED_FIELDS = {
    "case_feed": ("state", "start_date"),
    "hospital_feed": ("jurisdiction", "collection_date"),
    "death_feed": ("state", "start_date"),
    "vaccine_feed": ("location", "date"),
}


def day(text: str) -> str:
    """Return SQL that parses a string as a date, or null if invalid."""
    is_valid_format = f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({text}, '0000')"
    return f"(CASE WHEN {is_valid_format} THEN TRY_CAST(left({text}, 10) AS DATE) END)"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    is_valid_format = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_valid_format} AND isfinite({value}) THEN {value} END)"


def week_number(text: str) -> str:
    """Return SQL that parses a reported week number as an integer from 1 to 53."""
    return f"list_position(generate_series(1, 53)::DOUBLE[], {number(text)})"


def week_ending_saturday(date: str) -> str:
    """Return SQL for the Saturday on or after a date."""
    return f"({date} + (6 - dayofweek({date}))::INT)"


def epi_year(date: str) -> str:
    """Return SQL for a date's epi-year: the calendar year of that week's Wednesday."""
    return f"year({week_ending_saturday(date)} - 3)::INT"


def epi_week(date: str) -> str:
    """Return SQL for a date's epi-week: the ordinal of that week's Wednesday within its year."""
    return f"((dayofyear({week_ending_saturday(date)} - 3) + 6) // 7)::INT"


def rate(count: str) -> str:
    """Return SQL that converts a count to a rate per 100,000 people."""
    return f"({count} / nullif(population, 0) * 100000)"


def null_safe_corr(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, or null if either input is constant."""
    return f"(CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END)"


WEEK_SPINE = f"""
SELECT week_end, {epi_year("week_end")} AS epi_year, {epi_week("week_end")} AS epi_week, month(week_end)::INT AS month
FROM (SELECT DATE '2020-01-25' + (7 * i)::INT AS week_end FROM range(206) weeks(i))"""

ALL_RECORDS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {area} AS area, {day(date)} AS day, received_at FROM {feed}"
    for feed, (area, date) in FEED_FIELDS.items()
)

MEASURES = (
    "cases",
    "new_hosp",
    "total_hosp",
    "icu_hosp",
    "covid_deaths",
    "total_deaths",
    "series_complete",
    "series_complete_pct",
    "booster",
    "bivalent_booster",
    "bivalent_booster_pct",
)

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in ("population", *MEASURES)
)

KEYED_AREA_WEEKS = f"""
SELECT week_end, {epi_year("week_end")} AS epi_year, {epi_week("week_end")} AS epi_week, month(week_end)::INT AS month,
       state_full, state, population, region, region_name, {", ".join(MEASURES)},
       {rate("covid_deaths")} AS covid_death_rate
FROM (SELECT * REPLACE ({_WITHOUT_NAN}) FROM area_weeks)"""
