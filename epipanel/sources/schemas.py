"""Explicit schemas for all readers. Schema inference needs an extra pass and lets bad files change column types."""

from epipanel.sources.feeds import FEEDS, MEASURE_NAMES

ESTIMATE_PREFIX = "popestimate"
ESTIMATE_YEARS = range(2020, 2025)

POPULATION_ESTIMATES_SCHEMA = (
    "name string, sumlev string, estimatesbase2020 double, "
    + ", ".join(f"{ESTIMATE_PREFIX}{year} double" for year in ESTIMATE_YEARS)
)
REGION_DOCS_SCHEMA = "region string, region_name string, states array<string>"

_AREA_FIELDS = "state_full string, state string, population double, region string, region_name string"
_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURE_NAMES)

AREA_WEEKS_SCHEMA = f"week_end date, {_AREA_FIELDS}, {_MEASURE_FIELDS}"
GRID_SCHEMA = f"week_end date, epi_year int, epi_week int, month int, {_AREA_FIELDS}"
PANEL_SCHEMA = f"{GRID_SCHEMA}, {_MEASURE_FIELDS}, covid_death_rate double"

TABLE_SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "population_estimates": POPULATION_ESTIMATES_SCHEMA,
    "region_docs": REGION_DOCS_SCHEMA,
    "area_codes": "name string, code string",
    "code_overrides": "name string, code string",
    "region_labels": "region_name string, short_name string",
    "excluded_areas": "name string",
    "area_weeks": AREA_WEEKS_SCHEMA,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those above."""
    return [column.split()[0] for column in schema.split(",")]


GRID_COLUMNS = column_names(GRID_SCHEMA)
PANEL_COLUMNS = column_names(PANEL_SCHEMA)
