"""Definitions of the four feeds and how each maps to the panel.

These definitions drive all feed reading, validation, aggregation and streaming.
"""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Measure:
    """A numeric feed measure: its panel column, raw source field and weekly aggregation function."""

    name: str
    field: str
    combine: Literal["sum", "mean", "max"] = "sum"


@dataclass(frozen=True)
class Feed:
    """The definition of a raw source feed.

    Attributes:
        name: Table or directory name.
        fields: Column names and types, excluding ``received_at``. The first column identifies the area.
        date_field: String column containing the record date.
        measures: Numeric measures, with the primary measure first.
        area_key: Panel column used as the area join key, either the code or the full name.
        week_field: Column containing the source-reported epi-week number, if any.
        counted: SQL predicate selecting the typed records to include in the panel.
        has_national_total: Whether the feed includes a national total whose name could be mistaken for an area.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    date_field: str
    measures: tuple[Measure, ...]
    area_key: Literal["state", "state_full"] = "state"
    week_field: str | None = None
    counted: str = "true"
    has_national_total: bool = False

    @property
    def area_field(self) -> str:
        return self.fields[0][0]

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]

    @property
    def text_fields(self) -> list[str]:
        return [name for name, dtype in self.fields if dtype == "string"]

    @property
    def parsed_fields(self) -> set[str]:
        """The raw fields that are replaced by parsed columns in typed records."""
        key_fields = {self.area_field, self.date_field, self.week_field} - {None}
        return key_fields | {measure.field for measure in self.measures}

    @property
    def text_schema(self) -> str:
        """The all-string schema of a downloaded response."""
        return ", ".join(f"{name} string" for name in self.text_fields)

    @property
    def schema(self) -> str:
        """The schema of the landed table, including the ``received_at`` arrival timestamp."""
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in (*self.fields, ("received_at", "timestamp_ntz"))
        )


def _string_fields(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((name, "string") for name in names)


CASE_FEED = Feed(
    name="case_feed",
    fields=_string_fields("state", "start_date", "new_cases"),
    date_field="start_date",
    measures=(Measure("cases", "new_cases"),),
)

HOSPITAL_FEED = Feed(
    name="hospital_feed",
    fields=(
        ("jurisdiction", "string"),
        ("site_id", "bigint"),
        *_string_fields(
            "collection_date",
            "new_covid_19_hospital",
            "total_hospitalized_covid",
            "covid_19_icu_bed_occupancy",
        ),
    ),
    date_field="collection_date",
    measures=(
        Measure("new_hosp", "new_covid_19_hospital"),
        Measure("total_hosp", "total_hospitalized_covid"),
        Measure("icu_hosp", "covid_19_icu_bed_occupancy"),
    ),
)

DEATH_FEED = Feed(
    name="death_feed",
    fields=_string_fields(
        "state",
        "start_date",
        "mmwr_week",
        "covid_19_deaths",
        "total_deaths",
        "footnote",
    ),
    date_field="start_date",
    # A resubmitted week is a revision of the earlier count, so the values must not be summed.
    measures=(
        Measure("covid_deaths", "covid_19_deaths", "max"),
        Measure("total_deaths", "total_deaths", "max"),
    ),
    area_key="state_full",
    week_field="mmwr_week",
    has_national_total=True,
)

VACCINE_FEED = Feed(
    name="vaccine_feed",
    fields=_string_fields(
        "location",
        "date",
        "date_type",
        "mmwr_week",
        "series_complete_daily",
        "series_complete_pop_pct",
        "booster_daily",
        "bivalent_booster_cumulative",
        "bivalent_booster_pop_pct",
    ),
    date_field="date",
    measures=(
        Measure("series_complete", "series_complete_daily"),
        Measure("series_complete_pct", "series_complete_pop_pct", "mean"),
        Measure("booster", "booster_daily"),
        Measure("bivalent_booster", "bivalent_booster_cumulative"),
        Measure("bivalent_booster_pct", "bivalent_booster_pop_pct", "mean"),
    ),
    week_field="mmwr_week",
    # Each dose appears twice, by administration date and by report date. Filter to avoid double counting.
    counted="date_type = 'Admin'",
)

FEEDS = (CASE_FEED, HOSPITAL_FEED, DEATH_FEED, VACCINE_FEED)
MEASURES = tuple(measure for feed in FEEDS for measure in feed.measures)
MEASURE_NAMES = [measure.name for measure in MEASURES]
