"""Parse raw feeds into typed, dated records and weekly aggregates. Row-level steps support batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, datediff, explode, lit

from epipanel.functions.calendar import calendar_keys, week_ending
from epipanel.functions.parsing import parse_date, parse_number, parse_week_number
from epipanel.operators.reshape import union_by_name, union_with_label
from epipanel.operators.weeks import carry_forward
from epipanel.sources.feeds import (
    DEATH_FEED,
    HOSPITAL_FEED,
    VACCINE_FEED,
    Feed,
    Measure,
)
from epipanel.study import DEFAULT_STUDY, Study

RawFeeds = Mapping[Feed, DataFrame]

PERIOD_KEYS = ["epi_year", "month", "epi_week"]


def parse_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's string fields into ``area``, ``day``, ``stated_week`` (if present) and numeric measures.

    Other columns pass through. With column pruning, Spark parses only the measures that a query uses.
    """
    # Predicate pushdown inlines an ordinary expression into each filter on it, and joins add several such filters
    # on the calendar keys. Filters are not pushed below a generator, so explode ensures each date is parsed once.
    with_day = raw.withColumn("day", explode(array(parse_date(feed.date_field))))
    return with_day.select(
        col(feed.area_field).alias("area"),
        "day",
        *(
            [parse_week_number(feed.week_field).alias("stated_week")]
            if feed.week_field
            else []
        ),
        *(parse_number(measure.field).alias(measure.name) for measure in feed.measures),
        *(name for name in raw.columns if name not in feed.parsed_fields),
    )


def eligible_records(
    raw: DataFrame, feed: Feed, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the parsed records that pass the feed's filter, excluding any national totals."""
    records = parse_records(raw, feed).filter(feed.counted)
    return (
        records.filter(col("area") != study.national_total)
        if feed.has_national_total
        else records
    )


def record_dates(feeds: RawFeeds) -> DataFrame:
    """Return ``feed``, ``area``, ``day`` and ``received_at`` for every record with a parseable date."""
    dates_by_feed = {
        feed.name: parse_records(raw, feed).select("area", "day", "received_at")
        for feed, raw in feeds.items()
    }
    return union_with_label(dates_by_feed, "feed").filter("day IS NOT NULL")


def with_reported_period(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``PERIOD_KEYS``. A week number reported by the source takes precedence over the one from the date."""
    calendar_cols = calendar_keys("day")
    if feed.week_field:
        calendar_cols["epi_week"] = col("stated_week")
    return records.withColumns(calendar_cols)


def weekly_aggregate(measure: Measure) -> Column:
    """Return a measure's weekly aggregate expression. With no non-null values, a sum is 0 and a mean or max is null."""
    if measure.combine == "sum":
        return coalesce(F.sum(measure.name), lit(0.0)).alias(measure.name)
    return (avg if measure.combine == "mean" else F.max)(measure.name).alias(
        measure.name
    )


def reported_week_totals(feeds: RawFeeds) -> DataFrame:
    """Aggregate the feeds keyed by area code per ``state`` and reported period, in a single shuffle.

    The calendar month is part of the period, so a week that spans two months can have two rows.
    """
    records = union_by_name(
        with_reported_period(eligible_records(raw, feed), feed)
        for feed, raw in feeds.items()
    )
    agg_exprs = (
        weekly_aggregate(measure) for feed in feeds for measure in feed.measures
    )
    return records.groupBy(col("area").alias("state"), *PERIOD_KEYS).agg(*agg_exprs)


def conformed_deaths(
    raw: DataFrame, *extra_cols: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return parsed, unaggregated area-level death records with their join keys and any ``extra_cols``."""
    records = with_reported_period(eligible_records(raw, DEATH_FEED, study), DEATH_FEED)
    return records.select(
        col("area").alias("state_full"),
        *PERIOD_KEYS,
        *DEATH_FEED.measure_names,
        *extra_cols,
    )


def hospital_records(raw: DataFrame) -> DataFrame:
    """Return every hospital report with its date, calendar keys and measures."""
    records = parse_records(raw, HOSPITAL_FEED).withColumns(
        {**calendar_keys("day"), "week_end": week_ending("day")}
    )
    calendar_cols = ["day", "epi_year", "epi_week", "week_end", "month"]
    return records.select(
        col("area").alias("jurisdiction"),
        "site_id",
        *calendar_cols,
        *HOSPITAL_FEED.measure_names,
    )


def coverage_readings(raw: DataFrame) -> DataFrame:
    """Return the eligible vaccination records with a non-null area, date and coverage."""
    return eligible_records(raw, VACCINE_FEED).dropna(
        subset=["area", "day", "series_complete_pct"]
    )


def coverage_by_week(raw: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Forward-fill each area's vaccination coverage by week. ``carried`` flags a reading from an earlier week."""
    readings = coverage_readings(raw)
    filled = carry_forward(
        readings,
        ["area"],
        "day",
        "series_complete_pct",
        study.first_week,
        study.last_week,
    )
    return filled.select(
        col("area").alias("state"),
        "week_end",
        "as_of",
        coalesce("series_complete_pct", lit(0.0)).alias("coverage_pct"),
        coalesce(datediff("week_end", "as_of") > 6, lit(False)).alias("carried"),
    )
