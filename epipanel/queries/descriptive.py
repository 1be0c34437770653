"""Descriptive epidemiology queries on the weekly ``area_weeks`` table."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.jobs import describe
from epipanel.operators.reshape import union_with_label
from epipanel.plans import descriptive
from epipanel.plans.panel import read_area_weeks
from epipanel.queries.panels import exported_area_weeks
from epipanel.runtime import new_scratch_dir

# Per report, the SQL expressions for the subject, detail, day and value columns of the unioned output.
_REPORT_LINES = {
    "loess_trend": ("region_name", "outcome", "day", "trend"),
    "loess_trend_by_year": (
        "region_name",
        "format_string('%04d', epi_year)",
        "day",
        "trend",
    ),
    "excess_deaths": ("state", "NULL", "unix_date(week_end)", "excess_deaths"),
    "correlation_matrix": ("var1", "var2", "NULL", "correlation"),
    "area_mean_death_rate": ("state_full", "map_key", "NULL", "mean_death_rate"),
}


def describe_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Run the descriptive job on the exported panel and union its five reports into one long-format table."""
    with exported_area_weeks(spark, tables) as export:
        reports = describe.describe_panel(
            spark, export, new_scratch_dir(spark, "description")
        )
    normalized_reports = {
        name: reports[name].selectExpr(
            f"{subject} AS subject",
            f"string({detail}) AS detail",
            f"double({day}) AS day",
            f"{value} AS value",
        )
        for name, (subject, detail, day, value) in _REPORT_LINES.items()
    }
    return union_with_label(normalized_reports, "report")


def outcome_rates_long(spark: SparkSession, tables: str) -> DataFrame:
    """Return cases, admissions and deaths per 100,000 people for every area and week, in long format."""
    return descriptive.outcome_rates(read_area_weeks(spark, tables))


def approx_rate_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate quartiles of the weekly rates per outcome, region and year."""
    return descriptive.rate_quartiles(read_area_weeks(spark, tables))


def loess_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each region's LOESS-smoothed case, admission and death rates, which show the epidemic waves."""
    return descriptive.outcome_trends(read_area_weeks(spark, tables))


def loess_trend_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return each region's death rate, LOESS-smoothed within each epi-year for year-over-year comparison."""
    return descriptive.yearly_death_trends(read_area_weeks(spark, tables))


def wave_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start, peak and end of each region's waves, with the peak cases, admissions and deaths of each."""
    return descriptive.detect_waves(read_area_weeks(spark, tables))


def virulence_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Measure disease severity as admissions and deaths per case for each region and year."""
    return descriptive.virulence_by_year(read_area_weeks(spark, tables))


def virulence_by_wave(spark: SparkSession, tables: str) -> DataFrame:
    """Compare disease severity across successive waves in each region."""
    return descriptive.virulence_by_wave(read_area_weeks(spark, tables))


def seasonal_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Return each area's pre-outbreak expected deaths per week number, with its overall mean as a fallback."""
    return descriptive.death_baseline(read_area_weeks(spark, tables))


def excess_deaths(spark: SparkSession, tables: str) -> DataFrame:
    """Return deaths above the pre-outbreak baseline for every area and week."""
    return descriptive.excess_deaths(read_area_weeks(spark, tables))


def excess_vs_reported(spark: SparkSession, tables: str) -> DataFrame:
    """Each area's yearly excess deaths against its reported ones, ranked by what stays unexplained."""
    return descriptive.excess_vs_reported(read_area_weeks(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairwise correlations between cases, hospital utilization, the death rate and vaccination."""
    return descriptive.correlations(read_area_weeks(spark, tables))


def area_mean_death_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Return each area's mean weekly death rate, with a join key for plotting on a map."""
    return descriptive.mean_death_rates(read_area_weeks(spark, tables))


def regional_monthly_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return population-weighted rates by region and month, with totals across regions and months."""
    return descriptive.regional_monthly_rates(read_area_weeks(spark, tables))


def backlog_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Return each area's weekly outcomes, with backlogged counts redistributed over the preceding unreported weeks."""
    return descriptive.adjust_for_backlogs(read_area_weeks(spark, tables))
