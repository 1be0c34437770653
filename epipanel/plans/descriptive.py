"""What a panel shows: trends and waves, excess deaths, correlations and rates.

Every function takes a panel, built from the feeds or adopted with ``panel_from_area_weeks``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    first,
    inline,
    lead,
    lit,
    lower,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from epipanel.functions.calendar import epi_year, epi_week_midpoint, month_start
from epipanel.functions.numeric import per_100k
from epipanel.operators.backlogs import redistribute_backlogs
from epipanel.operators.baseline import seasonal_baseline, with_excess
from epipanel.operators.keys import null_safe_join
from epipanel.operators.loess import loess, loess_at_dates
from epipanel.operators.moments import correlation_matrix
from epipanel.operators.order_statistics import QUARTILES, with_descending_rank
from epipanel.operators.waves import with_waves
from epipanel.operators.weeks import explode_weeks
from epipanel.runtime import estimate_num_partitions, materialize
from epipanel.study import DEFAULT_STUDY, Study

# Maps each outcome's count column in the panel to the name of its rate per 100,000 people.
OUTCOMES = {"cases": "cases100k", "new_hosp": "hosp100k", "covid_deaths": "deaths100k"}

# The variables of the correlation heat map.
CORRELATION_COLUMNS = (
    "cases",
    "new_hosp",
    "icu_hosp",
    "covid_death_rate",
    "series_complete_pct",
    "booster",
    "bivalent_booster_pct",
)

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 500

# Wave detection uses trends smoothed over fifteen weeks on either side.
WAVE_WINDOW_DAYS = 110


def outcome_rates(panel: DataFrame) -> DataFrame:
    """Unpivot each panel row into three, one per ``outcome``, with its ``number`` and ``rate`` per 100,000."""
    long_df = panel.unpivot(
        ["state_full", "region_name", "week_end", "population"],
        list(OUTCOMES),
        "outcome",
        "number",
    )
    return long_df.withColumn("rate", per_100k("number")).drop("population")


def adjust_for_backlogs(panel: DataFrame) -> DataFrame:
    """Return the maximum ``reported`` count per area, week and outcome, and its value ``adjusted`` for a ``backlog``."""
    weekly = panel.groupBy("state_full", "week_end").agg(
        *(F.max(name).alias(name) for name in OUTCOMES)
    )
    # Unlike ``unpivot``, a generator preserves the partitioning, so the window functions need no extra shuffle.
    by_area = weekly.repartition(
        estimate_num_partitions(panel.sparkSession, len(OUTCOMES) * panel.count()),
        "state_full",
    )
    outcome_structs = (
        struct(lit(name).alias("outcome"), col(name).alias("reported"))
        for name in OUTCOMES
    )
    long_df = by_area.select("state_full", "week_end", inline(array(*outcome_structs)))
    return redistribute_backlogs(long_df, ["state_full", "outcome"], "reported")


def outcome_trends(panel: DataFrame) -> DataFrame:
    """Return the smoothed rate per outcome and region, pooling the region's areas without weights."""
    return loess(outcome_rates(panel), ["outcome", "region_name"], "week_end", "rate")


def yearly_death_trends(panel: DataFrame) -> DataFrame:
    """Return the smoothed death rate per region, fitted separately for each epi-year."""
    return loess(panel, ["epi_year", "region_name"], "week_end", "covid_death_rate")


def rate_quartiles(panel: DataFrame) -> DataFrame:
    """Return the count, range and approximate quartiles of the rates per outcome, region and epi-year."""
    keys = ["outcome", "region_name", "epi_year"]
    summary = (
        outcome_rates(panel)
        .filter("rate IS NOT NULL")
        .withColumn("epi_year", epi_year("week_end"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.min("rate").alias("lowest"),
            percentile_approx(
                "rate", list(QUARTILES.values()), QUARTILE_ACCURACY
            ).alias("quartiles"),
            F.max("rate").alias("highest"),
        )
    )
    quartile_exprs = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return summary.selectExpr(*keys, "n", "lowest", *quartile_exprs, "highest")


def detect_waves(panel: DataFrame) -> DataFrame:
    """Segment each region's weeks into consecutive waves, with the peak week and peak rate of each outcome.

    The three smoothed rates are each scaled to their own maximum and averaged into one intensity, so a
    wave is detected whether it appears mainly in cases, admissions or deaths. The waves are contiguous from
    the region's first week to its last. A region whose series is too short or flat to peak is a single wave.
    """
    trends = loess_at_dates(
        outcome_rates(panel),
        ["region_name", "outcome"],
        "week_end",
        "rate",
        WAVE_WINDOW_DAYS,
    )
    max_rate = F.max("rate").over(Window.partitionBy("region_name", "outcome"))
    weekly = materialize(
        trends.withColumn("rate", expr("if(trend < 0, 0D, trend)"))
        .withColumn(
            "share", when(col("rate") == 0, 0.0).otherwise(try_divide("rate", max_rate))
        )
        .groupBy("region_name", "week_end")
        .agg(
            zeroifnull(avg("share")).alias("intensity"),
            *(
                expr(f"avg(if(outcome = '{outcome}', rate, NULL)) AS {rate}")
                for outcome, rate in OUTCOMES.items()
            ),
        )
    )
    wave_numbers = with_waves(weekly, ["region_name"], "week_end", "intensity").select(
        "region_name", "week_end", "wave"
    )
    weekly_with_wave = null_safe_join(
        weekly, wave_numbers, ["region_name", "week_end"], "left"
    ).fillna({"wave": 1})

    def peak_week(value_col: str) -> Column:
        return expr(
            f"min(if({value_col} IS NULL, NULL, struct(-{value_col}, week_end))).week_end"
        )

    peak_aggs = [
        column
        for outcome, rate in OUTCOMES.items()
        for column in (
            peak_week(rate).alias(f"{outcome}_peak_week"),
            F.max(rate).alias(f"peak_{rate}"),
        )
    ]
    wave_spans = weekly_with_wave.groupBy("region_name", "wave").agg(
        F.min("week_end").alias("start_week"),
        peak_week("intensity").alias("peak_week"),
        F.max("week_end").alias("end_week"),
        F.max("intensity").alias("peak_intensity"),
        *peak_aggs,
    )
    next_start = lead("start_week").over(
        Window.partitionBy("region_name").orderBy("wave")
    )
    contiguous_spans = wave_spans.withColumn(
        "end_week", coalesce(date_sub(next_start, 7), "end_week")
    )
    return contiguous_spans.withColumn(
        "weeks", expr("int(datediff(end_week, start_week) / 7) + 1")
    )


def _outcome_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        df.dropna(subset=list(OUTCOMES))
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
    )


def _with_virulence(totals: DataFrame, period_col: str, change_col: str) -> DataFrame:
    """Add outcome ratios per region and period, and ``change_col``: deaths per case relative to the previous period."""
    ratios = totals.withColumns(
        {
            "admissions_per_case": try_divide("new_hosp", "cases"),
            "deaths_per_case": try_divide("covid_deaths", "cases"),
            "deaths_per_admission": try_divide("covid_deaths", "new_hosp"),
        }
    )
    previous_ratio = first("deaths_per_case").over(
        Window.partitionBy("region_name").orderBy(period_col).rangeBetween(-1, -1)
    )
    return ratios.withColumn(change_col, try_divide("deaths_per_case", previous_ratio))


def virulence_by_year(panel: DataFrame) -> DataFrame:
    """Return admissions and deaths per case by region and epi-year, and the latter's year-over-year change."""
    return _with_virulence(
        _outcome_totals(panel, "region_name", "epi_year"),
        "epi_year",
        "vs_previous_year",
    )


def virulence_by_wave(panel: DataFrame) -> DataFrame:
    """Return the virulence ratios per wave. Unlike epi-years, waves keep winter cases and their deaths together."""
    keys = ["region_name", "wave", "start_week", "end_week"]
    wave_weeks = explode_weeks(
        detect_waves(panel).select(keys), col("start_week"), col("end_week")
    )
    weekly = _outcome_totals(panel, "region_name", "week_end")
    totals = _outcome_totals(
        null_safe_join(weekly, wave_weeks, ["region_name", "week_end"]), *keys
    )
    return _with_virulence(totals, "wave", "vs_previous_wave")


def death_baseline(panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return mean all-cause deaths before the outbreak, per area and week number and per area."""
    history = panel.filter(col("week_end") < study.outbreak)
    baseline = seasonal_baseline(history, ["state"], "epi_week", "total_deaths")
    return baseline.withColumnsRenamed(
        {"season_mean": "week_mean", "entity_mean": "area_mean"}
    )


def with_excess_deaths(
    weekly_df: DataFrame, area_col: str = "state", study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add ``expected_deaths``, based on the area's pre-outbreak weeks, and ``excess_deaths``."""
    excess = with_excess(
        weekly_df,
        [area_col],
        "epi_week",
        "total_deaths",
        col("week_end") < study.outbreak,
    )
    return excess.withColumnsRenamed(
        {"expected": "expected_deaths", "excess": "excess_deaths"}
    )


def excess_deaths(panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Observed, expected and excess deaths of every panel row."""
    keys = ["week_end", "state", "epi_year", "epi_week"]
    death_cols = ["total_deaths", "covid_deaths", "expected_deaths", "excess_deaths"]
    return with_excess_deaths(panel, study=study).select(*keys, *death_cols)


def excess_vs_reported(panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compare excess and reported deaths per area and epi-year since the outbreak, ranked by the difference."""
    yearly = (
        excess_deaths(panel, study)
        .filter(col("week_end") >= study.outbreak)
        .filter(
            "state IS NOT NULL AND excess_deaths IS NOT NULL AND covid_deaths IS NOT NULL"
        )
        .groupBy("state", "epi_year")
        .agg(
            count("*").alias("weeks"),
            F.sum("excess_deaths").alias("excess"),
            F.sum("covid_deaths").alias("reported"),
        )
        .withColumns(
            {
                "unexplained": expr("excess - reported"),
                "cumulative_excess": F.sum("excess").over(
                    Window.partitionBy("state").orderBy("epi_year")
                ),
            }
        )
    )
    return with_descending_rank(yearly, ["epi_year"], "unexplained", "year_rank")


def correlations(panel: DataFrame) -> DataFrame:
    """Return the correlation matrix of cases, hospital use, death rate and vaccination, in long format."""
    return correlation_matrix(panel, CORRELATION_COLUMNS)


def mean_death_rates(panel: DataFrame) -> DataFrame:
    """Return each area's unweighted mean weekly death rate, with a lower-case join key for map outlines."""
    return panel.groupBy("state_full").agg(
        lower("state_full").alias("map_key"),
        count("covid_death_rate").alias("weeks"),
        avg("covid_death_rate").alias("mean_death_rate"),
    )


def regional_monthly_rates(panel: DataFrame) -> DataFrame:
    """Return population-weighted weekly rates by region and month, with subtotals and a grand total.

    The panel is pre-aggregated by region and month, so the cube expands those totals instead of every panel row.
    """
    sum_cols = ["population", *OUTCOMES]
    region_month_totals = (
        panel.filter("population > 0")
        .dropna(subset=sum_cols)
        .groupBy(
            "region_name",
            month_start(epi_week_midpoint("week_end")).alias("month_start"),
        )
        .agg(count("*").alias("n"), *(F.sum(name).alias(name) for name in sum_cols))
    )
    cube = region_month_totals.cube("region_name", "month_start").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'region_month', 'region', 'month', 'all') AS level"
        ),
        F.sum("n").alias("n"),
        *(
            per_100k(F.sum(outcome), F.sum("population")).alias(rate)
            for outcome, rate in OUTCOMES.items()
        ),
    )
    return cube.filter("n > 0").select(
        "level", "region_name", "month_start", "n", *OUTCOMES.values()
    )
