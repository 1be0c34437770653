"""Feature engineering on the panel: per-capita rates, monthly and weekly means, and the train/test split by year."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, row_number, zeroifnull

from epipanel.functions.calendar import in_epi_years
from epipanel.functions.numeric import exact_mean, safe_corr, per_100k
from epipanel.operators.clustering import kmeans_clusters
from epipanel.operators.weeks import lag_name, with_lags
from epipanel.plans.descriptive import OUTCOMES, with_excess_deaths
from epipanel.sources.feeds import MEASURE_NAMES
from epipanel.study import DEFAULT_STUDY, Study

# Default features, in screening order, and the default target.
FEATURES = ("cases100k", "hosp100k", "vacc_pct", "boost_pct", "icu_hosp", "booster")
TARGET = "deaths100k"

# Derived variables available in addition to the panel's measures: rates per 100,000 people and vaccination coverage.
RATES = {
    **{rate: count for count, rate in OUTCOMES.items()},
    "beds100k": "total_hosp",
    "icu100k": "icu_hosp",
    "ward100k": "total_hosp - icu_hosp",
    "all_deaths100k": "total_deaths",
    "excess100k": "excess_deaths",
}
COVERAGES = {"vacc_pct": "series_complete_pct", "boost_pct": "bivalent_booster_pct"}
VARIABLE_NAMES = (*RATES, *COVERAGES, *MEASURE_NAMES, "population")

# Leading indicators of the death rate.
SIGNALS = ("cases100k", "hosp100k")
MAX_LAG_WEEKS = 8

WAVE_CLUSTERS = 5

MONTHLY, WEEKLY = "Monthly", "Weekly"
PERIODS = {MONTHLY: "month", WEEKLY: "epi_week"}
FREQUENCIES = tuple(PERIODS)

_ROW_KEYS = ("state", "week_end", "epi_year", "epi_week", "month")


@dataclass(frozen=True)
class ModelVariables:
    """A model's target and features. When features are collinear, screening keeps the one listed first.

    ``own`` maps additional numeric panel columns, which are used unchanged, to their labels in reports.
    """

    target: str = TARGET
    features: Sequence[str] = FEATURES
    own: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := [
            name for name in self.names if name not in (*VARIABLE_NAMES, *self.own)
        ]:
            raise ValueError(
                f"unknown variable(s) {', '.join(unknown)}; choose from {', '.join(VARIABLE_NAMES)}"
            )
        if not self.features or len(set(self.names)) < len(self.names):
            raise ValueError(
                "there must be at least one feature, each named once and none of them the target"
            )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    def label(self, name: str) -> str:
        return self.own.get(name, name)

    def with_sources(self, panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
        """The whole panel with its excess deaths if they are needed. They depend on weeks long before any model's."""
        return (
            with_excess_deaths(panel, study=study)
            if "excess100k" in self.names
            else panel
        )


DEATH_RATE_VARIABLES = ModelVariables()


def source_columns(name: str) -> list[str]:
    """Return the numeric panel columns that a variable is derived from."""
    if name in RATES:
        return [
            *re.findall(r"\w+", RATES[name].replace("excess_deaths", "total_deaths")),
            "population",
        ]
    return [COVERAGES.get(name, name)]


def _variable_column(name: str) -> Column:
    if name in RATES:
        return per_100k(expr(RATES[name])).alias(name)
    return zeroifnull(COVERAGES[name]).alias(name) if name in COVERAGES else col(name)


def per_capita_features(
    panel: DataFrame,
    variables: ModelVariables = DEATH_RATE_VARIABLES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Select the keys, features, target and any ``extra`` columns of every panel row. Null coverage becomes 0."""
    return panel.select(*_ROW_KEYS, *map(_variable_column, variables.names), *extra)


def resample(
    features: DataFrame, frequencies: Iterable[str] = FREQUENCIES
) -> DataFrame:
    """Compute the row count ``n`` and column means per ``frequency``, ``state``, ``epi_year`` and ``period``.

    All frequencies are computed with one scan and one shuffle.
    """
    period_structs = ", ".join(
        f"struct('{name}' AS frequency, {PERIODS[name]} AS period)"
        for name in frequencies
    )
    return (
        features.selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("frequency", "state", "epi_year", "period")
        .agg(
            F.count("*").alias("n"),
            *(exact_mean(name) for name in features.columns if name not in _ROW_KEYS),
        )
    )


def model_table(
    panel: DataFrame, frequency: str, variables: ModelVariables = DEATH_RATE_VARIABLES
) -> DataFrame:
    """Resample the model variables to one frequency, renaming ``period`` to ``month`` or ``epi_week``."""
    means = resample(per_capita_features(panel, variables), [frequency])
    return means.drop("frequency").withColumnRenamed("period", PERIODS[frequency])


def complete_periods(
    panel: DataFrame,
    frequencies: Iterable[str] = FREQUENCIES,
    variables: ModelVariables = DEATH_RATE_VARIABLES,
) -> DataFrame:
    """Return the resampled rows whose state, features and target are all non-null."""
    return (
        resample(
            per_capita_features(panel.filter("state IS NOT NULL"), variables),
            frequencies,
        )
        .drop("n")
        .dropna()
    )


def temporal_split(
    panel: DataFrame,
    frequencies: Iterable[str] = FREQUENCIES,
    study: Study = DEFAULT_STUDY,
    variables: ModelVariables = DEATH_RATE_VARIABLES,
) -> DataFrame:
    """Return the complete periods of the training and test years, labelled by a ``split`` column."""
    in_train, in_test = (
        in_epi_years("week_end", year, year)
        for year in (study.train_year, study.test_year)
    )
    split_sql = f"if(epi_year = {study.train_year}, 'train', 'test') AS split"
    periods = complete_periods(
        variables.with_sources(panel, study).filter(in_train | in_test),
        frequencies,
        variables,
    )
    return periods.selectExpr(
        "frequency", split_sql, "state", "period", *variables.names
    )


def weeks_with_lagged_signals(panel: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return one row per area and week, with the target and each signal lagged by ``lags`` calendar weeks."""
    weekly = (
        per_capita_features(panel.filter("state IS NOT NULL"))
        .groupBy("state", "week_end", "epi_year", "epi_week")
        .agg(*(exact_mean(name) for name in (*SIGNALS, TARGET)))
    )
    return with_lags(weekly, ["state"], SIGNALS, lags)


def lagged_correlation(panel: DataFrame, max_lag: int = MAX_LAG_WEEKS) -> DataFrame:
    """Correlate the death rate with each lagged signal per epi-year; ``best`` flags the highest-correlation lag."""
    lags = range(max_lag + 1)
    lag_structs = ", ".join(
        f"struct('{signal}' AS signal, {lag} AS lag_weeks, {lag_name(signal, lag)} AS earlier)"
        for signal in SIGNALS
        for lag in lags
    )
    correlations = (
        weeks_with_lagged_signals(panel, lags)
        .selectExpr("epi_year", TARGET, f"inline(array({lag_structs}))")
        .dropna()
        .groupBy("epi_year", "signal", "lag_weeks")
        .agg(
            F.count("*").alias("pairs"),
            safe_corr("earlier", TARGET).alias("correlation"),
        )
    )
    # Round so that correlations differing only by floating-point summation order are treated as ties.
    rank_window = Window.partitionBy("epi_year", "signal").orderBy(
        F.round("correlation", 13).desc(), "lag_weeks"
    )
    return correlations.withColumn(
        "best", isnotnull("correlation") & (row_number().over(rank_window) == 1)
    )


def wave_clusters(
    panel: DataFrame, num_clusters: int = WAVE_CLUSTERS, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster areas by their twelve monthly death rates in the training year, excluding areas with missing months."""
    train_panel = panel.filter(
        in_epi_years("week_end", study.train_year, study.train_year)
    )
    monthly = model_table(train_panel, MONTHLY).dropna(subset=["state", TARGET])
    rates_sql = ", ".join(
        f"max(if(month = {month}, {TARGET}, NULL))" for month in range(1, 13)
    )
    profiles = monthly.groupBy("state").agg(
        F.count("*").alias("months"), expr(f"array({rates_sql}) AS position")
    )
    return kmeans_clusters(
        profiles.filter("months = 12"), "state", num_clusters, study.seed
    )
