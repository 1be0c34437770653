"""Backtest the test year on point-in-time data to measure how long estimates take to become reliable."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from epipanel.functions.calendar import epi_year_start, in_epi_years
from epipanel.functions.numeric import root_mean_square
from epipanel.models.linear import fit_linear
from epipanel.plans.areas import whole_week_grid
from epipanel.plans.experiments import Experiment
from epipanel.plans.features import SIGNALS, WEEKLY, per_capita_features
from epipanel.plans.panel import (
    PANEL_KEY,
    add_accumulators,
    union_feed_records,
    panel_from_accumulators,
    aggregate_records,
    with_empty_accumulators,
)
from epipanel.runtime import materialize, create_summary_df
from epipanel.sources.reports import write_report
from epipanel.sources.tables import Inputs
from epipanel.study import DEFAULT_STUDY, Study

WAIT_DAYS = (7, 14, 28)
# The model is fitted this many days after the training year ends, using only the records received by then.
FIT_DELAY_DAYS = 14

# Sentinel wait_days values for the training-year snapshot at fit time and the complete test-year snapshot.
_AT_FITTING, _COMPLETE = -1, 2**31 - 1
_SCHEMA = (
    "state_full string, week_end date, wait_days int, "
    "cases100k double, hosp100k double, predicted double, actual double"
)


def replay_test_year(
    spark: SparkSession,
    tables: str,
    output: str,
    wait_days: Sequence[int] = WAIT_DAYS,
    study: Study = DEFAULT_STUDY,
) -> dict[str, DataFrame]:
    """Predict each test week's death rate using only records received within ``wait_days`` of the week's end.

    The weekly linear model is fitted once, on the training year as of two weeks after its end. Writes and returns
    ``predictions``, which includes the actual rate from the complete feeds, and ``errors``, the RMSE for each lag.
    """
    if not wait_days or min(wait_days) < 0:
        raise ValueError("there must be at least one wait, and none may be negative")
    snapshots = materialize(
        _build_panel_snapshots(
            Inputs.from_parquet(spark, tables), sorted(set(wait_days)), study
        )
    )
    trial = Experiment.by_frequency(
        snapshots.filter(col("wait_days") == _AT_FITTING), [WEEKLY], study
    ).trials.get(WEEKLY)
    predictions = create_summary_df(spark, [], _SCHEMA)
    if trial:
        final_rate = F.max(when(col("wait_days") == _COMPLETE, col("covid_death_rate")))
        test_df = snapshots.filter(
            f"wait_days != {_AT_FITTING} AND state IS NOT NULL AND population != 0"
        )
        labeled_df = test_df.withColumn(
            "actual", final_rate.over(Window.partitionBy(PANEL_KEY))
        )
        backtest_df = labeled_df.filter(col("wait_days") != _COMPLETE)
        features_df = per_capita_features(
            backtest_df, extra=["state_full", "wait_days", "actual"]
        )
        scored_df = fit_linear(trial.training).predict(features_df)
        predictions = scored_df.select(
            *PANEL_KEY, "wait_days", *SIGNALS, "predicted", "actual"
        )

    predictions = write_report(predictions, f"{output}/predictions")
    rmse = root_mean_square(col("predicted") - col("actual")).alias("rmse")
    errors = predictions.groupBy("wait_days").agg(count("*").alias("n"), rmse)
    return {
        "predictions": predictions,
        "errors": write_report(errors, f"{output}/errors"),
    }


def _build_panel_snapshots(
    inputs: Inputs, wait_days: list[int], study: Study
) -> DataFrame:
    """Build all point-in-time snapshots of the whole-week panel for the backtest in one pass over the feeds.

    Each record is aggregated once, under the shortest lag that includes it. ``wait_days`` must be sorted ascending.
    """
    in_train, in_test = (
        in_epi_years("week_end", year, year)
        for year in (study.train_year, study.test_year)
    )
    lags = when(in_train, lit([_AT_FITTING])).otherwise(lit([*wait_days, _COMPLETE]))
    fit_date = epi_year_start(study.train_year + 1) + timedelta(FIT_DELAY_DAYS - 1)
    received_date = col("received_at").cast("date")
    matching_lags = (
        when(datediff(received_date, "week_end") <= lag, lag) for lag in wait_days
    )
    min_lag = when(in_train, when(received_date <= lit(fit_date), _AT_FITTING))
    min_lag = min_lag.when(in_test, coalesce(*matching_lags, lit(_COMPLETE)))

    records = (
        union_feed_records(inputs.feeds(), study)
        .withColumn("wait_days", min_lag)
        .dropna(subset="wait_days")
    )
    grid = with_empty_accumulators(
        whole_week_grid(inputs, study)
        .filter(in_train | in_test)
        .withColumn("wait_days", lags)
    )
    return panel_from_accumulators(
        add_accumulators(grid, aggregate_records(records, "wait_days"), "wait_days"),
        "wait_days",
    )
