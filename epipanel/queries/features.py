"""Feature engineering and feature selection queries over ``area_weeks``."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import screening
from epipanel.plans import diagnostics, features
from epipanel.plans.experiments import Experiment
from epipanel.plans.features import FEATURES, MONTHLY, WEEKLY
from epipanel.plans.panel import read_area_weeks


def per_capita_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the six model features and the target death rate for each panel row."""
    return features.per_capita_features(read_area_weeks(spark, tables))


def resample_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Build the monthly model table by averaging each area's weekly values per month."""
    return features.model_table(read_area_weeks(spark, tables), MONTHLY)


def resample_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """Build the weekly model table with one row per area and epi-week, averaging duplicate weeks."""
    return features.model_table(read_area_weeks(spark, tables), WEEKLY)


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the complete rows of both model tables into a training year and a later test year."""
    return features.temporal_split(read_area_weeks(spark, tables))


def lagged_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many weeks deaths lag cases and admissions in each year."""
    return features.lagged_correlation(read_area_weeks(spark, tables))


def area_wave_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster areas by the timing and magnitude of their death waves in the training year."""
    return features.wave_clusters(read_area_weeks(spark, tables))


def near_zero_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Flag features with zero or near-zero variance in each candidate training year."""
    periods_df = features.complete_periods(read_area_weeks(spark, tables))
    return screening.near_zero_variance(periods_df, ["frequency", "epi_year"], FEATURES)


def linear_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Flag features that are linear combinations of earlier ones in each year, with relative residual norms."""
    periods_df = features.complete_periods(read_area_weeks(spark, tables))
    return screening.linear_dependencies(
        periods_df, ["frequency", "epi_year"], FEATURES
    )


def screen_features(spark: SparkSession, tables: str) -> DataFrame:
    """Select the features for all models, excluding those near-constant or linearly dependent in the training set."""
    return diagnostics.screening_report(
        Experiment.by_frequency(read_area_weeks(spark, tables))
    )


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize the selected features of the training and test rows using training-set statistics."""
    return diagnostics.standardize_trials(
        Experiment.by_frequency(read_area_weeks(spark, tables))
    )
