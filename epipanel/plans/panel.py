"""Build the dense area-by-week panel, in two variants.

``reported_week_panel`` joins records on their reported week *and* calendar month. This is the established
series, which is known to drop records at month boundaries and to duplicate rows for duplicate death records.
``whole_week_panel`` assigns records to weeks by date alone and has exactly one row per area and week.

The whole-week panel is built from *accumulators*: partial aggregates (sums, counts and maxima) that can be merged
in any order. Full builds, incremental refreshes and streaming therefore share one definition.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from epipanel.functions.calendar import calendar_keys, epi_year, week_ending
from epipanel.functions.numeric import per_100k
from epipanel.operators.keys import skew_aware_left_join
from epipanel.operators.reshape import union_by_name
from epipanel.plans.areas import panel_area_years, weekly_grid, whole_week_grid
from epipanel.plans.records import (
    PERIOD_KEYS,
    RawFeeds,
    conformed_deaths,
    eligible_records,
    reported_week_totals,
)
from epipanel.sources.feeds import (
    CASE_FEED,
    DEATH_FEED,
    FEEDS,
    HOSPITAL_FEED,
    MEASURE_NAMES,
    MEASURES,
    VACCINE_FEED,
    Measure,
)
from epipanel.sources.schemas import GRID_SCHEMA, PANEL_COLUMNS
from epipanel.sources.tables import Inputs, read_table
from epipanel.study import DEFAULT_STUDY, Study

PANEL_KEY = ["state_full", "week_end"]
# Rows of the same area and year share most column values, so they compress well when stored together.
AREA_YEAR = ("state_full", "epi_year")


def _with_death_rate(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.withColumn("covid_death_rate", per_100k("covid_deaths")).selectExpr(
        *PANEL_COLUMNS, *extra_cols
    )


def _join_weekly_totals(
    rows: DataFrame, weekly_totals: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Force a sort-merge join: the totals have as many rows as the panel, even if a compressed feed looks broadcastable."""
    return rows.join(weekly_totals.hint("merge"), join_keys, "left")


def panel_from_area_weeks(area_weeks: DataFrame) -> DataFrame:
    """Add the panel's calendar keys and death rate to an external weekly dataset."""
    return _with_death_rate(area_weeks.withColumns(calendar_keys("week_end")))


def read_area_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``area_weeks`` table as a panel."""
    return panel_from_area_weeks(read_table(spark, tables_dir, "area_weeks"))


def reported_week_panel(inputs: Inputs, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Left-join the four feeds to the grid on area, epi-year, epi-week and month, filling missing values with 0."""
    grid = weekly_grid(panel_area_years(inputs, study), study)
    totals = reported_week_totals(
        inputs.feeds([CASE_FEED, HOSPITAL_FEED, VACCINE_FEED])
    )
    deaths = conformed_deaths(inputs.table(DEATH_FEED.name), study=study)
    joined = skew_aware_left_join(
        _join_weekly_totals(grid, totals, ["state", *PERIOD_KEYS]),
        deaths,
        ["state_full", *PERIOD_KEYS],
    )
    return _with_death_rate(joined.fillna(0.0, subset=["population", *MEASURE_NAMES]))


def _accumulator_types(measures: Iterable[Measure]) -> dict[str, str]:
    """Map each accumulator column to its aggregate function, sum or max. A mean is stored as a sum and a count."""
    agg_funcs = {}
    for measure in measures:
        agg_funcs[measure.name] = "max" if measure.combine == "max" else "sum"
        if measure.combine == "mean":
            agg_funcs[f"{measure.name}_readings"] = "sum"
    return agg_funcs


ACCUMULATORS = _accumulator_types(MEASURES)
ACCUMULATOR_SCHEMA = ", ".join(
    [GRID_SCHEMA, *(f"{name} double" for name in ACCUMULATORS)]
)

_AREA_KEYS = ["state_full", "state"]
_ACCUMULATORS_BY_AREA_KEY = {
    key: _accumulator_types(
        measure for feed in FEEDS if feed.area_key == key for measure in feed.measures
    )
    for key in _AREA_KEYS
}
_MEAN_MEASURES = [measure.name for measure in MEASURES if measure.combine == "mean"]


def union_feed_records(feeds: RawFeeds, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Union the eligible records of all feeds, deriving ``week_end`` from each record's date.

    ``area_key`` names the panel column that a record's ``area`` joins to.
    """
    records = union_by_name(
        eligible_records(raw, feed, study).select(
            lit(feed.area_key).alias("area_key"),
            "area",
            week_ending("day").alias("week_end"),
            *feed.measure_names,
            *(["received_at"] if "received_at" in raw.columns else []),
        )
        for feed, raw in feeds.items()
    )
    return records.withColumns(
        {f"{name}_readings": isnotnull(name).cast("double") for name in _MEAN_MEASURES}
    )


def aggregate_records(records: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``union_feed_records`` output into accumulators per area key, area, week and any ``group_cols``."""
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}") for name, agg_func in ACCUMULATORS.items()
    )
    return records.groupBy("area_key", "area", "week_end", *group_cols).agg(*agg_exprs)


def compute_panel_deltas(
    records: DataFrame, area_years: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate ``union_feed_records`` output into deltas that ``combine_tallies`` merges into a stored panel by key.

    ``area_years`` gives each area's code per epi-year. The panel is not read, so the cost scales with the records.
    """
    aggregates = aggregate_records(
        records.filter(col("week_end").between(study.first_week, study.last_week))
    )
    area_lookup = area_years.selectExpr("*", "state_full AS name").unpivot(
        ["name", "epi_year"], _AREA_KEYS, "area_key", "area"
    )
    with_year = aggregates.withColumn("epi_year", epi_year("week_end"))
    joined = with_year.join(
        area_lookup.hint("shuffle_hash"), ["area_key", "area", "epi_year"]
    )
    return joined.selectExpr(
        "epi_year", "name AS state_full", "week_end", *ACCUMULATORS
    )


def combine_tallies(rows: DataFrame) -> DataFrame:
    """Merge grid rows and any deltas from ``compute_panel_deltas`` into one row per area and week.

    Only grid rows carry the remaining grid columns. If the input has only deltas, those columns are added as nulls
    after the aggregation, because aggregating strings forces Spark to use a sort-based aggregate.
    """
    keys = [*AREA_YEAR, "week_end"]
    agg_exprs = (
        expr(f"{ACCUMULATORS.get(name, 'max')}({name}) AS {name}")
        for name in rows.columns
        if name not in keys
    )
    missing_fields = (
        field
        for field in StructType.fromDDL(ACCUMULATOR_SCHEMA)
        if field.name not in rows.columns
    )
    return rows.groupBy(*keys).agg(
        *agg_exprs,
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )


def with_empty_accumulators(grid: DataFrame) -> DataFrame:
    """Add all accumulator columns to the grid, initialized to null."""
    return grid.selectExpr(
        "*", *(f"CAST(NULL AS double) AS {name}" for name in ACCUMULATORS)
    )


def _merge_accumulator_sql(agg_func: str, old: str, new: str) -> str:
    return (
        f"greatest({old}, {new})"
        if agg_func == "max"
        else f"coalesce({old} + {new}, {old}, {new})"
    )


def add_accumulators(
    rows: DataFrame, aggregates: DataFrame, stage_col: str | None = None
) -> DataFrame:
    """Merge ``aggregates`` into the accumulators of the panel ``rows``, joining on area and week.

    If given, ``stage_col`` holds an array of stages in ``rows`` and the first stage at which each aggregate applies in
    ``aggregates``. Each row is then returned once per stage, with cumulative values up to and including that stage.
    Rows are exploded only after the joins.
    """
    columns, cumulative_cols = rows.columns, {}
    for key, agg_funcs in _ACCUMULATORS_BY_AREA_KEY.items():
        key_aggs = aggregates.filter(col("area_key") == key).withColumnRenamed(
            "area", key
        )
        join_keys = [key, "week_end"]
        if stage_col:
            stage_array = sort_array(collect_list(struct(stage_col, *agg_funcs))).alias(
                f"by_{key}"
            )
            rows = _join_weekly_totals(
                rows,
                key_aggs.repartition(*join_keys).groupBy(join_keys).agg(stage_array),
                join_keys,
            )
            for name, agg_func in agg_funcs.items():
                merge_sql = f"(total, new) -> if(new.{stage_col} <= {stage_col}, {_merge_accumulator_sql(agg_func, 'total', f'new.{name}')}, total)"
                cumulative_cols[name] = expr(
                    f"coalesce(aggregate(by_{key}, {name}, {merge_sql}), {name})"
                )
        else:
            deltas = key_aggs.selectExpr(
                *join_keys, *(f"{name} AS new_{name}" for name in agg_funcs)
            )
            merged_cols = {
                name: expr(_merge_accumulator_sql(agg_func, name, f"new_{name}"))
                for name, agg_func in agg_funcs.items()
            }
            rows = (
                _join_weekly_totals(rows, deltas, join_keys)
                .withColumns(merged_cols)
                .selectExpr(*columns)
            )
    return (
        rows.withColumn(stage_col, explode(stage_col))
        .withColumns(cumulative_cols)
        .select(columns)
        if stage_col
        else rows
    )


def panel_from_accumulators(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert accumulators to panel measures, filling unreported values with 0 and keeping any ``extra_cols``.

    A record can arrive before its week is added to a stored panel. Its row is filtered out until then.
    """
    grid_rows = rows.filter("epi_week IS NOT NULL")
    with_means = grid_rows.withColumns(
        {name: try_divide(name, f"{name}_readings") for name in _MEAN_MEASURES}
    )
    return _with_death_rate(with_means.fillna(0.0, subset=MEASURE_NAMES), *extra_cols)


def whole_week_panel(inputs: Inputs, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build a panel with one row per area and week, assigning every dated record to the week containing its date."""
    empty_panel = with_empty_accumulators(whole_week_grid(inputs, study))
    return panel_from_accumulators(
        add_accumulators(
            empty_panel, aggregate_records(union_feed_records(inputs.feeds(), study))
        )
    )
