"""DuckDB SQL reference implementations of the model table and feature screening queries."""

from collections.abc import Sequence

from epipanel.queries.common_sql import KEYED_AREA_WEEKS, null_safe_corr, rate

FEATURES = ("cases100k", "hosp100k", "vacc_pct", "boost_pct", "icu_hosp", "booster")

_VALUES = (*FEATURES, "deaths100k")
_IS_COMPLETE = f"state IS NOT NULL AND {' + '.join(_VALUES)} IS NOT NULL"


def per_capita(panel_sql: str, deaths_col: str = "covid_deaths") -> str:
    """Build SQL for the features of each row of ``panel_sql``, with the rate of ``deaths_col`` as the target."""
    return f"""
SELECT state, week_end, epi_year, epi_week, month, {rate("cases")} AS cases100k, {rate("new_hosp")} AS hosp100k,
       coalesce(series_complete_pct, 0) AS vacc_pct, coalesce(bivalent_booster_pct, 0) AS boost_pct,
       icu_hosp, booster, {rate(deaths_col)} AS deaths100k
FROM ({panel_sql})"""


def _resampled(features_sql: str, period_cols: str) -> str:
    mean_exprs = ", ".join(f"avg({name}) AS {name}" for name in _VALUES)
    return f"SELECT state, epi_year, {period_cols}, count(*) AS n, {mean_exprs} FROM ({features_sql}) GROUP BY ALL"


def _complete_periods(features_sql: str) -> str:
    return f"""
SELECT * FROM (
    SELECT 'Monthly' AS frequency, * FROM ({_resampled(features_sql, "month AS period")})
    UNION ALL SELECT 'Weekly', * FROM ({_resampled(features_sql, "epi_week")}))
WHERE {_IS_COMPLETE}"""


def split_by_year(features_sql: str) -> str:
    """Build SQL that splits the complete monthly and weekly means into train (2021) and test (2022) sets."""
    return f"""
SELECT frequency, if(epi_year = 2021, 'train', 'test') AS split, state, period, {", ".join(_VALUES)}
FROM ({_complete_periods(features_sql)}) WHERE epi_year IN (2021, 2022)"""


def gram_schmidt(
    source_sql: str,
    group_cols: str,
    columns: Sequence[str],
    targets: Sequence[str] = (),
    fit_filter: str = "true",
) -> str:
    """Build SQL for modified Gram-Schmidt per group, with inner products over the rows matching ``fit_filter``.

    Each column in turn gets a ``<column>_share`` (its relative residual norm) and, unless that is 0, is
    projected out of the later columns and the ``targets``. The targets end up as least-squares residuals.
    """

    def dot(x: str, y: str) -> str:
        return f"sum({x} * {y}) FILTER ({fit_filter}) OVER (PARTITION BY {group_cols})"

    query = f"SELECT *, {', '.join(f'{dot(x, x)} AS {x}_length' for x in columns)} FROM ({source_sql})"
    for i, x in enumerate(columns):
        relative_norm = f"sqrt({dot(x, x)} / nullif({x}_length, 0))"
        query = f"SELECT *, if({relative_norm} > 1e-6, {relative_norm}, 0) AS {x}_share FROM ({query})"
        if remaining_cols := [*columns[i + 1 :], *targets]:
            residual_exprs = ", ".join(
                f"{y} - if({x}_share > 0, {x} * {dot(x, y)} / {dot(x, x)}, 0) AS {y}"
                for y in remaining_cols
            )
            query = f"SELECT * REPLACE ({residual_exprs}) FROM ({query})"
    return query


def _relative_residual_norms(source_sql: str, group_cols: str) -> str:
    norm_exprs = ", ".join(f"max({name}_share) AS {name}" for name in FEATURES)
    return f"""
SELECT * FROM (SELECT {group_cols}, {norm_exprs} FROM ({gram_schmidt(source_sql, group_cols, FEATURES)}) GROUP BY ALL)
UNPIVOT (residual_share FOR feature IN ({", ".join(FEATURES)}))"""


def _variance_flags(source_sql: str, group_cols: str) -> str:
    return f"""
SELECT {group_cols}, feature, sum(times)::BIGINT AS n, count(*) AS distinct_values,
       max(times) / max(times, 2)[2] AS freq_ratio,
       count(*) = 1 OR (max(times) > 19 * max(times, 2)[2] AND 10 * count(*) <= sum(times)) AS flagged
FROM (
    SELECT {group_cols}, feature, round(value, 9) + 0, count(*) AS times
    FROM ({source_sql}) UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})) GROUP BY ALL)
GROUP BY {group_cols}, feature"""


def screening_ctes(splits_sql: str) -> str:
    """Build a WITH clause defining ``splits``, ``verdicts`` and ``kept`` (the splits with rejected features nulled)."""

    def mask_features(screening_cte: str, keep_condition: str, fill_value: str) -> str:
        masked_exprs = ", ".join(
            f"if(list_contains(names, '{name}'), {name}, {fill_value}) AS {name}"
            for name in FEATURES
        )
        selected_sql = f"SELECT frequency, list(feature) AS names FROM {screening_cte} WHERE {keep_condition} GROUP BY ALL"
        return f"SELECT splits.* REPLACE ({masked_exprs}) FROM splits LEFT JOIN ({selected_sql}) USING (frequency)"

    return f"""
WITH splits AS MATERIALIZED ({splits_sql}),
flags AS MATERIALIZED ({_variance_flags("FROM splits WHERE split = 'train'", "frequency")}),
varied AS ({mask_features("flags", "NOT flagged", "0")} WHERE split = 'train'),
verdicts AS MATERIALIZED (
    SELECT frequency, feature,
           CASE WHEN flagged THEN 'near_zero_variance'
                WHEN residual_share = 0 THEN 'dependent'
                ELSE 'kept' END AS verdict
    FROM flags JOIN ({_relative_residual_norms("FROM varied", "frequency")}) USING (frequency, feature)),
kept AS ({mask_features("verdicts", "verdict = 'kept'", "NULL")})"""


PER_CAPITA_FEATURES = per_capita(KEYED_AREA_WEEKS)
RESAMPLE_MONTHLY = _resampled(PER_CAPITA_FEATURES, "month")
RESAMPLE_WEEKLY = _resampled(PER_CAPITA_FEATURES, "epi_week")
TEMPORAL_SPLIT = split_by_year(PER_CAPITA_FEATURES)

DATED_WEEKLY_MEANS = _resampled(PER_CAPITA_FEATURES, "epi_week, week_end")

NEAR_ZERO_VARIANCE = _variance_flags(
    _complete_periods(PER_CAPITA_FEATURES), "frequency, epi_year"
)

LINEAR_DEPENDENCIES = f"""
SELECT *, residual_share = 0 AS dependent
FROM ({_relative_residual_norms(_complete_periods(PER_CAPITA_FEATURES), "frequency, epi_year")})"""

SCREEN_FEATURES = f"""{screening_ctes(TEMPORAL_SPLIT)}
SELECT *, if(verdict = 'kept', row_number() OVER in_order, NULL)::INT AS position
FROM verdicts WINDOW in_order AS (PARTITION BY frequency, verdict ORDER BY list_position({list(FEATURES)}, feature))"""

_SCALED = ", ".join(
    f"({x} - avg({x}) FILTER (split = 'train') OVER f) / stddev_samp({x}) FILTER (split = 'train') OVER f AS {x}"
    for x in FEATURES
)

STANDARDIZE_FEATURES = f"""{screening_ctes(TEMPORAL_SPLIT)}
SELECT * REPLACE ({_SCALED}) FROM kept WINDOW f AS (PARTITION BY frequency)"""

LAGGED_CORRELATION = f"""
WITH weekly AS MATERIALIZED ({DATED_WEEKLY_MEANS}),
shifted AS (
    SELECT state, week_end + (7 * lag)::INT AS week_end, signal, lag::INT AS lag_weeks, earlier
    FROM (FROM weekly UNPIVOT (earlier FOR signal IN (cases100k, hosp100k))) CROSS JOIN range(9) lags(lag)),
correlated AS (
    SELECT epi_year, signal, lag_weeks, count(*) AS pairs, {null_safe_corr("earlier", "deaths100k")} AS correlation
    FROM weekly JOIN shifted USING (state, week_end) WHERE deaths100k IS NOT NULL GROUP BY ALL)
SELECT *, correlation IS NOT NULL AND row_number() OVER strongest = 1 AS best
FROM correlated
WINDOW strongest AS (PARTITION BY epi_year, signal ORDER BY round(correlation, 13) DESC NULLS LAST, lag_weeks)"""
