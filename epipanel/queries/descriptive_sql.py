"""DuckDB SQL reference implementations of the descriptive queries."""

from epipanel.queries.common_sql import KEYED_AREA_WEEKS, null_safe_corr, rate
from epipanel.queries.panels_sql import PANEL_CSV_EXPORT

_CORRELATION_COLUMNS = "cases new_hosp icu_hosp covid_death_rate series_complete_pct booster bivalent_booster_pct".split()


def _with_panel_cte(query: str, panel_sql: str = KEYED_AREA_WEEKS) -> str:
    return f"WITH panel AS MATERIALIZED ({panel_sql}) SELECT * FROM ({query})"


_OUTCOME_RATES = " UNION ALL ".join(
    f"SELECT state_full, region_name, week_end, '{name}' AS outcome, {name} AS number, {rate(name)} AS rate FROM panel"
    for name in ("cases", "new_hosp", "covid_deaths")
)


def _loess(source_sql: str, series_col: str, value_col: str) -> str:
    """Build SQL for a quadratic LOESS fit per ``series_col`` and region, using Gram-Schmidt on 1, u and u^2."""
    return f"""
WITH dates AS (
    SELECT {series_col}, region_name, week_end - DATE '1970-01-01' AS x, count(*) AS n, avg({value_col}) AS y
    FROM ({source_sql}) WHERE {value_col} IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT {series_col}, region_name, point::INT AS point, min(x) + (max(x) - min(x)) * point / 79 AS day,
           15 * sum(n) // 100 AS wanted, row_number() OVER (ORDER BY {series_col}, region_name, point) AS fit
    FROM dates CROSS JOIN range(80) points(point) GROUP BY {series_col}, region_name, points.point),
distances AS (
    SELECT fit, wanted, n, y, x - day AS d, sum(n) OVER (PARTITION BY fit ORDER BY abs(x - day)) AS within
    FROM grid g JOIN dates p ON g.{series_col} = p.{series_col} AND g.region_name IS NOT DISTINCT FROM p.region_name),
widths AS (SELECT fit, min(abs(d)) AS h FROM distances WHERE within >= wanted GROUP BY fit),
weighted AS (
    SELECT fit, y, d / h AS u, n * pow(1 - pow(abs(d) / h, 3), 3) AS w
    FROM distances JOIN widths USING (fit) WHERE abs(d) < h),
centred AS (SELECT *, -sum(w * u) OVER f / sum(w) OVER f AS p1_at_day FROM weighted WINDOW f AS (PARTITION BY fit)),
linear AS (SELECT *, u + p1_at_day AS p1 FROM centred),
projected AS (
    SELECT *, sum(w * p1 * p1 * p1) OVER f / sum(w * p1 * p1) OVER f AS a, sum(w * p1 * p1) OVER f / sum(w) OVER f AS b
    FROM linear WINDOW f AS (PARTITION BY fit)),
quadratic AS (SELECT *, p1 * (p1 - a) - b AS p2, p1_at_day * (p1_at_day - a) - b AS p2_at_day FROM projected),
fits AS (
    SELECT fit, sum(w * y) / sum(w) + max(p1_at_day) * sum(w * y * p1) / sum(w * p1 * p1)
                + max(p2_at_day) * sum(w * y * p2) / sum(w * p2 * p2) AS fitted
    FROM quadratic GROUP BY fit HAVING count(*) >= 3)
SELECT {series_col}, region_name, point, day, CASE WHEN abs(fitted) <= 1e-9 THEN 0 ELSE fitted END AS trend
FROM grid LEFT JOIN fits USING (fit)"""


_TREND = _loess(_OUTCOME_RATES, "outcome", "rate")
_TREND_BY_YEAR = _loess("FROM panel", "epi_year", "covid_death_rate")

# All ``panel`` columns, plus expected_deaths and excess_deaths derived from the seasonal baseline.
_WITH_EXCESS = """
SELECT *, round_even(total_deaths - expected_deaths, 0) AS excess_deaths
FROM (
    SELECT *, coalesce(avg(before) OVER (PARTITION BY state, epi_week), avg(before) OVER (PARTITION BY state))
              AS expected_deaths
    FROM (SELECT *, CASE WHEN week_end < DATE '2020-03-07' THEN total_deaths END AS before FROM panel))"""

_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{x}' AS var1, '{y}' AS var2, count(*) AS n, {null_safe_corr(x, y)} AS correlation
FROM panel WHERE {" + ".join(_CORRELATION_COLUMNS)} IS NOT NULL"""
    for x in _CORRELATION_COLUMNS
    for y in _CORRELATION_COLUMNS
)

_MEAN_RATES = """
SELECT state_full, lower(state_full) AS map_key, count(covid_death_rate) AS weeks,
       avg(covid_death_rate) AS mean_death_rate
FROM panel GROUP BY state_full"""

AREA_WEEKS_WITH_EXCESS = _with_panel_cte(_WITH_EXCESS)

OUTCOME_RATES_LONG = _with_panel_cte(_OUTCOME_RATES)
LOESS_TREND = _with_panel_cte(_TREND)
LOESS_TREND_BY_YEAR = _with_panel_cte(_TREND_BY_YEAR)
CORRELATION_MATRIX = _with_panel_cte(_CORRELATIONS)
AREA_MEAN_DEATH_RATE = _with_panel_cte(_MEAN_RATES)

EXCESS_DEATHS = f"""
SELECT week_end, state, epi_year, epi_week, total_deaths, covid_deaths, expected_deaths, excess_deaths
FROM ({AREA_WEEKS_WITH_EXCESS})"""

DESCRIBE_PANEL = _with_panel_cte(
    f"""
SELECT 'loess_trend' AS report, region_name AS subject, outcome AS detail, day, trend AS value FROM ({_TREND})
UNION ALL SELECT 'loess_trend_by_year', region_name, printf('%04d', epi_year), day, trend FROM ({_TREND_BY_YEAR})
UNION ALL SELECT 'excess_deaths', state, NULL, week_end - DATE '1970-01-01', excess_deaths FROM ({_WITH_EXCESS})
UNION ALL SELECT 'correlation_matrix', var1, var2, NULL, correlation FROM ({_CORRELATIONS})
UNION ALL SELECT 'area_mean_death_rate', state_full, map_key, NULL, mean_death_rate FROM ({_MEAN_RATES})""",
    PANEL_CSV_EXPORT,
)

SEASONAL_BASELINE = f"""
SELECT DISTINCT state, epi_week, count(total_deaths) OVER week AS n, avg(total_deaths) OVER week AS week_mean,
       avg(total_deaths) OVER (PARTITION BY state) AS area_mean
FROM ({KEYED_AREA_WEEKS}) WHERE week_end < DATE '2020-03-07'
WINDOW week AS (PARTITION BY state, epi_week)"""

VIRULENCE_BY_YEAR = f"""
WITH totals AS (
    SELECT region_name, epi_year, sum(cases) AS cases, sum(new_hosp) AS new_hosp, sum(covid_deaths) AS covid_deaths
    FROM ({KEYED_AREA_WEEKS}) WHERE cases + new_hosp + covid_deaths IS NOT NULL GROUP BY ALL),
ratios AS (
    SELECT *, new_hosp / nullif(cases, 0) AS admissions_per_case, covid_deaths / nullif(cases, 0) AS deaths_per_case,
           covid_deaths / nullif(new_hosp, 0) AS deaths_per_admission
    FROM totals)
SELECT r.*, r.deaths_per_case / nullif(p.deaths_per_case, 0) AS vs_previous_year
FROM ratios r LEFT JOIN ratios p ON p.region_name IS NOT DISTINCT FROM r.region_name AND p.epi_year = r.epi_year - 1"""

EXCESS_VS_REPORTED = f"""
SELECT *, excess - reported AS unexplained,
       sum(excess) OVER (PARTITION BY state ORDER BY epi_year) AS cumulative_excess,
       rank() OVER (PARTITION BY epi_year ORDER BY excess - reported DESC) AS year_rank
FROM (
    SELECT state, epi_year, count(*) AS weeks, sum(excess_deaths) AS excess, sum(covid_deaths) AS reported
    FROM ({EXCESS_DEATHS})
    WHERE week_end >= DATE '2020-03-07' AND state IS NOT NULL AND excess_deaths + covid_deaths IS NOT NULL
    GROUP BY ALL)"""

REGIONAL_MONTHLY_RATES = f"""
SELECT ['region_month', 'region', 'month', 'all'][grouping(region_name, month_start) + 1] AS level,
       region_name, month_start, count(*) AS n, sum(cases) / sum(population) * 100000 AS cases100k,
       sum(new_hosp) / sum(population) * 100000 AS hosp100k, sum(covid_deaths) / sum(population) * 100000 AS deaths100k
FROM (SELECT *, date_trunc('month', week_end - 3)::DATE AS month_start FROM ({KEYED_AREA_WEEKS}))
WHERE population > 0 AND cases + new_hosp + covid_deaths IS NOT NULL
GROUP BY CUBE (region_name, month_start) HAVING count(*) > 0"""

BACKLOG_REPAIR = """
WITH weeks AS (
    SELECT state_full, week_end, outcome, max(number) FILTER (NOT isnan(number)) AS reported
    FROM (
        SELECT state_full, week_end, unnest(['cases', 'new_hosp', 'covid_deaths']) AS outcome,
               unnest([cases, new_hosp, covid_deaths]) AS number
        FROM area_weeks)
    GROUP BY ALL),
counted AS (
    SELECT *, count(*) FILTER (reported = 0) OVER (PARTITION BY state_full, outcome ORDER BY week_end) AS zeros
    FROM weeks),
backlogs AS (
    SELECT state_full, outcome, b.week_end AS before, c.week_end AS closing, c.zeros - b.zeros AS k, c.reported AS total
    FROM counted b JOIN counted c USING (state_full, outcome)
    WHERE k >= 1 AND closing - before = 7 * (k + 1) AND b.reported >= 10 AND total > b.reported * (1 + k / 2))
SELECT w.*, coalesce(total / (k + 1), reported) AS adjusted, k IS NOT NULL AS backlog
FROM weeks w
LEFT JOIN backlogs b
    ON b.state_full = w.state_full AND b.outcome = w.outcome AND w.week_end > b.before AND w.week_end <= b.closing"""
