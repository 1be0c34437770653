"""DuckDB reference SQL for the area queries."""

from epipanel.queries.common_sql import WEEK_SPINE

POPULATION_BY_YEAR = """
SELECT e.name AS state_full, coalesce(o.code, c.code) AS state, year, if(isnan(people), NULL, people) AS population
FROM (
    SELECT name, unnest([2020, 2021, 2022, 2023, 2024]) AS year,
           unnest([popestimate2020, popestimate2021, popestimate2022, popestimate2023, popestimate2024]) AS people
    FROM population_estimates) e
LEFT JOIN area_codes c ON c.name = e.name
LEFT JOIN code_overrides o ON o.name = e.name
WHERE c.name IS NOT NULL OR o.name IS NOT NULL"""

REGION_MEMBERS = """
SELECT state_full, region, coalesce(l.short_name, m.region_name) AS region_name
FROM (SELECT unnest(states) AS state_full, region, region_name FROM region_docs) m
LEFT JOIN region_labels l ON l.region_name = m.region_name
WHERE state_full IS NOT NULL"""

POPULATION_DIMENSION = f"""
SELECT state_full, state, year, population, region, region_name
FROM ({REGION_MEMBERS}) LEFT JOIN ({POPULATION_BY_YEAR}) USING (state_full)"""

POPULATION_GRID = f"""
WITH dimension AS ({POPULATION_DIMENSION})
SELECT w.*, a.state_full, d.state, d.population, d.region, d.region_name
FROM ({WEEK_SPINE}) w
CROSS JOIN (SELECT DISTINCT state_full FROM dimension) a
LEFT JOIN dimension d ON d.state_full = a.state_full AND d.year = w.epi_year"""
