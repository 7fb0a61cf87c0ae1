-- uses: known_facts
SELECT country, year, indicator, intercept + slope * (year - 2025) AS forecast, n_values
FROM (
    SELECT country, indicator, regr_intercept(value, year - 2025) AS intercept,
           regr_slope(value, year) AS slope, count(*)::INTEGER AS n_values,
           unnest([2025, 2026, 2027]) AS year
    FROM known_facts WHERE year BETWEEN 1990 AND 2024
    GROUP BY country, indicator HAVING count(*) >= 5
)
