-- uses: known_facts
WITH observed AS (
    SELECT country, indicator, year, value, year AS seen
    FROM known_facts WHERE year BETWEEN 1990 AND 2024
), grid AS (
    SELECT country, indicator, unnest(generate_series(min(year), 2024))::INTEGER AS year
    FROM observed GROUP BY country, indicator
), framed AS (
    SELECT *, last_value(seen IGNORE NULLS) OVER back AS x0,
           last_value(value IGNORE NULLS) OVER back AS y0,
           last_value(seen IGNORE NULLS) OVER forth AS x1,
           last_value(value IGNORE NULLS) OVER forth AS y1
    FROM grid LEFT JOIN observed USING (country, indicator, year)
    WINDOW back AS (PARTITION BY country, indicator ORDER BY year),
           forth AS (PARTITION BY country, indicator ORDER BY year DESC)
)
SELECT country, year, indicator,
       coalesce(value, y0 + (y1 - y0) * (year - x0) / (x1 - x0), y0) AS value,
       CASE WHEN seen IS NOT NULL THEN 'observed' WHEN x1 IS NULL THEN 'carried'
            ELSE 'interpolated' END AS method
FROM framed
