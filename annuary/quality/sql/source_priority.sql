-- uses: staged
SELECT country, year, indicator, value, source, (count(*) OVER rivals)::INTEGER AS n_sources,
       lead(source) OVER (rivals ORDER BY rank) AS next_source,
       lead(value) OVER (rivals ORDER BY rank) AS next_value,
       value IS NULL AND count(value) OVER rivals > 0 AS hides_number
FROM staged
WINDOW rivals AS (PARTITION BY country, year, indicator)
QUALIFY rank = min(rank) OVER rivals
