-- uses: known_facts
SELECT country, indicator, year, value, source,
       (max(year) OVER (PARTITION BY indicator) - year)::BIGINT AS years_behind,
       count(*) OVER series AS n_values
FROM known_facts
WINDOW series AS (PARTITION BY country, indicator)
QUALIFY year = max(year) OVER series
