-- uses: known_facts
SELECT country, year, indicator, value, (count(*) OVER peers)::INTEGER AS n_countries,
       (rank() OVER (peers ORDER BY value DESC))::INTEGER AS value_rank,
       median(value) OVER peers AS median_value
FROM known_facts WHERE country IN (SELECT country_name FROM dim_country)
WINDOW peers AS (PARTITION BY indicator, year)
