-- uses: known_facts
WITH weighted AS (
    SELECT fact.indicator, year, fact.value, people.value AS weight,
           unnest(['subregion', 'all']) AS scope,
           unnest([coalesce(subregion, 'unassigned'), 'all']) AS subregion
    FROM known_facts fact
    JOIN known_facts people USING (country, year)
    JOIN countries ON country = upper(country_name)
    WHERE fact.indicator <> 'population' AND people.indicator = 'population' AND people.value > 0
)
SELECT scope, subregion, indicator, year, count(*) AS n_countries, sum(weight) AS population,
       sum(value * weight) / sum(weight) AS weighted_mean
FROM weighted GROUP BY ALL
