-- uses: known_facts
WITH measured AS (
    SELECT left(indicator, -length('_measured')) AS stem, country, year, value
    FROM known_facts WHERE ends_with(indicator, '_measured')
)
SELECT stem, m.country, count(*) AS n_years, avg(m.value - r.value) AS mean_gap,
       max(m.year) AS last_year, arg_max(m.value - r.value, m.year) AS last_gap
FROM measured m
JOIN known_facts r
    ON r.indicator = stem || '_self_reported' AND r.country = m.country AND r.year = m.year
GROUP BY ALL
