-- uses: known_facts
SELECT x.indicator, count(*) AS n_pairs, count(DISTINCT country) AS n_countries,
       CASE WHEN count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
            THEN corr(x.value, y.value) END AS correlation
FROM known_facts x JOIN known_facts y USING (country, year)
WHERE y.indicator = 'pharma_expenditure_per_capita_usd_ppp' AND x.indicator <> y.indicator
GROUP BY x.indicator HAVING count(*) >= 10
