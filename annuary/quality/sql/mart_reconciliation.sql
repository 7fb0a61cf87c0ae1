-- uses: staging_winners, facts
SELECT country, year, indicator,
       CASE WHEN mart.source IS NULL THEN 'missing'
            WHEN expected.source IS NULL THEN 'orphan'
            WHEN mart.source <> expected.source THEN 'source_differs'
            ELSE 'value_differs' END AS issue,
       mart.value AS mart_value, mart.source AS mart_source,
       expected.value AS expected_value, expected.source AS expected_source
FROM (SELECT * FROM facts WHERE year >= 1990) mart
FULL JOIN staging_winners expected USING (country, year, indicator)
WHERE mart.source IS DISTINCT FROM expected.source OR mart.value IS DISTINCT FROM expected.value
