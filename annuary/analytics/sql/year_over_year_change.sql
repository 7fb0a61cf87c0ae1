-- uses: known_facts
SELECT now.country, now.year, now.indicator, now.value, earlier.year AS previous_year,
       now.value - earlier.value AS abs_change,
       100 * (now.value - earlier.value) / nullif(abs(earlier.value), 0) AS pct_change,
       now.source <> earlier.source AS source_changed
FROM known_facts now
ASOF LEFT JOIN known_facts earlier
    ON now.country = earlier.country AND now.indicator = earlier.indicator
   AND now.year > earlier.year
