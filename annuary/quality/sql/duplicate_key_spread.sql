-- uses: clean_rows
SELECT source, batch_ts, country, year, indicator, count(value) AS n_values,
       count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM clean_rows GROUP BY ALL HAVING min(value) < max(value)
