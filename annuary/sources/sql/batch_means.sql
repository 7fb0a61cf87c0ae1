-- Each key's mean in each batch; is_newest marks the last batch that its source delivered.
-- uses: clean_rows
SELECT source, rank, batch_ts, country, year, indicator, avg(value) AS value,
       batch_ts = newest AS is_newest
FROM clean_rows
JOIN (SELECT source, max(batch_ts) AS newest FROM flat_rows GROUP BY source) USING (source)
GROUP BY ALL
