-- uses: batch_means, staged
SELECT source, country, year, indicator, value, batch_ts AS load_ts
FROM batch_means
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY source, country, year, indicator)
UNION ALL BY NAME
SELECT * EXCLUDE (rank) FROM staged ANTI JOIN batch_means USING (source, country, year, indicator)
