-- The true counts that the sketches estimate.
-- uses: flat_rows
SELECT source, coalesce(batch_month, 'all') AS batch_month, count(*) AS n_rows,
       count(DISTINCT indicator) AS n_indicators,
       count(DISTINCT (country_key, indicator)) AS n_series,
       count(DISTINCT (country_key, indicator, year)) AS n_keys
FROM (SELECT *, strftime(make_timestamp(epoch_us(batch_ts)), '%Y-%m') AS batch_month FROM flat_rows)
WHERE country_key IS NOT NULL AND indicator IS NOT NULL AND year IS NOT NULL
GROUP BY GROUPING SETS ((source, batch_month), (source))
