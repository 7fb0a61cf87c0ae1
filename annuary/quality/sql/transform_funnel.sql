-- uses: batch_means
SELECT source, batch_ts, n_raw, n_repeats, n_late, coalesce(n_clean, 0) AS n_clean,
       coalesce(n_keys, 0) AS n_keys, coalesce(n_null_keys, 0) AS n_null_keys
FROM (
    SELECT source, batch_ts, count(*) AS n_raw, count(*) - count(DISTINCT row_id) AS n_repeats,
           count(*) FILTER (epoch_us(received_at) - epoch_us(batch_ts) > 86400000000) AS n_late
    FROM flat_rows GROUP BY ALL
)
LEFT JOIN (SELECT source, batch_ts, count(*) AS n_clean FROM clean_rows GROUP BY ALL)
    USING (source, batch_ts)
LEFT JOIN (
    SELECT source, batch_ts, count(*) AS n_keys, count(*) - count(value) AS n_null_keys
    FROM batch_means GROUP BY ALL
) USING (source, batch_ts)
