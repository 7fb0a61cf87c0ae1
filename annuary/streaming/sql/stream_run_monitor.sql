SELECT make_timestamp(epoch_us(start_ts))::DATE AS run_day, step, count(*) AS n_started,
       count(*) FILTER (status = 'ERROR') AS n_error,
       count(*) FILTER (status IS DISTINCT FROM 'ERROR' AND end_ts IS NULL) AS n_unfinished,
       coalesce(sum(rows_out) FILTER (status = 'OK' AND end_ts IS NOT NULL), 0)::BIGINT AS rows_out
FROM run_log GROUP BY ALL
