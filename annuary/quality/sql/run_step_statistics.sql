WITH attempts AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds,
           CASE WHEN status = 'ERROR' THEN 'error' WHEN end_ts IS NULL THEN 'unfinished'
                WHEN status = 'OK' THEN 'ok' ELSE 'unknown' END AS state
    FROM run_log
), steps AS (
    SELECT step, count(*) AS n_started, count(*) FILTER (state = 'ok') AS n_ok,
           count(*) FILTER (state = 'error') AS n_error,
           count(*) FILTER (state = 'unfinished') AS n_unfinished,
           list(seconds ORDER BY seconds) FILTER (state = 'ok') AS durations,
           max(start_ts) AS last_start, last(state ORDER BY start_ts, id) AS last_state
    FROM attempts GROUP BY step
)
SELECT step, n_started, n_ok, n_error, n_unfinished,
       durations[(n_ok * 50 + 99) // 100] AS median_seconds,
       durations[(n_ok * 95 + 99) // 100] AS p95_seconds, last_start, last_state
FROM steps
