-- uses: staged
WITH dated AS (
    SELECT *, max(load_ts) OVER (PARTITION BY source, indicator) AS last_load,
           max(load_ts) OVER (PARTITION BY source) AS newest
    FROM staged
)
SELECT source, indicator, count(*) AS n_rows, count(*) FILTER (load_ts < last_load) AS n_lingering,
       last_load, (epoch_us(newest) - epoch_us(last_load)) / 86400e6 AS days_behind
FROM dated GROUP BY ALL
