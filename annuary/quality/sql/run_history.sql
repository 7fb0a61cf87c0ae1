WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY start_ts, id) AS place
    FROM run_log
), numbered AS (
    SELECT *, count(*) FILTER (place = 1 OR step = 'extract_who')
                  OVER (PARTITION BY schedule_id ORDER BY place) AS run_no
    FROM marked
)
SELECT schedule_id, run_no::INTEGER AS run_no, min(start_ts) AS started_at, max(end_ts) AS ended_at,
       count(*) AS n_steps, arg_max(step, place) AS last_step,
       CASE WHEN bool_or(status = 'ERROR') FILTER (step <> 'publish_spark') THEN 'failed'
            WHEN bool_or(end_ts IS NULL) FILTER (step <> 'publish_spark') THEN 'killed'
            WHEN bool_or(step = 'integration_wide_sql') THEN 'complete'
            ELSE 'incomplete' END AS outcome,
       count(end_ts) FILTER (step = 'publish_spark' AND status = 'OK') > 0 AS published
FROM numbered GROUP BY schedule_id, run_no
