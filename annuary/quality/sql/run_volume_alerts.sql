WITH extracts AS (
    SELECT id, schedule_id, step, start_ts, rows_out,
           list_sort(list(rows_out) OVER (
               PARTITION BY schedule_id, step ORDER BY start_ts, id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM run_log
    WHERE step IN ('extract_who', 'extract_worldbank', 'extract_sdmx')
      AND status = 'OK' AND end_ts IS NOT NULL AND rows_out IS NOT NULL
)
SELECT * EXCLUDE (earlier), earlier[2] AS usual_rows,
       CASE WHEN rows_out < earlier[2] / 2 THEN 'drop' ELSE 'surge' END AS alert
FROM extracts WHERE len(earlier) = 3 AND (rows_out < earlier[2] / 2 OR rows_out > earlier[2] * 2)
