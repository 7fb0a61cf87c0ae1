WITH failed AS (
    SELECT *, string_split(error_msg, chr(10)) AS lines FROM run_log WHERE status = 'ERROR'
), framed AS (
    SELECT *, list_max([n FOR line, n IN lines IF line LIKE '  File "%'
                        OR line LIKE 'Traceback (most recent call last)%']) AS last_frame
    FROM failed
)
SELECT step,
       coalesce([regexp_extract(line, '^[^\s:]+') FOR line IN lines[last_frame + 1:]
                 IF regexp_matches(line, '^[^\s:]')][1],
                nullif(regexp_extract(error_msg, '^[\w.]*(Error|Exception)\b'), ''),
                'unknown') AS error_type,
       count(*) AS n_failures, count(DISTINCT schedule_id) AS n_schedules,
       min(start_ts) AS first_seen, max(start_ts) AS last_seen
FROM framed GROUP BY 1, 2
