-- uses: cube_rows
WITH judged AS (
    SELECT indicator, request_no, payload_id, n_kept,
           CASE WHEN broken THEN 'broken' WHEN has_failed THEN 'failed'
                WHEN n_kept IS NULL THEN 'empty' END AS fault
    FROM responses
    LEFT JOIN (SELECT payload_id, has_failed, count(*) AS n_kept FROM cube_rows GROUP BY ALL)
        USING (payload_id)
    WHERE is_current AND feed = 'expenditure'
)
SELECT indicator, request_no, payload_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN request_no = min(request_no) OVER (PARTITION BY indicator, fault) THEN 'chosen'
            ELSE 'unused' END AS outcome,
       CASE WHEN fault IS NULL THEN n_kept ELSE 0 END AS n_rows
FROM judged
