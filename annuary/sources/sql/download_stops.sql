-- Walks each worldbank indicator's pages from 1 and keeps the first at which to stop.
-- uses: responses
WITH landed AS (
    SELECT * FROM responses WHERE feed = 'worldbank' AND is_current
), walk AS (
    SELECT indicator, unnest(generate_series(1, count(*) + 1)) AS request_no
    FROM landed GROUP BY indicator
), judged AS (
    SELECT indicator, request_no,
           CASE WHEN payload_id IS NULL THEN 'waiting'
                WHEN broken OR (n_records > 0 AND n_pages IS NULL) THEN 'failed'
                WHEN n_records = 0 OR request_no >= n_pages THEN 'complete' END AS state
    FROM walk LEFT JOIN landed USING (indicator, request_no)
)
SELECT indicator, arg_min(state, request_no) AS state, min(request_no)::INTEGER AS stop_page
FROM judged WHERE state IS NOT NULL GROUP BY indicator
