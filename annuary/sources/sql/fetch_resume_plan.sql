-- uses: due_requests
SELECT feed, indicator, request_no,
       CASE count(payload_id) WHEN 0 THEN 'absent' ELSE 'broken' END AS reason,
       count(payload_id) AS n_attempts, max(fetched_at) AS last_attempt
FROM due_requests LEFT JOIN responses USING (feed, indicator, request_no)
GROUP BY feed, indicator, request_no
HAVING count(*) FILTER (is_current AND NOT broken) = 0
