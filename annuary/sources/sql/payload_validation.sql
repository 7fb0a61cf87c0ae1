-- uses: responses
SELECT payload_id, feed, is_current,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN broken THEN 'malformed'
            WHEN n_records = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       n_records
FROM responses
