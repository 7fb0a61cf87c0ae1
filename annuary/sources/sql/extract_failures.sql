-- uses: who_fields, download_stops, cube_rows
WITH latest AS (
    SELECT *, feed IN ('expenditure', 'body_weight', 'tax_rate') AS is_cube
    FROM responses WHERE is_current
)
SELECT feed, indicator, request_no, 'broken_response' AS cause
FROM latest WHERE broken AND (feed = 'who' OR is_cube)
UNION ALL
SELECT feed, indicator, request_no, 'missing_field' FROM latest
WHERE payload_id IN (SELECT payload_id FROM who_fields GROUP BY payload_id
                     HAVING 0 IN (count(area), count(raw_year), count(raw_value)))
UNION ALL
SELECT 'worldbank', stop.indicator, stop_page,
       CASE WHEN state = 'waiting' THEN 'missing_page'
            WHEN broken THEN 'broken_response' ELSE 'missing_page_count' END
FROM download_stops stop
LEFT JOIN latest ON feed = 'worldbank' AND latest.indicator = stop.indicator
                AND request_no = stop_page
WHERE state <> 'complete'
UNION ALL
SELECT feed, indicator, request_no, 'missing_dimension' FROM latest
WHERE is_cube AND n_records > 0
  AND payload_id NOT IN (SELECT payload_id FROM cube_observations WHERE is_locatable)
UNION ALL
SELECT DISTINCT feed, indicator, request_no, 'faulty_cube' FROM cube_rows WHERE has_failed
