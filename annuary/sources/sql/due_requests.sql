-- The first requests, and the further pages that their current answers announce.
-- uses: first_requests, responses
SELECT feed, indicator, request_no FROM first_requests
UNION ALL
SELECT feed, indicator, unnest(generate_series(2, floor(n_pages)::BIGINT))::INTEGER
FROM first_requests JOIN responses USING (feed, indicator, request_no)
WHERE feed = 'worldbank' AND is_current AND n_records > 0
