-- uses: download_stops
SELECT indicator, state, stop_page,
       coalesce(sum(n_records) FILTER (
           request_no BETWEEN 1 AND stop_page - 1 OR (request_no = stop_page AND state = 'complete')
       ), 0)::BIGINT AS n_records
FROM download_stops JOIN responses USING (indicator)
WHERE feed = 'worldbank' AND is_current
GROUP BY ALL
