-- The long mart after a refresh; stored_ts is null in the rows that the refresh wrote.
-- uses: refreshed_staging, facts
SELECT * EXCLUDE (rank)
FROM (
    SELECT * EXCLUDE (load_ts) FROM refreshed_staging WHERE year >= 1990
    UNION ALL BY NAME
    SELECT * EXCLUDE (load_ts), load_ts AS stored_ts, 4 AS rank FROM facts
)
QUALIFY rank = min(rank) OVER (PARTITION BY country, year, indicator)
