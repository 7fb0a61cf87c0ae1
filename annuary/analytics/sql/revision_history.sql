-- uses: batch_means
WITH compared AS (
    SELECT *, lag(value) OVER history AS earlier, row_number() OVER history AS place
    FROM batch_means
    WINDOW history AS (PARTITION BY source, country, year, indicator ORDER BY batch_ts)
)
SELECT source, country, year, indicator, (row_number() OVER versions)::INTEGER AS version, value,
       batch_ts AS valid_from, lead(batch_ts) OVER versions AS valid_to
FROM compared
WHERE place = 1 OR (value IS NULL) <> (earlier IS NULL)
   OR abs(value - earlier) > 1e-9 * greatest(abs(value), abs(earlier))
WINDOW versions AS (PARTITION BY source, country, year, indicator ORDER BY batch_ts)
