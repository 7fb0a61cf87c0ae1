-- uses: batch_means, staged
WITH compared AS (
    SELECT source, indicator,
           CASE WHEN old.load_ts IS NULL THEN 'inserted'
                WHEN new.batch_ts IS NULL THEN 'untouched'
                WHEN new.value IS NULL AND old.value IS NOT NULL THEN 'blanked'
                WHEN new.value IS NULL
                  OR abs(new.value - old.value) <= 1e-9 * greatest(abs(new.value), abs(old.value))
                    THEN 'same'
                ELSE 'revised' END AS change
    FROM (SELECT * FROM batch_means WHERE is_newest) new
    FULL JOIN staged old USING (source, country, year, indicator)
)
SELECT source, indicator,
       count(*) FILTER (change = 'inserted') AS n_inserted,
       count(*) FILTER (change = 'untouched') AS n_untouched,
       count(*) FILTER (change = 'blanked') AS n_blanked,
       count(*) FILTER (change = 'same') AS n_same,
       count(*) FILTER (change = 'revised') AS n_revised
FROM compared GROUP BY ALL
