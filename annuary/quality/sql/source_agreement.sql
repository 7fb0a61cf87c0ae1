-- uses: staged
SELECT indicator, a.source AS source_a, b.source AS source_b, count(*) AS n_keys,
       count(*) FILTER (a.value = b.value) AS n_equal,
       count(*) FILTER (a.value > b.value) AS n_a_higher,
       avg(abs(a.value - b.value)) AS mean_abs_diff, max(abs(a.value - b.value)) AS max_abs_diff,
       avg(coalesce(abs(a.value - b.value) / nullif(greatest(abs(a.value), abs(b.value)), 0), 0))
           AS mean_rel_diff
FROM staged a JOIN staged b USING (country, year, indicator)
WHERE a.rank < b.rank AND a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY ALL
