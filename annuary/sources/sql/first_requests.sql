-- The requests that the catalogue alone calls for.
WITH entries AS (
    SELECT feed, indicator, provider_code,
           CASE feed WHEN 'expenditure' THEN [u FOR u IN units IF u IS NOT NULL] ELSE [''] END
               AS unit_list,
           CASE WHEN feed = 'expenditure' AND len(categories) > 0 THEN categories ELSE [''] END
               AS category_list
    FROM indicator_catalog
    WHERE feed IN ('who', 'worldbank', 'expenditure', 'body_weight', 'tax_rate')
)
SELECT feed, indicator, (n + 1)::INTEGER AS request_no, provider_code,
       unit_list[n // len(category_list) + 1] AS unit,
       coalesce(nullif(category_list[n % len(category_list) + 1], ''), '_T') AS category
FROM (SELECT *, unnest(range(len(unit_list) * len(category_list))) AS n FROM entries)
