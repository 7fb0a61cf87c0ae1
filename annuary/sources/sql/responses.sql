-- Every distinct payload with its parsed document, which is null if the payload is broken.
WITH parsed AS (
    SELECT *,
           CASE WHEN http_status < 400 AND json_valid(body) THEN body END::JSON AS document,
           row_number() OVER (
               PARTITION BY feed, indicator, request_no ORDER BY fetched_at DESC, payload_id DESC
           ) = 1 AS is_current
    FROM (SELECT DISTINCT * FROM payloads)
), opened AS (
    SELECT *,
           CASE feed WHEN 'who' THEN json_extract(document, '$.value[*]')
                     WHEN 'worldbank' THEN json_extract(document, '$[1][*]') END AS records,
           CASE WHEN feed IN ('expenditure', 'body_weight', 'tax_rate')
                 AND json_type(document, '$.data.dataSets[0].observations') = 'OBJECT'
                THEN json_extract(document, '$.data.dataSets[0].observations') END AS observations
    FROM parsed
)
SELECT *,
       document IS NULL AS broken,
       CASE WHEN document IS NOT NULL
            THEN coalesce(len(records), len(json_keys(observations)), 0) END AS n_records,
       TRY_CAST(regexp_extract(document ->> '$[0].pages', {number}) AS DOUBLE)
           AS n_pages
FROM opened
