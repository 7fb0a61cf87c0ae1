-- uses: responses
WITH records AS (
    SELECT feed, payload_id, unnest(records) AS record FROM responses WHERE is_current
), fields AS (
    SELECT feed, payload_id, unnest(json_keys(record)) AS field_name,
           unnest(json_extract(record, '$.*')) ->> '$' AS text
    FROM records WHERE json_type(record) = 'OBJECT'
)
SELECT feed, field_name, count(DISTINCT payload_id) AS n_payloads, count(*) AS n_records,
       count(*) - count(text) AS n_null,
       count(TRY_CAST(regexp_extract(text, {number}) AS DOUBLE)) AS n_numeric
FROM fields GROUP BY ALL
