-- uses: who_records
WITH tidy AS (
    SELECT payload_id, fetched_at, year, value,
           [regexp_replace(t, {padding}, '', 'g')
            FOR t IN [upper(country), indicator]] AS series
    FROM who_records WHERE year >= 1990
)
SELECT series[1] AS country, year, series[2] AS indicator, avg(value) AS value,
       fetched_at AS load_ts
FROM tidy GROUP BY series, year, payload_id, fetched_at
QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, payload_id DESC) = 1
