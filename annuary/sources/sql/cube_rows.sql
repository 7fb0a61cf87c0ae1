-- The observations that are kept or that void their cube, and whether that cube has failed.
-- uses: cube_observations
WITH marked AS (
    SELECT payload_id, feed, indicator, request_no, label, value, country_name AS country,
           TRY_CAST(regexp_extract(time_period, '^[+-]?\d+$') AS INTEGER) AS year,
           iso3 IS NOT NULL AND has_period AND text IS NOT NULL
               AND NOT (feed = 'body_weight' AND has_garbled_label) AS is_kept,
           feed = 'expenditure' AND is_garbled AS has_bad_index,
           value IS NULL AND text <> 'NaN' AS has_bad_value
    FROM cube_observations
    JOIN responses USING (payload_id)
    LEFT JOIN countries ON area = iso3 AND length(iso3) = 3
    WHERE is_locatable
)
SELECT *, bool_or(has_bad_index OR has_bad_value OR year IS NULL) OVER (PARTITION BY payload_id)
              AS has_failed
FROM marked WHERE is_kept OR has_bad_index
