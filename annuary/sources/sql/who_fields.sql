-- The area, year and value of every who record as text, from the fields that its payload uses.
-- uses: responses
SELECT * EXCLUDE (record),
       CASE WHEN bool_or(json_exists(record, '$.SpatialDim')) OVER payload
            THEN record ->> '$.SpatialDim' ELSE record ->> '$.SpatialDimKey' END AS area,
       CASE WHEN bool_or(json_exists(record, '$.TimeDim')) OVER payload
            THEN record ->> '$.TimeDim' ELSE record ->> '$.TimeDimKey' END AS raw_year,
       CASE WHEN bool_or(json_exists(record, '$.NumericValue')) OVER payload
            THEN record ->> '$.NumericValue' ELSE record ->> '$.Value' END AS raw_value
FROM (
    SELECT payload_id, indicator, fetched_at, is_current, unnest(records) AS record
    FROM responses WHERE feed = 'who'
)
WINDOW payload AS (PARTITION BY payload_id)
