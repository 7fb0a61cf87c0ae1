-- One row per declared dimension of each current cube.
-- uses: responses
WITH declared AS (
    SELECT payload_id, feed,
           json_extract(document, '$.data.structures[0].dimensions.observation[*]') AS dimensions
    FROM responses WHERE is_current AND feed IN ('expenditure', 'body_weight', 'tax_rate')
)
SELECT payload_id, feed, place::INTEGER AS place, dimension ->> '$.id' AS id,
       [code ->> '$.id' FOR code IN json_extract(dimension, '$.values[*]')] AS codes
FROM (
    SELECT payload_id, feed, unnest(dimensions) AS dimension,
           unnest(range(len(dimensions))) AS place
    FROM declared
)
