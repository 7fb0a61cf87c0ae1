-- One row per observation of each current cube, with its indexes and codes.
-- uses: sdmx_dimension_discovery
WITH members AS (
    SELECT payload_id, member.key AS obs_key, member.value ->> '$[0]' AS text
    FROM (SELECT payload_id, observations FROM responses WHERE is_current),
         json_each(observations) AS member
), indexed AS (
    SELECT *, TRY_CAST(regexp_extract(string_split(obs_key, ':')[place + 1], '^[+-]?\d+$')
                       AS INTEGER)::BIGINT AS pick
    FROM members JOIN cube_dimensions USING (payload_id)
), coded AS (
    SELECT *, CASE WHEN pick >= 0 THEN codes[pick + 1] END AS code FROM indexed
)
SELECT payload_id, obs_key, text,
       TRY_CAST(regexp_extract(text, {number}) AS DOUBLE) AS value,
       max(code) FILTER (place = area_position) AS area,
       max(code) FILTER (place = time_position) AS time_period,
       max(code) FILTER (place = label_position) AS label,
       count(pick) FILTER (place IN (area_position, time_position)) < 2 AS is_garbled,
       count(*) FILTER (place = label_position AND pick IS NULL) > 0 AS has_garbled_label,
       count(*) FILTER (place = time_position AND pick BETWEEN 0 AND len(codes) - 1) > 0
           AS has_period,
       bool_and(area_position + time_position IS NOT NULL) AS is_locatable,
       string_agg(concat(id, '=', code), ';' ORDER BY place) AS assignments
FROM coded JOIN sdmx_dimension_discovery USING (payload_id)
GROUP BY payload_id, obs_key, text
