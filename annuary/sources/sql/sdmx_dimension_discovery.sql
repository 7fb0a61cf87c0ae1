-- uses: cube_dimensions
SELECT payload_id, feed, count(*)::INTEGER AS n_dimensions,
       string_agg(coalesce(id, ''), ':' ORDER BY place) AS layout,
       max(place) FILTER (id = 'REF_AREA') AS area_position,
       max(place) FILTER (id = 'TIME_PERIOD') AS time_position,
       CASE feed
           WHEN 'body_weight' THEN max(place) FILTER (
               coalesce(id, '') NOT IN ('REF_AREA', 'TIME_PERIOD')
               AND list_has_any(codes, ['MSRD', 'SR']))
           WHEN 'tax_rate' THEN coalesce(
               min(place) FILTER (list_has_all(codes, ['AW67', '_Z'])),
               min(place) FILTER (list_has_any(codes, ['AW67', '_Z'])))
       END AS label_position
FROM cube_dimensions GROUP BY payload_id, feed
