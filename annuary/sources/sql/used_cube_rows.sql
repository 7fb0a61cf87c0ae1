-- The kept observations of the cubes in use, under their full indicator names.
-- uses: cube_rows
SELECT feed, payload_id, country, year,
       cube_rows.indicator || CASE feed
           WHEN 'body_weight' THEN '_' || CASE coalesce(label, '')
               WHEN 'MSRD' THEN 'measured' WHEN 'SR' THEN 'self_reported' WHEN '' THEN 'unknown'
               ELSE lower(label) END
           WHEN 'tax_rate' THEN
               CASE label WHEN 'AW67' THEN '_aw67' WHEN '_Z' THEN '_total' ELSE '_other' END
           ELSE '' END AS indicator,
       value
FROM cube_rows WHERE NOT has_failed
QUALIFY feed <> 'expenditure'
     OR request_no = min(request_no) OVER (PARTITION BY feed, cube_rows.indicator)
