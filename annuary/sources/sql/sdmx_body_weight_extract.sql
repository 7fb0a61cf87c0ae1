-- uses: used_cube_rows
SELECT country, year, indicator, value FROM used_cube_rows WHERE feed = 'body_weight'
