-- The stored long mart, with NaN and infinity read as null.
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM mart_long
